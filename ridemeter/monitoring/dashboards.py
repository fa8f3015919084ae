"""Panel data for the four monitoring dashboards, as a single long-format table of points."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.times import MINUTE, add_seconds, floor_time
from ridemeter.monitoring import catalog
from ridemeter.monitoring.api_health import QUANTILES
from ridemeter.monitoring.series import LOOKBACK_SECONDS, TARGET, Selector, label
from ridemeter.monitoring.signals import (
    Signal,
    evaluate,
    gauge,
    minute_increase,
    quantile,
    rate,
)

# Points are refreshed per cluster in time ranges of this length, which must be at least the lookback.
RANGE_SECONDS = 15 * MINUTE
RANGE_KEY = ("cluster_name", "range_start")
POINT_KEY = ("tick", *RANGE_KEY, "dashboard", "panel", "line", "legend")
POINT_SCHEMA = (
    "dashboard string, panel string, line string, legend string, "
    "cluster_name string, tick timestamp, value double, range_start timestamp"
)


class Chart(NamedTuple):
    """A signal plotted on a panel. Series are grouped by the ``by`` labels and summed into one line per group."""

    dashboard: str
    panel: str
    signal: Signal
    by: tuple[str, ...] = ()
    line: str = "value"


def _build_status_chart(dashboard: str, panel: str, job: str) -> Chart:
    return Chart(dashboard, panel, gauge(Selector(catalog.UP, job)), ("instance",))


_HANDLER_LABELS = ("instance", "handler")

CHARTS = (
    Chart("overview", "event_throughput", rate(catalog.TRIP_MESSAGES_IN)),
    Chart(
        "overview", "api_p95", quantile(catalog.API_DURATIONS, "p95"), _HANDLER_LABELS
    ),
    Chart(
        "overview", "pipeline_status", gauge(catalog.PIPELINE_UP), ("job", "instance")
    ),
    Chart("overview", "events_processed", minute_increase(catalog.TRIP_MESSAGES_IN)),
    Chart("broker", "consumer_lag", gauge(catalog.SOURCE_LAG), ("task_name",)),
    Chart("broker", "messages_in", rate(catalog.TRIP_MESSAGES_IN), ("topic",)),
    _build_status_chart("broker", "broker_status", catalog.BROKER_JOB),
    Chart("broker", "partition_count", gauge(catalog.PARTITION_COUNT), ("instance",)),
    Chart("broker", "bytes_in", rate(catalog.TRIP_BYTES_IN), ("topic",)),
    _build_status_chart("stream", "job_manager_status", catalog.JOB_MANAGER_JOB),
    _build_status_chart("stream", "task_manager_status", catalog.TASK_MANAGER_JOB),
    Chart("stream", "task_managers", gauge(catalog.TASK_MANAGERS)),
    Chart("stream", "heap", gauge(catalog.HEAP_USED), line="used"),
    Chart("stream", "heap", gauge(catalog.HEAP_MAX), line="max"),
    Chart(
        "stream", "operator_records", rate(catalog.RECORDS_IN), ("operator_name",), "in"
    ),
    Chart(
        "stream",
        "operator_records",
        rate(catalog.RECORDS_OUT),
        ("operator_name",),
        "out",
    ),
    Chart(
        "business",
        "request_rate",
        rate(catalog.API_REQUESTS),
        (*_HANDLER_LABELS, "method"),
    ),
    Chart(
        "business",
        "response_status",
        rate(catalog.API_REQUESTS),
        ("instance", "status_code"),
    ),
    Chart("business", "store_clients", gauge(catalog.STORE_CLIENTS), ("instance",)),
    Chart("business", "store_memory", gauge(catalog.STORE_MEMORY), ("instance",)),
    Chart("business", "store_keys", gauge(catalog.STORE_KEYS), ("instance", "db")),
    *[
        Chart(
            "business",
            "api_latency",
            quantile(catalog.API_DURATIONS, name),
            _HANDLER_LABELS,
            name,
        )
        for name in QUANTILES
    ],
)


def compute_panel_points(
    samples: DataFrame, charts: Sequence[Chart] = CHARTS
) -> DataFrame:
    """Compute the ``value`` of every panel line per cluster and tick."""

    def get_chart_column(attribute: str) -> Column:
        return F.get(
            F.lit([getattr(chart, attribute) for chart in charts]), "signal_no"
        ).alias(attribute)

    legends = [
        F.when(
            F.col("signal_no").isin(
                [i for i, chart in enumerate(charts) if chart.by == by]
            ),
            _format_legend(by),
        )
        for by in sorted({chart.by for chart in charts})
    ]
    return (
        evaluate(samples, [chart.signal for chart in charts])
        .groupBy(
            "signal_no", F.coalesce(*legends).alias("legend"), "cluster_name", "tick"
        )
        .agg(F.sum("value").alias("value"))
        .select(
            *map(get_chart_column, ("dashboard", "panel", "line")),
            "legend",
            "cluster_name",
            "tick",
            "value",
        )
        .withColumn("range_start", floor_time("tick", RANGE_SECONDS))
    )


def find_affected_ranges(new_samples: DataFrame) -> DataFrame:
    """Return the clusters and time ranges whose points may be affected by ``new_samples``."""
    return _explode_affected_ranges(new_samples).select(*RANGE_KEY).distinct()


def compute_points_in_ranges(samples: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute the points in the given ranges, using only the samples that affect them.

    A sample that affects two of the ranges is duplicated, which doesn't change the signal values.
    """
    relevant_samples = (
        _explode_affected_ranges(samples)
        .join(ranges, list(RANGE_KEY), "left_semi")
        .drop("range_start")
    )
    points = compute_panel_points(relevant_samples)
    return points.join(ranges, list(RANGE_KEY), "left_semi").select(*points.columns)


def _explode_affected_ranges(samples: DataFrame) -> DataFrame:
    range_starts = [
        floor_time(add_seconds("sampled_at", offset), RANGE_SECONDS)
        for offset in (0, LOOKBACK_SECONDS)
    ]
    return samples.withColumn(
        "range_start", F.explode(F.array_distinct(F.array(*range_starts)))
    )


def _format_legend(label_names: Sequence[str]) -> Column:
    parts = [
        F.concat(F.lit(f"{name}="), F.col(name) if name in TARGET else label(name))
        for name in label_names
    ]
    return F.concat_ws(",", *parts)
