"""Idempotent jobs that maintain the monitoring tables. Rerunning on the same input creates no duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.monitoring import dashboards, notifications, rules, series
from ridemeter.operators.evaluation import scalar_aggregate
from ridemeter.sources.keyed import KeyedTable
from ridemeter.sources.layout import PartitionLayout
from ridemeter.sources.runs import RunStore
from ridemeter.sources.scratch import materialized


def record_alerts(
    samples: DataFrame,
    target_path: str,
    thresholds: dict[str, float] | None = None,
    hold_durations: dict[str, int] | None = None,
) -> DataFrame:
    """Evaluate the alert rules over ``samples``, then write and return the alert history.

    ``thresholds`` and ``hold_durations`` override the defaults by rule name.
    """
    history = rules.compute_alert_history(
        samples, rules.override_default_rules(thresholds or {}, hold_durations or {})
    )
    return RunStore(samples.sparkSession, target_path).write(
        history, PartitionLayout("pending_at", rules.ALERT_KEY)
    )


def log_notifications(
    posts: DataFrame,
    target_path: str,
    routing: notifications.RoutingConfig = notifications.DEFAULT_ROUTING,
) -> DataFrame:
    """Write and return the log of notifications triggered by ``posts``. No notifications are sent."""
    notification_log = notifications.compute_notifications(posts, routing)
    return RunStore(posts.sparkSession, target_path).write(
        notification_log, PartitionLayout("notified_at", ["notified_at"])
    )


def alert_and_notify(samples: DataFrame, history_path: str, log_path: str) -> DataFrame:
    """Write the alert history of ``samples`` to ``history_path``, then its notification log to ``log_path``."""
    alerts = record_alerts(samples, history_path)
    with materialized(
        rules.to_alert_posts(alerts, scalar_aggregate(samples, F.max("sampled_at")))
    ) as posts:
        return log_notifications(posts, log_path)


def archive_samples(samples: DataFrame, target_path: str) -> DataFrame:
    """Upsert five-minute summaries of ``samples`` into a history table and return the table.

    Each summary overwrites the existing one, so ``samples`` should cover complete intervals.
    """
    key_cols = ("metric_name", *series.TARGET, "label_text", "interval_start")
    summaries = series.downsample(samples)
    history = KeyedTable(
        samples.sparkSession,
        target_path,
        summaries.schema,
        key_cols,
        PartitionLayout("interval_start", key_cols[:2]),
    )
    history.merge(summaries)
    return history.read()


def build_dashboards(samples: DataFrame, target_path: str) -> DataFrame:
    """Compute, write and return all data points for every dashboard panel."""
    panel_table = _open_panel_table(samples.sparkSession, target_path)
    panel_table.upsert(
        dashboards.compute_panel_points(samples), instead_of=panel_table.read()
    )
    return panel_table.read()


def refresh_dashboards(
    samples: DataFrame, new_samples: DataFrame, target_path: str
) -> DataFrame:
    """Incrementally recompute the points affected by ``new_samples`` and return all points.

    ``samples`` is the full history, including the new samples. Only the time span covering the
    affected ranges and their lookback period is scanned.
    """
    panel_table = _open_panel_table(samples.sparkSession, target_path)
    with materialized(dashboards.find_affected_ranges(new_samples)) as ranges:
        start = F.unix_seconds("range_start")
        epoch_bounds = ranges.agg(
            F.min(start) - series.LOOKBACK_SECONDS,
            F.max(start) + dashboards.RANGE_SECONDS,
        ).first()
        time_bounds = [F.timestamp_seconds(F.lit(bound or 0)) for bound in epoch_bounds]
        refreshed = dashboards.compute_points_in_ranges(
            samples.filter(F.col("sampled_at").between(*time_bounds)), ranges
        )
        panel_table.upsert(refreshed, instead_of=panel_table.read(ranges))
    return panel_table.read()


def _open_panel_table(spark: SparkSession, path: str) -> KeyedTable:
    layout = PartitionLayout("range_start", ["cluster_name", "panel"], hourly=True)
    return KeyedTable(
        spark, path, dashboards.POINT_SCHEMA, dashboards.POINT_KEY, layout
    )
