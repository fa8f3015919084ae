"""Trip metrics per region and tumbling window, with exact duration percentiles.

Averages divide by the window's total trip count, so a null fare lowers the average fare. A metric
with no non-null values defaults to 0.

Percentiles are exact without buffering trips: durations are whole seconds, so each window only
needs a duration histogram. Histograms are partially aggregated before the shuffle, and their size
is bounded regardless of a region's trip volume.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ridemeter.functions.numbers import finite, sum_or_zero
from ridemeter.functions.times import DAY, HOUR, MINUTE, add_seconds, floor_time
from ridemeter.functions.trips import region_key
from ridemeter.operators.percentiles import percentiles_from_histogram

WINDOW_SIZES = {
    "1m": MINUTE,
    "5m": 5 * MINUTE,
    "15m": 15 * MINUTE,
    "1h": HOUR,
    "1d": DAY,
}
WINDOW_KEY = ("region_id", "window_start")
PERCENTILES = {"p50_duration": 50, "p95_duration": 95}
METRICS = ("trip_count", "avg_fare", "total_distance", "avg_duration", *PERCENTILES)
WINDOW_COLUMNS = (*WINDOW_KEY, "window_end", *METRICS)
METRICS_SCHEMA = (
    "trip_count bigint, avg_fare double, total_distance double, avg_duration double, "
    "p50_duration double, p95_duration double"
)
WINDOW_SCHEMA = (
    f"region_id bigint, window_start timestamp, window_end timestamp, {METRICS_SCHEMA}"
)
PARTIALS_SCHEMA = "region_id bigint, window_start timestamp, duration int, trips bigint, fare double, distance double"


def window_seconds(size: str) -> int:
    """Return the length in seconds of a named window size."""
    if size not in WINDOW_SIZES:
        raise ValueError(
            f"unknown window size {size!r}; choose from {', '.join(WINDOW_SIZES)}"
        )
    return WINDOW_SIZES[size]


def prepare_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with a null event time and apply :func:`with_cleaned_values`."""
    return with_cleaned_values(trips.filter("event_time is not null"))


def with_cleaned_values(trips: DataFrame) -> DataFrame:
    """Normalize ``region_id`` to a grouping key and replace non-finite fares and distances with null."""
    return trips.withColumns(
        {
            "region_id": region_key(F.col("region_id")),
            "fare": finite(F.col("fare")),
            "distance": finite(F.col("distance")),
        }
    )


def aggregate_metrics(
    trips: GroupedData,
    *extra_aggs: Column,
    percentiles: Mapping[str, int] = PERCENTILES,
) -> DataFrame:
    """Compute ``extra_aggs`` followed by the metrics for each group of prepared trips. Supports streaming input."""
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles.values())
    summary = trips.agg(
        *extra_aggs,
        *_build_metric_aggregates(trips=F.count("*"), seconds=F.col("duration")),
        F.expr(
            f"percentile_disc(array({fractions})) within group (order by duration)"
        ).alias("ranked"),
    )
    percentile_cols = {
        name: F.coalesce(F.get("ranked", index), F.lit(0.0))
        for index, name in enumerate(percentiles)
    }
    return summary.withColumns(percentile_cols).drop("ranked")


def window_metrics(trips: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Compute metrics for every region and window that has trips."""
    grouped = prepare_trips(trips).groupBy(
        floor_time("event_time", seconds).alias("window_start"), "region_id"
    )
    return with_window_end(aggregate_metrics(grouped), seconds)


def compute_window_rollups(
    trips: DataFrame, sizes: Sequence[str] = ("5m", "1h", "1d")
) -> DataFrame:
    """Compute metrics, including p99 duration, for several window sizes.

    Sizes up to an hour share partial aggregates. Daily windows use a second scan, because they need
    far fewer partials, and one task would otherwise sort a full day of a region's short windows.
    """
    seconds_by_size = {size: window_seconds(size) for size in sizes}
    short = {
        size: seconds for size, seconds in seconds_by_size.items() if seconds <= HOUR
    }
    long = {
        size: seconds for size, seconds in seconds_by_size.items() if seconds > HOUR
    }
    prepared = prepare_trips(trips)
    return reduce(
        DataFrame.unionByName,
        [_compute_nested_rollups(prepared, group) for group in (short, long) if group],
    )


def aggregate_partials(prepared: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Convert prepared trips to partial aggregates, keyed by window and duration and mergeable in any order."""
    return prepared.withColumns(
        {
            "window_start": floor_time("event_time", seconds),
            "trips": F.lit(1).cast("long"),
        }
    )


def merge_partials(
    partials: DataFrame,
    extra_keys: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Sum partial aggregates by window key, duration and ``extra_keys``, and compute any ``extra_aggs``."""
    sums = [F.sum(name).alias(name) for name in ("trips", "fare", "distance")]
    return partials.groupBy(*WINDOW_KEY, "duration", *extra_keys).agg(
        *sums, *extra_aggs
    )


def summarize_partials(
    partials: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int] = PERCENTILES,
) -> DataFrame:
    """Compute the same metrics as :func:`aggregate_metrics` from partial aggregates, grouped by ``keys``."""
    metric_aggs = _build_metric_aggregates(
        trips=F.sum("trips"), seconds=F.col("duration") * F.col("trips")
    )
    summary = percentiles_from_histogram(
        partials, keys, "duration", "trips", percentiles, metric_aggs
    )
    return summary.withColumns(
        {
            name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
            for name in percentiles
        }
    )


def finalize_window_metrics(partials: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Compute the same metrics as :func:`window_metrics` from partial aggregates."""
    return with_window_end(summarize_partials(partials, WINDOW_KEY), seconds)


def with_window_end(summary: DataFrame, seconds: int) -> DataFrame:
    """Add ``window_end`` for the given window length and select the standard output columns."""
    return summary.withColumn(
        "window_end", add_seconds("window_start", seconds)
    ).select(*WINDOW_COLUMNS)


def _compute_nested_rollups(
    prepared: DataFrame, seconds_by_size: Mapping[str, int]
) -> DataFrame:
    """Compute rollups, repartitioning partials by their enclosing ``span`` before exploding them per window size."""
    windows = [
        F.struct(
            F.lit(size).alias("window_size"),
            floor_time("window_start", seconds).alias("window_start"),
            F.lit(seconds).alias("seconds"),
        )
        for size, seconds in seconds_by_size.items()
    ]
    base_partials = merge_partials(
        aggregate_partials(prepared, math.gcd(*seconds_by_size.values()))
    )
    span = floor_time("window_start", math.lcm(*seconds_by_size.values()))
    # Without an explicit partition count, AQE would coalesce partitions based on their pre-explode size.
    num_partitions = int(prepared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_span = base_partials.withColumn("span", span).repartition(
        num_partitions, "region_id", "span"
    )
    exploded = by_span.select(
        "region_id",
        "span",
        "duration",
        "trips",
        "fare",
        "distance",
        F.inline(F.array(*windows)),
    )
    keys = [*WINDOW_KEY, "seconds", "window_size", "span"]
    rollups = summarize_partials(exploded, keys, {**PERCENTILES, "p99_duration": 99})
    return rollups.withColumn(
        "window_end", add_seconds("window_start", F.col("seconds"))
    ).select("window_size", *WINDOW_COLUMNS, "p99_duration")


def _build_metric_aggregates(trips: Column, seconds: Column) -> list[Column]:
    return [
        trips.alias("trip_count"),
        (sum_or_zero("fare") / trips).alias("avg_fare"),
        sum_or_zero("distance").alias("total_distance"),
        (sum_or_zero(seconds) / trips).alias("avg_duration"),
    ]
