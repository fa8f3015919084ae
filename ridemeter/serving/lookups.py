"""Metrics API lookup queries over the stored windows."""

import math
from collections.abc import Sequence
from datetime import datetime
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.times import HOUR, MINUTE, add_seconds, floor_time
from ridemeter.functions.trips import MAX_REGION
from ridemeter.metrics.windows import METRICS, PERCENTILES, WINDOW_KEY, window_seconds
from ridemeter.operators.ordering import top_n_per_key
from ridemeter.serving.stored_windows import StoredWindows

STORED_WINDOW_SIZE = "1m"
RANKING_METRICS = ("trip_count", "avg_fare", "total_distance")
# Stored percentiles can't be re-aggregated, so rollups include only these metrics.
ROLLUP_METRICS = (*RANKING_METRICS, "avg_duration")


def get_latest_metrics(
    stored: StoredWindows,
    region_id: int | None = None,
    window: str = STORED_WINDOW_SIZE,
) -> DataFrame:
    """Return the latest window for one region, or for each of regions 1 to 100, with an HTTP ``status``.

    The status is 404 if there is no window or its value is empty, and 500 if the value is corrupt.
    A corrupt window never falls back to an older one. Only the latest values are parsed, and a
    single-region lookup scans older partitions only if the region is missing from the latest one.
    """
    if window != STORED_WINDOW_SIZE:
        raise ValueError(
            f"only the {STORED_WINDOW_SIZE} window is stored, not {window!r}"
        )
    stored = stored.of_region(region_id)
    if region_id is None or stored.newest_date is None:
        candidates = _exclude_deleted(stored)
    elif (candidates := _exclude_deleted(stored.on_newest_date())).writes.isEmpty():
        candidates = _exclude_deleted(stored)
    is_corrupt = F.col("store_value") != "" if stored.is_encoded else F.lit(False)
    status = (
        F.when(F.col("value").isNotNull(), HTTPStatus.OK.value)
        .when(is_corrupt, HTTPStatus.INTERNAL_SERVER_ERROR.value)
        .otherwise(HTTPStatus.NOT_FOUND.value)
    )
    regions = (
        range(1, MAX_REGION + 1)
        if region_id is None
        else range(region_id, region_id + 1)
    )
    fields = [f"value.{name}" for name in ("window_start", "window_end", *METRICS)]
    return candidates.newest_writes(regions).select(
        "region_id", status.alias("status"), *fields
    )


def get_top_regions(
    stored: StoredWindows,
    metrics: Sequence[str] = RANKING_METRICS,
    limit: int = 10,
    window: str = STORED_WINDOW_SIZE,
) -> DataFrame:
    """Return the top regions for each metric, based on their latest window. The lower region ID breaks ties."""
    validate_ranking_metrics(metrics)
    latest = (
        stored.newest_entries()
        if window == STORED_WINDOW_SIZE
        else get_latest_rollups(stored, window_seconds(window))
    )
    unpivoted = latest.unpivot(
        list(WINDOW_KEY), list(metrics), "metric", "metric_value"
    )
    metric_value = F.col("metric_value").cast("double")
    with_sort_key = unpivoted.withColumn("descending", -metric_value)
    ranked = top_n_per_key(
        with_sort_key, ["metric"], ["descending", "region_id"], limit, "place"
    )
    return ranked.select(
        "metric",
        F.col("place").cast("int").alias("region_rank"),
        *WINDOW_KEY,
        metric_value,
    )


def get_timeline(
    stored: StoredWindows,
    region_id: int | None = None,
    hours: int = 1,
    as_of: datetime | None = None,
    window: str = STORED_WINDOW_SIZE,
) -> DataFrame:
    """Return a zero-filled timeline of the last ``hours`` for each region with an entry in that range.

    The range ends at the minute containing ``as_of``, defaulting to the latest entry across all regions.
    """
    if hours < 1:
        raise ValueError(f"hours must be at least 1, but is {hours}")
    seconds = window_seconds(window)
    num_windows = math.ceil(hours * HOUR / seconds)
    now = _get_current_minute(stored, as_of)
    range_start = (now if window == STORED_WINDOW_SIZE else now - now % seconds) - (
        num_windows - 1
    ) * seconds
    windows = stored.of_region(region_id).between(range_start, now + 1).entries()
    if window != STORED_WINDOW_SIZE:
        windows = roll_up_windows(windows, seconds).withColumns(
            dict.fromkeys(PERCENTILES, F.lit(None).cast("double"))
        )
    elapsed = F.unix_seconds("window_start") - range_start
    aligned = windows.filter(elapsed % seconds == 0).withColumn(
        "own_step", (elapsed / seconds).cast("long")
    )
    # Each window generates rows for the gap that follows it. A region's first window also fills the leading gap.
    window_spec = Window.partitionBy("region_id").orderBy("own_step")
    fill_bounds = {
        "first": F.when(F.lag("own_step").over(window_spec).isNull(), 0).otherwise(
            F.col("own_step")
        ),
        "last": F.lead("own_step", default=num_windows).over(window_spec) - 1,
    }
    has_entry = F.col("step") == F.col("own_step")
    return (
        aligned.withColumns(fill_bounds)
        .withColumn("step", F.explode(F.sequence("first", "last")))
        .select(
            "region_id",
            F.timestamp_seconds(range_start + F.col("step") * seconds).alias(
                "window_start"
            ),
            has_entry.alias("has_entry"),
            *[
                F.when(has_entry, F.col(name)).otherwise(0).alias(name)
                for name in METRICS
            ],
        )
    )


def get_rollup_window(
    stored: StoredWindows,
    size: str = "5m",
    offset: int = 1,
    as_of: datetime | None = None,
    region_id: int | None = None,
) -> DataFrame:
    """Roll up one-minute entries into the window ``offset`` steps before the current one, for one or all regions."""
    if offset < 0:
        raise ValueError(f"offset must not be negative, but is {offset}")
    seconds = window_seconds(size)
    start = (_get_current_minute(stored, as_of) // seconds - offset) * seconds
    rollups = roll_up_windows(
        stored.of_region(region_id).between(start, start + seconds).entries(), seconds
    )
    end = add_seconds("window_start", seconds).alias("window_end")
    return rollups.select(*WINDOW_KEY, end, "minute_count", *ROLLUP_METRICS)


def roll_up_windows(
    entries: DataFrame, seconds: Column | int, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate entries into tumbling windows of ``seconds``, with a ``minute_count`` and trip-weighted means."""

    def weighted_mean(name: str) -> Column:
        mean = F.try_divide(
            F.sum(F.col(name) * F.col("trip_count")), F.sum("trip_count")
        )
        return F.coalesce(mean, F.lit(0.0)).alias(name)

    return entries.groupBy(
        *extra_keys,
        "region_id",
        floor_time("window_start", seconds).alias("window_start"),
    ).agg(
        F.count("*").alias("minute_count"),
        F.sum("trip_count").alias("trip_count"),
        weighted_mean("avg_fare"),
        F.sum("total_distance").alias("total_distance"),
        weighted_mean("avg_duration"),
    )


def get_latest_rollups(stored: StoredWindows, seconds: int) -> DataFrame:
    """Return each region's latest tumbling window of ``seconds``, decoding only the values in that window."""
    rollup_start = floor_time("window_start", seconds).alias("span")
    latest_keys = stored.newest_entries().select("region_id", rollup_start)
    matching_writes = stored.writes.select("*", rollup_start).join(
        latest_keys, latest_keys.columns, "left_semi"
    )
    return roll_up_windows(StoredWindows(matching_writes).entries(), seconds)


def validate_ranking_metrics(metrics: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``metrics`` is empty or contains an unsupported ranking metric."""
    if not metrics or not set(metrics) <= set(RANKING_METRICS):
        raise ValueError(
            f"cannot rank by {list(metrics)}; choose from {', '.join(RANKING_METRICS)}"
        )


def _exclude_deleted(stored: StoredWindows) -> StoredWindows:
    """Filter deleted windows out of a typed table so they are treated as missing rather than corrupt."""
    return stored if stored.is_encoded else StoredWindows(stored.entries())


def _get_current_minute(stored: StoredWindows, as_of: datetime | None) -> int:
    """Return the minute of ``as_of`` in epoch seconds, defaulting to the latest entry's (arbitrarily 0 if none)."""
    return (
        (stored.newest_start() or 0)
        if as_of is None
        else int(as_of.timestamp() // MINUTE) * MINUTE
    )
