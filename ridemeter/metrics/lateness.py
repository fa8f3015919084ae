"""Measure the impact of late data on streaming metrics, using the event log.

A row's *high watermark* (``high_mark``) is the maximum event time at earlier offsets in its log
partition, and its watermark is that value minus the allowed lateness. A row is late if its event
time is before the watermark. It is dropped only if its entire one-minute window is before the watermark.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.numbers import sum_or_zero
from ridemeter.functions.times import (
    MINUTE,
    add_seconds,
    floor_time,
    seconds_between,
    utc_date,
    format_utc_timestamp,
)
from ridemeter.functions.trips import LOG_POSITION
from ridemeter.metrics.windows import prepare_trips
from ridemeter.operators.ordering import with_preceding_aggregates

ALLOWED_LATENESS = 5 * MINUTE
IDLE_SECONDS = 10
CANDIDATE_ALLOWANCES = (0, 20, 60, 300, 1_800, 3_600)

_OFFSETS_PER_BLOCK = 65_536


def with_high_watermark(trips: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Drop rows with no event time and add ``high_mark``, which is null for a partition's first row.

    When resuming a log, ``start`` provides the initial ``high_mark`` for each ``log_partition``.
    """
    return with_preceding_aggregates(
        trips.filter("event_time is not null"),
        keys=["log_partition"],
        order=["log_offset"],
        block=F.floor(F.col("log_offset") / _OFFSETS_PER_BLOCK),
        aggregates={"high_mark": (F.max, F.col("event_time"))},
        start=start,
    )


def is_dropped(allowed_lateness: int = ALLOWED_LATENESS) -> Column:
    """Return whether a row's one-minute window had already closed, based on its ``high_mark``."""
    closes_at = add_seconds(floor_time("event_time", MINUTE), MINUTE + allowed_lateness)
    return F.coalesce(closes_at <= F.col("high_mark"), F.lit(False))


def assign_windows(trips: DataFrame) -> DataFrame:
    """Assign each trip to a one-minute tumbling window, with a label for logging."""
    start = floor_time("event_time", MINUTE)
    end = add_seconds(start, MINUTE)
    return trips.select(
        *LOG_POSITION,
        "trip_id",
        F.unix_millis("event_time").alias("event_millis"),
        start.alias("window_start"),
        end.alias("window_end"),
        F.concat(
            F.lit("["),
            format_utc_timestamp(start),
            F.lit(" - "),
            format_utc_timestamp(end),
            F.lit("]"),
        ).alias("window_label"),
    )


def find_late_trips(
    trips: DataFrame, allowed_lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Return late trips and whether each was dropped, using the watermark's millisecond precision."""
    watermark_ms = F.unix_millis(add_seconds("high_mark", -allowed_lateness))
    delays_df = with_high_watermark(trips).select(
        *LOG_POSITION,
        "trip_id",
        "region_id",
        "event_time",
        F.timestamp_millis(watermark_ms).alias("watermark"),
        (watermark_ms - F.unix_millis("event_time")).alias("delay_ms"),
        is_dropped(allowed_lateness).alias("window_closed"),
    )
    return delays_df.filter("delay_ms > 0")


def summarize_dropped_trips(
    trips: DataFrame, allowed_lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Summarize dropped trips, their fares and the affected windows per region and UTC date."""
    dropped = is_dropped(allowed_lateness)
    windows_df = (
        with_high_watermark(prepare_trips(trips))
        .groupBy("region_id", floor_time("event_time", MINUTE).alias("window_start"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(dropped).alias("dropped"),
            F.sum(F.when(dropped, F.col("fare"))).alias("fare"),
        )
    )
    return windows_df.groupBy(
        "region_id", utc_date("window_start").alias("event_date")
    ).agg(
        F.sum("trips").alias("trip_count"),
        F.sum("dropped").alias("dropped_trips"),
        sum_or_zero("fare").alias("dropped_fare"),
        F.count("*").alias("window_count"),
        F.expr("count_if(dropped > 0 and dropped < trips)").alias("short_windows"),
        F.expr("count_if(dropped = trips)").alias("lost_windows"),
    )


def compare_lateness_allowances(
    trips: DataFrame, allowances: Sequence[int] = CANDIDATE_ALLOWANCES
) -> DataFrame:
    """Count late and dropped trips for each allowed lateness value in a single pass."""
    agg_exprs = [
        F.struct(
            F.lit(allowed_lateness).alias("allowance_seconds"),
            F.count("*").alias("trip_count"),
            F.count_if(
                add_seconds("event_time", allowed_lateness) < F.col("high_mark")
            ).alias("late_trips"),
            F.count_if(is_dropped(allowed_lateness)).alias("dropped_trips"),
        )
        for allowed_lateness in allowances
    ]
    return (
        with_high_watermark(trips)
        .agg(F.array(*agg_exprs).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("dropped_share", F.try_divide("dropped_trips", "trip_count"))
    )


def arrival_tick() -> Column:
    """Return the end of the minute in which a row was logged."""
    return add_seconds(floor_time("logged_at", MINUTE), MINUTE)


def compute_watermark_progress(
    trips: DataFrame,
    allowed_lateness: int = ALLOWED_LATENESS,
    idle_timeout: int = IDLE_SECONDS,
) -> DataFrame:
    """Compute the topic's watermark and its lag at the end of each minute that has arrivals."""
    arrivals = trips.filter("event_time is not null").withColumn("tick", arrival_tick())
    return compute_global_watermarks(
        arrivals, allowed_lateness, idle_timeout
    ).withColumn("lag_seconds", seconds_between("watermark", "tick"))


def compute_global_watermarks(
    arrivals: DataFrame,
    allowed_lateness: int = ALLOWED_LATENESS,
    idle_timeout: int = IDLE_SECONDS,
) -> DataFrame:
    """Compute ``active_partitions`` and the topic-wide ``watermark`` at each ``tick`` in ``arrivals``.

    The watermark is the minimum across log partitions that received a row in the last ``idle_timeout``
    seconds, or the maximum across all partitions if they are all idle. It never decreases.
    """
    if not 0 <= idle_timeout <= MINUTE:
        raise ValueError(
            f"idle must be between 0 and {MINUTE} seconds, but is {idle_timeout}"
        )
    high_watermarks_df = (
        arrivals.groupBy("log_partition", "tick")
        .agg(
            F.max("event_time").alias("newest"),
            F.max("logged_at").alias("last_arrival"),
        )
        .withColumn(
            "mark",
            F.max("newest").over(Window.partitionBy("log_partition").orderBy("tick")),
        )
    )
    is_active = add_seconds("last_arrival", idle_timeout) >= F.col("tick")
    ticks_df = high_watermarks_df.groupBy("tick").agg(
        F.count_if(is_active).alias("active_partitions"),
        F.min(F.when(is_active, F.col("mark"))).alias("slowest_active"),
        F.max("mark").alias("fastest"),
    )
    # An unpartitioned window is safe here: there is one aggregated row per minute, regardless of trip volume.
    cumulative_window = Window.orderBy("tick")
    return ticks_df.withColumn(
        "candidate",
        F.coalesce("slowest_active", F.max("fastest").over(cumulative_window)),
    ).select(
        "tick",
        "active_partitions",
        add_seconds(
            F.max("candidate").over(cumulative_window), -allowed_lateness
        ).alias("watermark"),
    )
