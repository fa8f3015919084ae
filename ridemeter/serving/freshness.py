"""Store freshness: the delay between a window's earliest possible close and its first write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.times import HOUR, MINUTE, add_seconds, floor_time
from ridemeter.ingest.feed_health import LATENCY_TARGET_MS
from ridemeter.metrics.lateness import ALLOWED_LATENESS
from ridemeter.metrics.windows import WINDOW_KEY
from ridemeter.operators.percentiles import exact_percentiles
from ridemeter.serving.store import filter_window_writes


def compute_hourly_write_delay(
    writes: DataFrame,
    allowed_lateness: int = ALLOWED_LATENESS,
    target_ms: int = LATENCY_TARGET_MS,
) -> DataFrame:
    """Summarize first-write delay and count rewritten windows, by hour of window start.

    Delay is measured from the end of the window plus the allowed lateness.
    """
    due_at = add_seconds("window_start", MINUTE + allowed_lateness)
    delays = (
        filter_window_writes(writes)
        .groupBy(*WINDOW_KEY)
        .agg(
            (F.unix_millis(F.min("written_at")) - F.unix_millis(due_at)).alias("ms"),
            F.count("*").alias("writes"),
        )
        .withColumn("hour_start", floor_time("window_start", HOUR))
    )
    totals = delays.groupBy("hour_start").agg(
        F.count("*").alias("window_count"),
        F.count_if(F.col("writes") > 1).alias("rewritten_count"),
        (F.count_if(F.col("ms") <= target_ms) / F.count("*")).alias(
            "within_target_share"
        ),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "max_ms": 100}
    return totals.join(
        exact_percentiles(delays, ["hour_start"], "ms", percentiles), "hour_start"
    )
