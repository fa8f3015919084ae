"""Queries for window metrics and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.ingest.messages import parse_accepted_trips
from ridemeter.jobs.store_upkeep import rebuild_history
from ridemeter.metrics import lateness, windows
from ridemeter.sources.feeds import load, load_for_parsing
from ridemeter.sources.scratch import create_scratch_dir


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, averages, total distance and exact duration percentiles per region and minute."""
    return windows.window_metrics(load(spark, data_dir, "trip_events"))


def window_metrics_arrival_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute metrics from the message log, using arrival time when event time is missing or invalid."""
    messages = load_for_parsing(spark, data_dir, "trip_messages")
    return windows.window_metrics(
        parse_accepted_trips(messages, fallback_time=F.col("logged_at"))
    )


def window_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region metrics for five-minute, hourly and daily windows, with exact percentiles up to p99."""
    return windows.compute_window_rollups(load(spark, data_dir, "trip_events"))


def window_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to its one-minute tumbling window."""
    return lateness.assign_windows(load(spark, data_dir, "trip_events"))


def trip_metrics_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metrics history from the full message log, including late trips."""
    work_dir = create_scratch_dir(spark, "rebuild")
    return rebuild_history(
        load_for_parsing(spark, data_dir, "trip_messages"),
        f"{work_dir}/history",
        f"{work_dir}/rejects",
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that arrived behind the five-minute watermark."""
    return lateness.find_late_trips(load(spark, data_dir, "trip_events"))


def late_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the trips, revenue and windows lost to late arrival per region and day."""
    return lateness.summarize_dropped_trips(load(spark, data_dir, "trip_events"))


def lateness_allowance_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late and dropped trip counts for allowed lateness from zero to one hour."""
    return lateness.compare_lateness_allowances(load(spark, data_dir, "trip_events"))


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watermark and its lag behind arrival time per minute, ignoring idle log partitions."""
    return lateness.compute_watermark_progress(load(spark, data_dir, "trip_events"))
