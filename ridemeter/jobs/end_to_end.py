"""End-to-end pipeline from CSV ingestion to serving lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.jobs.csv_publishing import replay_csv
from ridemeter.metrics.windows import METRICS
from ridemeter.serving.lookups import get_latest_metrics
from ridemeter.serving.stored_windows import StoredWindows
from ridemeter.sources.topics import open_topic
from ridemeter.streaming.trip_metrics import run_trip_metrics


def run_csv_to_serving(lines: DataFrame, work_dir: str) -> DataFrame:
    """Publish CSV lines, stream them into the store, and return the latest metrics for each stored region.

    The topic, reports, metrics store, dead letters and streaming state are all written under ``work_dir``.
    """
    spark = lines.sparkSession
    topic_path = f"{work_dir}/topic"
    replay_csv(lines, open_topic(spark, topic_path), f"{work_dir}/reports")
    store = run_trip_metrics(
        spark,
        topic_path,
        f"{work_dir}/store",
        f"{work_dir}/dead_letters",
        f"{work_dir}/state",
    )
    stored_windows = StoredWindows.open(spark, store.path)
    totals = [
        F.count("*").alias("stored_windows"),
        F.sum("trip_count").alias("stored_trips"),
    ]
    latest_metrics = get_latest_metrics(stored_windows).join(
        stored_windows.entries().groupBy("region_id").agg(*totals), "region_id"
    )
    return latest_metrics.select(
        "region_id",
        "window_start",
        "window_end",
        "stored_windows",
        "stored_trips",
        *METRICS,
    )
