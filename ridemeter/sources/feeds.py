"""Schemas and readers for the service's input feeds, stored as Parquet by feed name."""

from pyspark.sql import DataFrame, SparkSession

from ridemeter.functions.trips import TRIP_SCHEMA
from ridemeter.operators.evaluation import ensure_parallelism
from ridemeter.sources.files import stream_parquet
from ridemeter.sources.runs import resolve_current_dir

LOG_SCHEMA = "log_partition bigint, log_offset bigint, logged_at timestamp"
_LOCATION = "struct<lat double, lon double>"

SCHEMAS = {
    "trip_messages": f"{LOG_SCHEMA}, message_key string, payload string",
    "trip_events": (
        f"{LOG_SCHEMA}, {TRIP_SCHEMA}, pickup_location {_LOCATION}, dropoff_location {_LOCATION}, "
        "driver_id string, vehicle_type string, payment_method string"
    ),
    "trip_csv_lines": "file_name string, line_no bigint, line_text string",
    "trip_submissions": "submission_id bigint, received_at timestamp, payload string",
    "trip_batches": f"batch_id string, events array<struct<{TRIP_SCHEMA}>>",
    "dead_letters": f"{LOG_SCHEMA}, envelope string",
    "store_writes": "write_id bigint, written_at timestamp, store_key string, store_value string",
    "api_requests": "request_id bigint, requested_at timestamp, request_url string, response_ms double",
    "metric_samples": (
        "metric_name string, cluster_name string, job string, instance string, "
        "labels map<string, string>, sampled_at timestamp, sample_value double"
    ),
    "alert_posts": (
        "alert_name string, cluster_name string, service string, severity string, instance string, "
        "starts_at timestamp, ends_at timestamp, received_at timestamp"
    ),
}


def get_feed_path(data_dir: str, feed: str) -> str:
    """Return a feed's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{feed}.parquet"


def read_feed(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """Read Parquet from ``path`` or its current run, using the feed's schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[feed]).parquet(
        resolve_current_dir(spark, path).path
    )


def stream_feed(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """Stream the Parquet files at ``path`` with the feed's schema."""
    return stream_parquet(spark, path, SCHEMAS[feed])


def load(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the named feed from ``data_dir``."""
    return spark.read.schema(SCHEMAS[feed]).parquet(get_feed_path(data_dir, feed))


def load_for_parsing(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Like :func:`load`, but repartition small feeds so that text parsing uses all cores."""
    return ensure_parallelism(load(spark, data_dir, feed))
