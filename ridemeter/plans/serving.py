"""Queries for the serving store and its API."""

from pyspark.sql import DataFrame, SparkSession

from ridemeter.jobs import request_serving, store_upkeep
from ridemeter.serving import freshness, lookups, request_log
from ridemeter.serving.store import MetricsStore
from ridemeter.serving.stored_windows import StoredWindows
from ridemeter.sources.feeds import load
from ridemeter.sources.scratch import create_scratch_dir


def metrics_store_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new window metrics and return the store's contents with the merge outcome for each key."""
    return store_upkeep.merge_window_metrics(
        load(spark, data_dir, "trip_events"), _restore_store(spark, data_dir)
    )


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store's write log into a typed table with the latest version of each window."""
    work_dir = create_scratch_dir(spark, "compaction")
    return store_upkeep.compact_writes(
        load(spark, data_dir, "store_writes"),
        f"{work_dir}/entries",
        f"{work_dir}/set_aside",
    )


def store_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the one-hour TTL to the store and report which keys expired."""
    return store_upkeep.expire_windows(_restore_store(spark, data_dir))


def store_write_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly delay from window close to store write against the three-second target."""
    return freshness.compute_hourly_write_delay(load(spark, data_dir, "store_writes"))


def region_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API's latest-metrics response for each region, including error responses."""
    return lookups.get_latest_metrics(_load_stored_windows(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by trip count, average fare and total distance in their latest window."""
    return lookups.get_top_regions(_load_stored_windows(spark, data_dir))


def region_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's gap-filled, per-minute metrics for the last hour."""
    return lookups.get_timeline(_load_stored_windows(spark, data_dir))


def region_previous_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored one-minute windows into each region's previous five-minute window."""
    return lookups.get_rollup_window(_load_stored_windows(spark, data_dir))


def lookup_replay_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored window and its staleness as of each logged region lookup."""
    return request_log.replay_lookups(
        load(spark, data_dir, "api_requests"), load(spark, data_dir, "store_writes")
    )


def request_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each logged timeline and ranking request from the store's state as of the request time."""
    work_dir = create_scratch_dir(spark, "request-serving")
    requests, writes = (
        load(spark, data_dir, feed) for feed in ("api_requests", "store_writes")
    )
    return request_serving.serve_requests(
        requests, writes, f"{work_dir}/history", f"{work_dir}/refused"
    )


def api_endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute API request counts and response times per endpoint and hour."""
    return request_log.compute_endpoint_latency(load(spark, data_dir, "api_requests"))


def approx_hot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that receive at least 1% of all requests, as candidates for caching."""
    return request_log.find_frequent_urls(load(spark, data_dir, "api_requests"))


def _load_stored_windows(spark: SparkSession, data_dir: str) -> StoredWindows:
    return StoredWindows.of_log(load(spark, data_dir, "store_writes"))


def _restore_store(spark: SparkSession, data_dir: str) -> MetricsStore:
    store = MetricsStore(spark, create_scratch_dir(spark, "store"))
    store.restore(load(spark, data_dir, "store_writes"))
    return store
