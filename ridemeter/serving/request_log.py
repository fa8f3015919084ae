"""Usage, latency and data freshness metrics derived from the API request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.numbers import finite
from ridemeter.functions.text import is_full_match
from ridemeter.functions.times import (
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    interval_index,
    seconds_between,
)
from ridemeter.operators.evaluation import scalar_aggregate
from ridemeter.operators.ordering import last_per_key, with_preceding_aggregates
from ridemeter.operators.percentiles import exact_percentiles
from ridemeter.serving.lookups import STORED_WINDOW_SIZE
from ridemeter.serving.store import filter_window_writes
from ridemeter.sources.scratch import materialize

# Latency thresholds at or above which a request counts as slow.
SLOW_HEALTH_CHECK_MS = 200
SLOW_REQUEST_MS = 100

REGION_PATH = "/metrics/region/"
TOP_REGIONS_PATH = "/metrics/regions/top"
TIMELINE_PATH = "/metrics/timeline/"


def extract_request_path() -> Column:
    """Return the request URL without its query string."""
    return F.substring_index("request_url", "?", 1)


def extract_query_parameter(name: str, default: str) -> Column:
    """Return the raw value of a query parameter's last occurrence, or ``default`` if it is absent."""
    query = F.concat(
        F.lit("&"), F.substr("request_url", F.length(extract_request_path()) + 2)
    )
    value = F.substring_index(F.substring_index(query, f"&{name}=", -1), "&", 1)
    return F.when(query.contains(f"&{name}="), value).otherwise(default)


def compute_endpoint_latency(requests_df: DataFrame) -> DataFrame:
    """Compute request counts, latency statistics and slow request counts per endpoint and hour."""
    path = extract_request_path()
    endpoint = (
        F.when(path == "/health", "health")
        .when(path == "/metrics", "scrape")
        .when(path == TOP_REGIONS_PATH, "top")
        .when(path.startswith(REGION_PATH), "region")
        .when(path.startswith(TIMELINE_PATH), "timeline")
        .otherwise("other")
    )
    group_keys = ["endpoint", "hour_start"]
    classified_df = requests_df.select(
        "request_id",
        endpoint.alias("endpoint"),
        floor_time("requested_at", HOUR).alias("hour_start"),
        finite(F.col("response_ms")).alias("ms"),
    )
    deduplicated_df = materialize(classified_df.distinct())
    is_slow = F.col("ms") >= F.when(
        F.col("endpoint") == "health", SLOW_HEALTH_CHECK_MS
    ).otherwise(SLOW_REQUEST_MS)
    totals_df = deduplicated_df.groupBy(*group_keys).agg(
        F.count("*").alias("request_count"),
        F.count("ms").alias("timed_count"),
        F.avg("ms").alias("avg_ms"),
        F.count_if(is_slow).alias("slow_count"),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95}
    return totals_df.join(
        exact_percentiles(deduplicated_df, group_keys, "ms", percentiles),
        group_keys,
        "left",
    ).select(
        *group_keys,
        "request_count",
        "timed_count",
        "avg_ms",
        *percentiles,
        "slow_count",
    )


def find_frequent_urls(requests_df: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the URLs that account for at least ``min_percent`` percent of all requests.

    Deduplication already requires a shuffle, after which exact counts cost little more than a
    sketch, so ``estimated_requests`` is exact.
    """
    deduplicated_df = requests_df.select("request_id", "request_url").distinct()
    return (
        deduplicated_df.groupBy("request_url")
        .agg(F.count("*").alias("estimated_requests"))
        .withColumn("total_requests", scalar_aggregate(deduplicated_df, F.count("*")))
        .filter(
            F.col("estimated_requests") * 100 >= F.col("total_requests") * min_percent
        )
    )


def replay_lookups(
    requests_df: DataFrame, writes_df: DataFrame, block_seconds: int = MINUTE
) -> DataFrame:
    """Find the write each region lookup would have seen at request time, and its staleness.

    This as-of join unions lookups and writes into one timeline per region and forward-fills the
    latest write of the latest window, so each lookup matches at most one write. Each region's
    timeline is processed in blocks of ``block_seconds``.
    """
    lookups_df = (
        requests_df.filter(
            is_full_match(extract_request_path(), rf"{REGION_PATH}\d{{1,10}}")
        )
        .select(
            "request_id",
            F.substring_index(extract_request_path(), "/", -1)
            .try_cast("long")
            .alias("region_id"),
            F.col("requested_at").alias("at"),
            (
                extract_query_parameter("window", STORED_WINDOW_SIZE)
                != STORED_WINDOW_SIZE
            ).alias("bad_window"),
        )
        .distinct()
    )
    window_writes_df = filter_window_writes(writes_df).select(
        "region_id", F.col("written_at").alias("at"), "window_start", "write_id"
    )
    candidates_df = last_per_key(
        window_writes_df, ["at", "region_id"], ["window_start", "write_id"]
    ).select(
        "region_id", "at", F.struct("window_start", "at", "write_id").alias("write")
    )
    # Writes have a null request_id, so they sort before lookups with the same timestamp.
    resolved_df = with_preceding_aggregates(
        materialize(lookups_df.unionByName(candidates_df, allowMissingColumns=True)),
        keys=["region_id"],
        order=["at", "request_id"],
        block=interval_index("at", block_seconds),
        aggregates={"best": (F.max, F.col("write"))},
    ).filter("request_id is not null")
    visible_write = F.when(~F.col("bad_window"), F.col("best"))
    outcome = (
        F.when(F.col("bad_window"), "bad_window")
        .when(visible_write.isNull(), "not_found")
        .otherwise("found")
    )
    return resolved_df.select(
        "request_id",
        "region_id",
        outcome.alias("outcome"),
        visible_write["write_id"].alias("write_id"),
        visible_write["window_start"].alias("window_start"),
        seconds_between(add_seconds(visible_write["window_start"], MINUTE), "at").alias(
            "staleness_seconds"
        ),
    )
