"""Health metrics for the trip topics: parse rates, key normalization, duplicates, latency and partition skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.logic import any_of
from ridemeter.functions.numbers import finite, sum_or_zero
from ridemeter.functions.times import HOUR, floor_time
from ridemeter.functions.trips import (
    ARRIVAL_ORDER,
    LOG_POSITION,
    MAX_REGION,
    MEASURES,
    TRIP_FIELDS,
    region_key,
)
from ridemeter.ingest.messages import HEALTH_PING, OK, parse_messages
from ridemeter.operators.evaluation import scalar_aggregate
from ridemeter.operators.joins import salted_lookup_join
from ridemeter.operators.percentiles import exact_percentiles
from ridemeter.sources.scratch import materialize

LATENCY_TARGET_MS = 3_000


def summarize_parse_quality_by_hour(messages: DataFrame) -> DataFrame:
    """Count accepted and rejected messages, and data quality issues in accepted ones, per arrival hour."""
    is_accepted = F.col("status") == OK
    return (
        parse_messages(messages)
        .groupBy(floor_time("logged_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(is_accepted).alias("accepted_count"),
            F.count_if(~is_accepted).alias("rejected_count"),
            F.count_if(F.col("payload") == HEALTH_PING).alias("ping_count"),
            F.count_if(
                is_accepted & any_of(F.col(name).isNull() for name in MEASURES)
            ).alias("incomplete_count"),
            F.count_if(~F.col("region_id").between(1, MAX_REGION)).alias(
                "repaired_region_count"
            ),
        )
        .withColumn(
            "success_pct", 100 * F.col("accepted_count") / F.col("message_count")
        )
    )


def audit_region_keys(trips: DataFrame) -> DataFrame:
    """Count trips by region key and by the normalization, if any, applied to their region ID."""
    region = F.col("region_id")
    treatment = (
        F.when(region.isNull(), "missing")
        .when(region.between(1, MAX_REGION), "kept")
        .when(region.between(-MAX_REGION, -1), "mirrored")
        .otherwise("clamped")
    )
    return (
        trips.groupBy(region)
        .count()
        .groupBy(region_key(region).alias("region_key"), treatment.alias("treatment"))
        .agg(F.sum("count").alias("trip_count"), F.count(region).alias("raw_id_count"))
        .withColumn(
            "key_share",
            F.col("trip_count")
            / F.sum("trip_count").over(Window.partitionBy("region_key")),
        )
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return each duplicated trip ID with its delivery count, variant count and overcounted fare total."""
    trips_with_id = trips.filter("trip_id is not null")
    duplicate_ids = materialize(
        trips_with_id.groupBy("trip_id")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*ARRIVAL_ORDER)).alias("original"),
            F.max("logged_at").alias("last_logged_at"),
        )
        .filter("copies > 1")
    )
    # Duplicate IDs are rare, so few rows reach the group-by on all trip fields.
    is_duplicate = F.struct(*ARRIVAL_ORDER) != F.col("original")
    summary_cols = ["trip_id", "copies", "first_logged_at", "last_logged_at"]
    return (
        salted_lookup_join(
            trips_with_id.select(*ARRIVAL_ORDER, *TRIP_FIELDS),
            duplicate_ids,
            ["trip_id"],
            "copies",
            LOG_POSITION,
        )
        .withColumn("first_logged_at", F.col("original.logged_at"))
        .groupBy(*summary_cols, *TRIP_FIELDS[1:])
        .agg(F.sum(F.when(is_duplicate, finite(F.col("fare")))).alias("surplus"))
        .groupBy(*summary_cols)
        .agg(
            F.count("*").alias("variants"), sum_or_zero("surplus").alias("surplus_fare")
        )
        .select(
            "trip_id",
            "copies",
            "variants",
            "first_logged_at",
            "last_logged_at",
            "surplus_fare",
        )
    )


def compute_latency_by_hour(
    trips: DataFrame, target_ms: int = LATENCY_TARGET_MS
) -> DataFrame:
    """Compute exact event-to-arrival latency percentiles and the share within target, per arrival hour."""
    latencies = trips.filter("event_time is not null").select(
        floor_time("logged_at", HOUR).alias("hour_start"),
        (F.unix_millis("logged_at") - F.unix_millis("event_time")).alias("ms"),
    )
    hourly_stats = latencies.groupBy("hour_start").agg(
        F.count("*").alias("trip_count"),
        F.max("ms").alias("max_ms"),
        F.count_if(F.col("ms") < 0).alias("early_count"),
        (F.count_if(F.col("ms") <= target_ms) / F.count("*")).alias(
            "within_target_share"
        ),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    return hourly_stats.join(
        exact_percentiles(latencies, ["hour_start"], "ms", percentiles), "hour_start"
    ).select(
        "hour_start",
        "trip_count",
        *percentiles,
        "max_ms",
        "early_count",
        "within_target_share",
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each log partition's message, byte and key counts, most frequent key and load relative to the mean."""
    key, count = F.col("message_key"), F.col("count")
    partition_stats = (
        messages.groupBy("log_partition", key)
        .agg(
            F.count("*").alias("count"), F.sum(F.octet_length("payload")).alias("bytes")
        )
        .groupBy("log_partition")
        .agg(
            F.sum(count).alias("message_count"),
            sum_or_zero("bytes").alias("payload_bytes"),
            sum_or_zero(F.when(key.isNull(), count)).alias("keyless_count"),
            F.count(key).alias("key_count"),
            F.min(F.when(key.isNotNull(), F.struct(-count, key, count))).alias("top"),
        )
    )
    mean_count = scalar_aggregate(
        messages.groupBy("log_partition").count(), F.avg(count)
    )
    return partition_stats.withColumns(
        {
            "top_key": F.col("top.message_key"),
            "top_key_share": F.col("top.count") / F.col("message_count"),
            "load_ratio": F.col("message_count") / mean_count,
        }
    ).drop("top")
