"""Daily and all-time approximate aggregates per region, computed from bounded-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.times import utc_date
from ridemeter.metrics.windows import prepare_trips

ALL_TIME = "all"

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
# 2^14 registers give distinct counts a standard error of 0.8%, in about 8 KB.
HLL_LG_CONFIG_K = 14

_PERCENTILES = {"p50_duration": 0.5, "p95_duration": 0.95, "p99_duration": 0.99}
_SKETCH_ID_COLUMNS = {"trips": "trip_id", "drivers": "driver_id"}


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 durations per region and ``period``."""
    durations = (
        prepare_trips(trips)
        .filter("duration is not null")
        .withColumn("event_date", utc_date("event_time"))
    )
    estimates = F.percentile_approx(
        "duration", list(_PERCENTILES.values()), PERCENTILE_ACCURACY
    ).cast("array<double>")
    return _aggregate_by_period(
        durations, F.count("*").alias("duration_count"), estimates.alias("estimates")
    ).select(
        "region_id",
        "period",
        "duration_count",
        *[
            F.get("estimates", index).alias(name)
            for index, name in enumerate(_PERCENTILES)
        ],
    )


def build_daily_id_sketches(trips: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of trip and driver ids per region and UTC ``event_date``."""
    # Prefix the ids because sketches skip empty strings. Null ids stay null and are skipped.
    sketches = [
        F.hll_sketch_agg(F.concat(F.lit("#"), column), HLL_LG_CONFIG_K).alias(
            f"{name}_sketch"
        )
        for name, column in _SKETCH_ID_COLUMNS.items()
    ]
    grouped = prepare_trips(trips).groupBy(
        "region_id", utc_date("event_time").alias("event_date")
    )
    return grouped.agg(F.count("*").alias("row_count"), *sketches)


def estimate_distinct_ids_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct id counts per region and ``period`` from daily sketches."""
    return _aggregate_by_period(sketches, *_sketch_merge_aggregates())


def estimate_distinct_ids_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct id counts per region over an inclusive date range from daily sketches."""
    return (
        sketches.filter(F.col("event_date").between(start_date, end_date))
        .groupBy("region_id")
        .agg(*_sketch_merge_aggregates())
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(
                f"distinct_{name}"
            )
            for name in _SKETCH_ID_COLUMNS
        ],
    ]


def _aggregate_by_period(df: DataFrame, *aggregates: Column) -> DataFrame:
    grouped = df.groupingSets(
        [["region_id", "event_date"], ["region_id"]], "region_id", "event_date"
    )
    period = F.coalesce(F.col("event_date").cast("string"), F.lit(ALL_TIME))
    return (
        grouped.agg(*aggregates)
        .withColumn("event_date", period)
        .withColumnRenamed("event_date", "period")
    )
