"""Generate realistic synthetic trips for load tests.

Every random value is a hash of the seed and the trip's index, so the output is deterministic for
a given seed regardless of partitioning, and failed tasks can be retried safely.
"""

import math
from datetime import UTC, datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.functions.numbers import clamp
from ridemeter.functions.times import HOUR, MICROS_PER_SECOND, MINUTE
from ridemeter.functions.trips import TRIP_FIELDS


class RegionProfile(NamedTuple):
    """A region's share of trips, duration range in seconds and fare rates in USD."""

    share: float
    shortest: int
    longest: int
    base_fare: float
    per_km: float


# Regions 1 to 5.
REGIONS = (
    RegionProfile(0.30, 300, 2400, 6.0, 1.6),
    RegionProfile(0.20, 600, 3600, 5.0, 1.1),
    RegionProfile(0.15, 900, 4800, 12.0, 1.7),
    RegionProfile(0.15, 240, 1800, 4.0, 1.2),
    RegionProfile(0.20, 1200, 5400, 14.0, 1.9),
)
FARE_PER_MINUTE = 0.25
# Speeds and fares have log-normal noise, with these factors as the geometric standard deviations.
TYPICAL_SPEED_KMH = 24.0
SPEED_NOISE_FACTOR = 1.22
FARE_NOISE_FACTOR = 1.04
DISTANCE_LIMITS = (0.5, 50.0)
FARE_LIMITS = (5.0, 100.0)

SERVICE_START = datetime(2025, 8, 17, 6, tzinfo=UTC)
SERVICE_MINUTES = 18 * 60
# Evenly spaced event times are shifted toward two daily peaks and jittered, by under an hour in total.
PEAK_MINUTES = (150, 690)
PEAK_SHIFT_MINUTES = 42
JITTER_MINUTES = 12

_TRIPS_PER_TASK = 2_000_000


def generate_trips(
    spark: SparkSession, count: int, seed: int, partitions: int | None = None
) -> DataFrame:
    """Generate ``count`` trips across one service day, roughly in event-time order."""
    if count < 0:
        raise ValueError(f"count must not be negative, but is {count}")

    def sample_uniform(salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}/{salt}"), "id"), 12)
        return low + (high - low) * (bits + 0.5) / 2.0**52

    def sample_normal(salt: str) -> Column:
        # Box-Muller transform.
        return F.sqrt(-2 * F.log(sample_uniform(f"{salt} radius"))) * F.cos(
            sample_uniform(f"{salt} angle", 0.0, math.tau)
        )

    def get_region_attr(attribute: str) -> Column:
        return F.get(
            F.lit([getattr(region, attribute) for region in REGIONS]),
            F.col("region_id").cast("int") - 1,
        )

    thresholds = accumulate(region.share for region in REGIONS[:-1])
    region_id = sum(
        ((F.col("draw") >= threshold).cast("long") for threshold in thresholds),
        F.lit(1),
    )

    base_minute = F.col("id") * SERVICE_MINUTES / max(count, 1)
    morning_peak, evening_peak = PEAK_MINUTES
    peak_shift = -PEAK_SHIFT_MINUTES * F.sin(
        math.tau * (base_minute - morning_peak) / (evening_peak - morning_peak)
    )
    event_minute = (
        base_minute
        + peak_shift
        + sample_uniform("time", -JITTER_MINUTES, JITTER_MINUTES)
    )
    offset_micros = (
        clamp(event_minute, 0, SERVICE_MINUTES - 1) * MINUTE * MICROS_PER_SECOND
    ).cast("long")

    shortest = get_region_attr("shortest")
    longest = get_region_attr("longest")
    duration = clamp(
        (shortest + longest) / 2 + sample_normal("duration") * (longest - shortest) / 6,
        shortest,
        longest,
    )

    distance = (
        F.col("duration")
        / HOUR
        * TYPICAL_SPEED_KMH
        * F.pow(SPEED_NOISE_FACTOR, sample_normal("speed"))
    )
    metered_fare = (
        get_region_attr("per_km") * F.col("distance")
        + FARE_PER_MINUTE * F.col("duration") / MINUTE
    )
    fare = (get_region_attr("base_fare") + metered_fare) * F.pow(
        FARE_NOISE_FACTOR, sample_normal("fare")
    )

    id_text = F.col("id").cast("string")
    partitions = partitions or max(
        spark.sparkContext.defaultParallelism, count // _TRIPS_PER_TASK
    )
    return (
        spark.range(count, numPartitions=partitions)
        .withColumn("draw", sample_uniform("region"))
        .withColumn("region_id", region_id)
        .withColumns(
            {
                "trip_id": F.concat(
                    F.lit("trip_"),
                    F.lpad(id_text, F.greatest(F.length(id_text), F.lit(6)), "0"),
                ),
                "event_time": F.timestamp_micros(
                    F.unix_micros(F.lit(SERVICE_START)) + offset_micros
                ),
                "duration": F.rint(duration).cast("int"),
            }
        )
        .withColumn("distance", F.rint(clamp(distance, *DISTANCE_LIMITS) * 10) / 10)
        .withColumn("fare", F.rint(clamp(fare, *FARE_LIMITS) * 100) / 100)
        .select(*TRIP_FIELDS)
    )
