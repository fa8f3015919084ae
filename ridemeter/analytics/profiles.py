"""Data profiling for trip feeds: region distribution, and summary statistics and histograms of the measures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.numbers import finite
from ridemeter.functions.trips import MEASURES
from ridemeter.ingest.validation import filter_valid_trips
from ridemeter.operators.evaluation import scalar_aggregate

BIN_WIDTHS = {"fare": 5, "duration": 300, "distance": 2}


def compute_region_distribution(trips: DataFrame) -> DataFrame:
    """Compute each region's trip count and percentage of the total, without validating the input."""
    counts = trips.groupBy("region_id").agg(F.count("*").alias("trip_count"))
    return counts.withColumn(
        "trip_pct",
        100 * F.col("trip_count") / scalar_aggregate(counts, F.sum("trip_count")),
    )


def profile_measures(trips: DataFrame) -> DataFrame:
    """Compute finite and missing value counts, min, max and mean per measure, plus the feed's event-time range."""

    def build_profile(measure: str) -> Column:
        value = finite(F.col(measure).cast("double"))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("value_count"),
            (F.count("*") - F.count(value)).alias("missing_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("avg_value"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )

    return trips.agg(F.array(*map(build_profile, MEASURES)).alias("profiles")).select(
        F.inline("profiles")
    )


def compute_measure_histograms(trips: DataFrame) -> DataFrame:
    """Compute a histogram of valid trips per region and measure, with each bin's share and cumulative share."""
    bins = [
        F.struct(
            F.lit(name).alias("measure"),
            (F.floor(F.col(name) / width) * width).cast("int").alias("bin_start"),
        )
        for name, width in BIN_WIDTHS.items()
    ]
    bin_window = Window.partitionBy("region_id", "measure").orderBy("bin_start")
    total = F.sum("trip_count").over(
        bin_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        filter_valid_trips(trips)
        .select("region_id", F.inline(F.array(*bins)))
        .groupBy("region_id", "measure", "bin_start")
        .agg(F.count("*").alias("trip_count"))
        .withColumn("share", F.col("trip_count") / total)
        .withColumn("cumulative_share", F.sum("trip_count").over(bin_window) / total)
    )
