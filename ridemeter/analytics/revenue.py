"""Revenue, fare trends and region rankings, computed from valid trips only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.times import HOUR, interval_index, utc_date
from ridemeter.functions.trips import ARRIVAL_ORDER
from ridemeter.ingest.validation import filter_valid_trips
from ridemeter.operators.ordering import first_per_key, with_trailing_sums


def compute_daily_revenue(trips: DataFrame) -> DataFrame:
    """Compute revenue per UTC date, in total and by region, vehicle type and payment method.

    Retries are deduplicated by ``trip_id``.
    """
    category_cols = ("vehicle_type", "payment_method")
    valid_trips = filter_valid_trips(trips).select(
        "trip_id",
        *ARRIVAL_ORDER,
        utc_date("event_time").alias("event_date"),
        "region_id",
        *category_cols,
        "fare",
        "distance",
    )
    daily_totals = (
        first_per_key(valid_trips, ["trip_id"], ARRIVAL_ORDER)
        .groupBy("event_date", "region_id", *category_cols)
        .agg(
            F.count("*").alias("trips"),
            F.sum("fare").alias("fare"),
            F.sum("distance").alias("distance"),
        )
    )
    return (
        daily_totals.fillna("unknown", list(category_cols))
        .withColumns(
            {"total": F.lit("all"), "region": F.col("region_id").cast("string")}
        )
        .unpivot(
            ["event_date", "trips", "fare", "distance"],
            ["total", "region", *category_cols],
            "dimension",
            "member",
        )
        .groupBy("event_date", "dimension", "member")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("fare").alias("revenue"),
            (F.sum("fare") / F.sum("trips")).alias("avg_fare"),
            (F.sum("fare") / F.sum("distance")).alias("revenue_per_km"),
        )
    )


def compute_fare_trend(trips: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Compute each region's hourly mean fare, its trailing mean, and the hourly mean across all regions."""
    trailing_cols = {
        "trailing_fare": F.col("fare"),
        "trailing_trips": F.col("trip_count"),
    }
    hour_window = Window.partitionBy("hour")
    return (
        with_trailing_sums(
            _aggregate_hourly(trips),
            ["region_id"],
            "hour",
            (1 - trailing_hours, 0),
            trailing_cols,
        )
        .select(
            "region_id",
            "hour_start",
            "trip_count",
            (F.col("fare") / F.col("trip_count")).alias("avg_fare"),
            (F.col("trailing_fare") / F.col("trailing_trips")).alias(
                "trailing_avg_fare"
            ),
            (
                F.sum("fare").over(hour_window) / F.sum("trip_count").over(hour_window)
            ).alias("network_avg_fare"),
        )
        .withColumn("fare_index", F.try_divide("avg_fare", "network_avg_fare"))
    )


def rank_regions_by_hour(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's ``top_n`` regions by trip count, with their rank in the previous hour."""
    rank_window = Window.partitionBy("hour").orderBy(F.desc("trip_count"), "region_id")
    hour_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = _aggregate_hourly(trips).withColumns(
        {
            "region_rank": F.row_number().over(rank_window),
            "hour_share": F.col("trip_count") / F.sum("trip_count").over(hour_window),
        }
    )
    previous_rank = F.nullif("rank_before", F.lit(0)).cast("int").alias("previous_rank")
    return (
        with_trailing_sums(
            ranked,
            ["region_id"],
            "hour",
            (-1, -1),
            {"rank_before": F.col("region_rank")},
        )
        .filter(F.col("region_rank") <= top_n)
        .select(
            "hour_start",
            "region_rank",
            "region_id",
            "trip_count",
            "hour_share",
            previous_rank,
        )
    )


def _aggregate_hourly(trips: DataFrame) -> DataFrame:
    return (
        filter_valid_trips(trips)
        .groupBy("region_id", interval_index("event_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("trip_count"), F.sum("fare").alias("fare"))
        .withColumn("hour_start", F.timestamp_seconds(F.col("hour") * HOUR))
    )
