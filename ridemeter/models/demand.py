"""Day-ahead forecast of hourly trip volume per region.

A region's baseline for each hour of the day is a weighted mean over all earlier days, with surges
and outages clipped to near the typical count. When it differs from the network-wide daily profile
by no more than the region's noise, the profile is the better estimate, so each region learns how
much to shrink toward it. The model is then backtested on the last training day, and a region
falls back to the seasonal naive forecast (repeating the previous day) if that performed better.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.numbers import clamp
from ridemeter.functions.times import HOUR, interval_index
from ridemeter.metrics.windows import prepare_trips
from ridemeter.operators.evaluation import scalar_aggregate
from ridemeter.operators.padding import with_missing_steps
from ridemeter.sources.scratch import materialize

HORIZON_HOURS = 24
DECAY_DAYS = 14

_KEY = ["region_id", "hour"]
# Counts are clipped to within this many Poisson standard deviations of the typical count.
_SURGE_SIGMAS = 3.0
# Just below the median, so that with only two days the surge day is treated as the outlier.
_BASELINE_QUANTILE = 0.4


def count_hourly_trips(trips: DataFrame) -> DataFrame:
    """Count trips per region and ``hour`` (hours since the epoch)."""
    grouped = prepare_trips(trips).groupBy(
        "region_id", interval_index("event_time", HOUR).alias("hour")
    )
    return grouped.agg(F.count("*").alias("trips"))


def forecast_day(
    counts: DataFrame, first_hour: int, decay_days: float = DECAY_DAYS
) -> DataFrame:
    """Return ``forecast_trips`` for the 24 hours starting at ``first_hour``, trained on all earlier hours.

    Each day is weighted by the number of hours the feed covers. The weight decays to a quarter after
    ``decay_days`` and never reaches zero. A gap of a day or more without any trips is treated as a
    feed outage rather than zero demand.
    """
    history = counts.filter(F.col("hour") < first_hour)
    latest_hour = history.agg(F.max("hour")).first()[0]
    backtest_start = (
        first_hour if latest_hour is None else latest_hour + 1
    ) - HORIZON_HOURS
    # There are at most 101 region keys.
    regions = scalar_aggregate(history, F.collect_set("region_id"))
    padded = materialize(
        with_missing_steps(
            history, "hour", "region_id", regions, HORIZON_HOURS - 1
        ).fillna(0)
    )

    def backtest_error(prediction_col: str) -> Column:
        error = F.when(
            F.col("naive").isNotNull(), F.abs(F.col(prediction_col) - F.col("trips"))
        )
        return F.sum(error).over(Window.partitionBy("region_id"))

    naive = padded.select(
        "region_id",
        (F.col("hour") + HORIZON_HOURS).alias("hour"),
        F.col("trips").alias("naive"),
    )
    validated_forecast = F.when(
        backtest_error("expected") <= backtest_error("naive"), F.col("expected")
    )
    forecast = (
        _shrink_to_network_profile(
            _estimate_baseline_counts(padded, (backtest_start, first_hour), decay_days)
        )
        .join(padded, _KEY, "left")
        .join(naive, _KEY, "left")
        .select(
            *_KEY,
            F.coalesce(validated_forecast, "naive", "expected")
            .cast("double")
            .alias("forecast_trips")
        )
    )
    hours = F.sequence(
        F.lit(first_hour).cast("long"), F.lit(first_hour + HORIZON_HOURS - 1)
    )
    forecast_grid = (
        history.select("region_id").distinct().withColumn("hour", F.explode(hours))
    )
    return forecast_grid.join(forecast, _KEY, "left").fillna(0)


def join_actuals(forecast: DataFrame, counts: DataFrame) -> DataFrame:
    """Join a forecast to the actual counts and the seasonal naive forecast (the previous day's counts)."""
    previous_day = counts.withColumn("hour", F.col("hour") + HORIZON_HOURS)
    return (
        forecast.join(counts.withColumnRenamed("trips", "actual_trips"), _KEY, "left")
        .join(previous_day.withColumnRenamed("trips", "naive_trips"), _KEY, "left")
        .fillna(0, ["actual_trips", "naive_trips"])
        .withColumn("hour_start", F.timestamp_seconds(F.col("hour") * HOUR))
        .select(
            "region_id", "hour_start", "actual_trips", "naive_trips", "forecast_trips"
        )
    )


def _estimate_baseline_counts(
    history: DataFrame, cutoffs: Collection[int], decay_days: float
) -> DataFrame:
    """Estimate each region's hourly baseline (``own``) and its variance (``noise``) for the day after each cutoff."""
    hour = F.col("hour")
    cutoff = F.col("cut")
    weight = F.col("weight")
    hours_covered = F.count("*").over(Window.partitionBy("region_id", "cut", "age"))
    typical_count = F.percentile(
        "trips", _BASELINE_QUANTILE, F.ceil(weight * 1e6)
    ).over(Window.partitionBy(*_KEY))
    margin = F.ceil(_SURGE_SIGMAS * F.sqrt(F.col("usual") + 1))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    baseline = weighted_mean(F.col("trips"))
    effective_days = F.sum(weight) / weighted_mean(weight)
    variance = F.try_divide(
        F.abs(weighted_mean(F.pow("trips", 2)) - F.pow(baseline, 2)), effective_days - 1
    )
    return (
        history.repartition("region_id")
        .withColumn("cut", F.explode(F.lit(list(cutoffs))))
        .filter(hour < cutoff)
        .withColumn("age", F.floor((cutoff - 1 - hour) / HORIZON_HOURS))
        .withColumn("weight", hours_covered / F.pow(1 + F.col("age") / decay_days, 2))
        .withColumn("hour", cutoff + F.pmod(hour - cutoff, HORIZON_HOURS))
        .withColumn("usual", typical_count)
        .withColumn(
            "trips",
            clamp(F.col("trips"), F.col("usual") - margin, F.col("usual") + margin),
        )
        .groupBy("cut", *_KEY)
        # Variance can't be estimated from a single day, so fall back to the Poisson variance (the mean).
        .agg(
            baseline.alias("own"),
            F.when(F.count("*") > 1, variance).otherwise(baseline).alias("noise"),
        )
    )


def _shrink_to_network_profile(baselines: DataFrame) -> DataFrame:
    """Shrink each region's baseline toward the network profile by the share of their difference due to noise."""
    baseline, profile = F.col("own"), F.col("common")

    def daily_sum(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy("region_id", "cut"))

    noise_share = F.try_divide(
        daily_sum("noise"), daily_sum(F.pow(baseline - profile, 2))
    )
    mean = profile + (baseline - profile) * F.greatest(1 - noise_share, F.lit(0.0))
    return (
        baselines.withColumn(
            "network", F.sum(baseline).over(Window.partitionBy("hour"))
        ).withColumn(
            "common",
            F.col("network")
            * F.coalesce(
                F.try_divide(daily_sum(baseline), daily_sum("network")), F.lit(0)
            ),
        )
        # Approximate the Poisson median, since the median minimizes absolute error.
        .select(*_KEY, F.floor(mean + 1 / 3).alias("expected"))
    )
