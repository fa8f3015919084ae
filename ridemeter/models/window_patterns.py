"""Window anomaly detection against per-region baselines of volume, fare and duration.

A region's expected volume is its typical share of network trips at that hour of the day. Counts
are square-root transformed to stabilize the variance across all volumes, including zero. Mean fare
and mean duration are log-transformed and modeled jointly. The score is the Mahalanobis distance,
so it also detects values that are only anomalous in combination, such as high fares for
short trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.times import (
    MINUTE,
    add_seconds,
    interval_index,
    utc_hour_of_day,
)
from ridemeter.operators.evaluation import scalar_aggregate
from ridemeter.operators.padding import with_missing_steps

WINDOW_SECONDS = 15 * MINUTE
SUMMARY_SCHEMA = "region_id bigint, window_start timestamp, trip_count bigint, avg_fare double, avg_duration double"
# Corresponds to a false positive rate of 0.1% on normal windows.
ANOMALY_THRESHOLD = 4.03

_AVERAGED_MEASURES = ("fare", "duration")
# Pseudo-count and variance of the prior, which stabilizes variance estimates for small regions.
_PRIOR_WINDOWS = 4
_PRIOR_VARIANCE = 0.25
# 90th percentile of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_P90 = 2.706


def summarize_windows(trips: DataFrame) -> DataFrame:
    """Compute the count, mean fare and mean duration of valid trips per region and window. Supports streaming input."""
    return (
        trips.groupBy("region_id", F.window("event_time", f"{WINDOW_SECONDS} seconds"))
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("fare").alias("avg_fare"),
            F.avg("duration").alias("avg_duration"),
        )
        .select(
            "region_id",
            F.col("window.start").alias("window_start"),
            "trip_count",
            "avg_fare",
            "avg_duration",
        )
    )


def with_empty_windows(
    windows: DataFrame, regions: DataFrame, max_gap_seconds: int = 0
) -> DataFrame:
    """Add a zero-count row for each of ``regions`` (at most 100) in every window where it had no trips.

    A gap with no trips in any region is filled only if it lasts at most ``max_gap_seconds``.
    """
    indexed = windows.withColumn(
        "window_start", interval_index("window_start", WINDOW_SECONDS)
    )
    region_ids = scalar_aggregate(regions, F.collect_set("region_id"))
    padded = with_missing_steps(
        indexed,
        "window_start",
        "region_id",
        region_ids,
        max_gap_seconds // WINDOW_SECONDS,
    )
    start = F.timestamp_seconds(F.col("window_start") * WINDOW_SECONDS)
    return padded.withColumn("window_start", start).fillna(0, ["trip_count"])


def fit_patterns(windows: DataFrame) -> DataFrame:
    """Fit the model on summarized ``windows``, returning one row per region and hour of the day (at most 2,400)."""
    network_totals = windows.groupBy("window_start").agg(
        F.sum("trip_count").alias("trips")
    )
    by_hour = network_totals.groupBy(utc_hour_of_day("window_start").alias("hour"))
    network_profile = F.broadcast(by_hour.agg(F.median("trips").alias("rhythm")))

    by_region = Window.partitionBy("region_id")
    weight = F.count("fare") / (F.count("fare") + _PRIOR_WINDOWS)
    # Extra-Poisson variance per expected trip, estimated at the 90th percentile so surges don't inflate it.
    overdispersion = (F.pow(_volume_deviation(), 2) / _CHI_SQUARED_P90 - 1) / F.col(
        "expected_trips"
    )
    region_stats = (
        _with_features(with_empty_windows(windows, windows))
        .join(network_profile, "hour")
        .withColumn(
            "share",
            F.sum("trip_count").over(by_region) / F.sum("rhythm").over(by_region),
        )
        .withColumn("expected_trips", F.col("share") * F.col("rhythm"))
        .groupBy("region_id", "share")
        .agg(
            F.avg("trip_count").alias("mean_trips"),
            F.greatest(F.percentile(overdispersion, 0.9), F.lit(0.0)).alias("unrest"),
            *[F.avg(name).alias(f"mean_{name}") for name in _AVERAGED_MEASURES],
            *[
                (weight * F.var_pop(name) + (1 - weight) * _PRIOR_VARIANCE).alias(
                    f"var_{name}"
                )
                for name in _AVERAGED_MEASURES
            ],
            (weight * F.covar_pop("fare", "duration")).alias("fare_duration"),
            add_seconds(F.max("window_start"), WINDOW_SECONDS).alias("trained_until"),
        )
    )
    return (
        region_stats.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(network_profile, "hour", "left")
        .withColumn("expected_trips", F.expr("coalesce(share * rhythm, mean_trips)"))
        .drop("rhythm", "share", "mean_trips")
    )


def score_windows(
    windows: DataFrame, model: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``expected_trips``, ``score``, ``is_anomaly`` and ``in_training_period`` to each window.

    Open windows (``is_open``) are penalized for high volume but not for low volume. Empty windows
    are scored on volume alone. Regions missing from the model get a null score.
    """
    deviation = _volume_deviation()
    volume = F.when(F.col("is_open") & (deviation < 0), 0.0).otherwise(deviation)
    fare, duration = (
        F.col(name) - F.col(f"mean_{name}") for name in _AVERAGED_MEASURES
    )
    # Regress duration on fare and use the residual, so that the terms are independent.
    slope = F.col("fare_duration") / F.col("var_fare")
    residual_term = F.pow(duration - slope * fare, 2) / (
        F.col("var_duration") - slope * F.col("fare_duration")
    )
    joint_term = F.coalesce(
        F.pow(fare, 2) / F.col("var_fare") + residual_term, F.lit(0.0)
    )
    score = F.sqrt(
        F.pow(volume, 2) / (1 + F.col("unrest") * F.col("expected_trips")) + joint_term
    )
    return (
        _with_features(windows)
        .join(F.broadcast(model), ["region_id", "hour"], "left")
        .select(
            *windows.columns,
            "expected_trips",
            score.alias("score"),
            F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"),
            F.coalesce(
                F.col("window_start") < F.col("trained_until"), F.lit(False)
            ).alias("in_training_period"),
        )
    )


def _volume_deviation() -> Column:
    """Return actual minus expected volume after the Anscombe transform, which gives Poisson counts variance near 1."""
    return 2 * (
        F.sqrt(F.col("trip_count") + 3 / 8) - F.sqrt(F.col("expected_trips") + 3 / 8)
    )


def _with_features(windows: DataFrame) -> DataFrame:
    log_features = {"fare": F.log1p("avg_fare"), "duration": F.log("avg_duration")}
    return windows.withColumns(
        {"hour": utc_hour_of_day("window_start"), **log_features}
    )
