"""Anomaly detection for fares and trip volumes, and fare alert thresholds."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.numbers import TOLERANCE
from ridemeter.functions.times import MINUTE, interval_index
from ridemeter.functions.trips import LOG_POSITION
from ridemeter.ingest.validation import filter_valid_trips
from ridemeter.metrics.windows import prepare_trips
from ridemeter.operators.ordering import with_trailing_sums
from ridemeter.operators.percentiles import exact_percentiles
from ridemeter.sources.scratch import materialize

# Scales the median absolute deviation (MAD) to the standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826

_CLIPPING_SCHEMA = (
    "region_id long, trip_count long, kept_count long, rounds int, "
    "mean_fare double, stddev_fare double, low double, high double, settled boolean"
)


def detect_fare_anomalies(trips: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return valid trips whose fare per km has an absolute robust z-score above ``threshold`` in their region."""

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        # Valid trips have at most 100 regions, which bounds the broadcast size.
        medians = materialize(
            exact_percentiles(df, ["region_id"], value_col, {output_col: 50})
        )
        return df.join(F.broadcast(medians), "region_id")

    residual = F.col("fare_per_km") - F.col("region_median")
    score = F.try_divide(residual, MAD_TO_SIGMA * F.col("spread"))
    return (
        filter_valid_trips(trips)
        .select(
            *LOG_POSITION,
            "region_id",
            F.try_divide("fare", "distance").alias("fare_per_km"),
        )
        .transform(with_median, "fare_per_km", "region_median")
        .withColumn("deviation", F.abs(residual))
        .transform(with_median, "deviation", "spread")
        .select(
            *LOG_POSITION,
            "region_id",
            "fare_per_km",
            "region_median",
            score.alias("score"),
        )
        .where(F.abs("score") > threshold)
    )


def detect_volume_anomalies(
    trips: DataFrame, minutes: int = 60, sigmas: float = 4.0, min_count: int = 5
) -> DataFrame:
    """Return the one-minute windows in which a region's trip count spikes.

    A spike has at least ``min_count`` trips and is more than ``sigmas`` standard deviations above
    the mean of the preceding ``minutes``.
    """
    counts = (
        prepare_trips(trips)
        .groupBy("region_id", interval_index("event_time", MINUTE).alias("minute"))
        .agg(F.count("*").alias("trip_count"))
    )
    count = F.col("trip_count").cast("double")
    total = F.col("total")
    stddev = (
        F.sqrt(F.greatest(F.col("squares") * minutes - total * total, F.lit(0.0)))
        / minutes
    )
    excess = count - (F.col("baseline_mean") + sigmas * F.col("baseline_stddev"))
    return (
        with_trailing_sums(
            counts,
            ["region_id"],
            "minute",
            (-minutes, -1),
            {"total": count, "squares": count * count},
        )
        .select(
            "region_id",
            F.timestamp_seconds(F.col("minute") * MINUTE).alias("window_start"),
            "trip_count",
            (total / minutes).alias("baseline_mean"),
            stddev.alias("baseline_stddev"),
        )
        .where((count >= min_count) & (excess > TOLERANCE))
    )


def compute_fare_thresholds(trips: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each region's fare alert threshold by iterative sigma clipping at ``sigmas`` standard deviations.

    Spark aggregates fares into one-cent bins (at most 100,001 per region), and clipping runs on the
    bins until it converges. If a bound falls inside a bin, which requires fractional-cent fares,
    Spark applies it to the individual trips and clipping resumes on the remaining rows.
    """
    if sigmas < 1:
        raise ValueError(f"sigmas must be at least 1, but is {sigmas}")
    fares = filter_valid_trips(trips).select("region_id", "fare")
    remaining = fares.withColumns({"trip_count": F.lit(0), "rounds": F.lit(0)})
    pass_results = []
    while True:
        bins = remaining.groupBy(
            "region_id",
            "trip_count",
            "rounds",
            F.rint(F.col("fare") * 100).alias("cents"),
        ).agg(
            F.count("*").alias("weight"),
            F.avg("fare").alias("centre"),
            F.var_pop("fare").alias("variance"),
            F.min("fare").alias("least"),
            F.max("fare").alias("greatest"),
        )
        clipped = bins.groupBy("region_id").applyInPandas(
            _make_sigma_clipper(sigmas, TOLERANCE), _CLIPPING_SCHEMA
        )
        pass_results.append(materialize(clipped))
        unconverged = pass_results[-1].where("not settled")
        if unconverged.isEmpty():
            break
        remaining = fares.join(F.broadcast(unconverged), "region_id").where(
            "fare between low and high"
        )
    converged = (
        reduce(DataFrame.unionByName, pass_results)
        .where("settled")
        .drop("low", "high", "settled")
    )
    return converged.withColumn(
        "upper_limit", F.col("mean_fare") + sigmas * F.col("stddev_fare")
    )


def _make_sigma_clipper(
    sigmas: float, tolerance: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a self-contained sigma-clipping function, so executors don't need this package installed."""

    def clip(bins: pd.DataFrame) -> pd.DataFrame:
        """Sigma-clip one region's bins until convergence, or until a bound falls inside a bin."""
        bins = bins.sort_values("cents")
        trip_count = bins["trip_count"].iat[0] or bins["weight"].sum()
        rounds = bins["rounds"].iat[0]
        while True:
            mean = np.average(bins["centre"], weights=bins["weight"])
            stddev = np.sqrt(
                np.average(
                    bins["variance"] + (bins["centre"] - mean) ** 2,
                    weights=bins["weight"],
                )
            )
            low = max(mean - sigmas * stddev - tolerance, bins["least"].iat[0])
            high = min(mean + sigmas * stddev + tolerance, bins["greatest"].iat[-1])
            in_bounds = (bins["least"] >= low) & (bins["greatest"] <= high)
            out_of_bounds = (bins["greatest"] < low) | (bins["least"] > high)
            rounds += not in_bounds.all()
            if in_bounds.all() or not (in_bounds | out_of_bounds).all():
                state = [
                    trip_count,
                    bins["weight"].sum(),
                    rounds,
                    mean,
                    stddev,
                    low,
                    high,
                    in_bounds.all(),
                ]
                return pd.DataFrame([[bins["region_id"].iat[0], *state]])
            bins = bins[in_bounds]

    return clip
