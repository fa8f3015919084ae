"""Regional tariffs: fare as a linear function of distance and time.

A least-squares fit needs only the sums of its inputs and their pairwise products. These moments
are additive, so one pass over the trips is enough to fit a tariff for any date range.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.times import MINUTE, utc_date
from ridemeter.ingest.validation import filter_valid_trips
from ridemeter.sources.scratch import materialize

MIN_TRIPS = 30
# Above this squared correlation, distance and time are too collinear to separate their effects.
MAX_COLLINEARITY = 0.9999
# Fares that deviate from the same-day tariff by more than this factor are excluded from later days' fits.
OUTLIER_FACTOR = 2

_FEATURES = ("km", "minutes")
_VARIABLES = (*_FEATURES, "fare")
_VARIABLE_PAIRS = list(combinations_with_replacement(_VARIABLES, 2))
# Maps each moment to its per-trip SQL expression and aggregate function.
_MOMENTS = {
    "trips": ("1L", F.sum),
    **{name: (name, F.sum) for name in _VARIABLES},
    **{
        f"{first}_{second}": (f"{first} * {second}", F.sum)
        for first, second in _VARIABLE_PAIRS
    },
    **{f"least_{name}": (name, F.min) for name in _FEATURES},
    **{f"most_{name}": (name, F.max) for name in _FEATURES},
}


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit a least-squares tariff for each region with enough trips and non-constant, non-collinear features."""
    return _solve_least_squares(
        _aggregate_moments(filter_valid_trips(trips))
    ).selectExpr(
        "region_id", "trips as trip_count", "base_fare", "per_km", "per_minute", "rmse"
    )


def with_expected_fare(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add ``expected_fare`` from the region's tariff, or null if it has none. Broadcasts at most 100 tariffs."""
    expected = _expected_trip_fare().alias("expected_fare")
    return trips.join(F.broadcast(tariffs), "region_id", "left").select(
        *trips.columns, expected
    )


def compute_daily_drift(trips: DataFrame) -> DataFrame:
    """Compare revenue from valid trips per region and UTC date with the tariff fitted on all earlier days.

    A day never affects the tariff behind its own or an earlier ``charge_ratio``, so a 30% increase shows
    as 1.3 on its first day. Daily totals include every valid trip. Outliers against the same-day tariff
    (``outlier_count``) are excluded only from later days' fits, and only if the remaining trips are
    enough to fit a tariff. Days whose full history is insufficient for a fit are omitted.
    """
    keys = ["region_id", "event_date"]
    coef_cols = ["base_fare", "per_km", "per_minute"]
    dated = filter_valid_trips(trips).withColumn("event_date", utc_date("event_time"))
    daily_fits = _solve_least_squares(_aggregate_moments(dated, "event_date")).select(
        *keys, *coef_cols
    )
    is_inlier = F.col("fare").between(
        _expected_trip_fare() / OUTLIER_FACTOR, _expected_trip_fare() * OUTLIER_FACTOR
    )
    flagged = dated.join(materialize(daily_fits), keys, "left").withColumn(
        "is_usual", F.coalesce(is_inlier, F.lit(True))
    )
    moments = materialize(_aggregate_moments(flagged, "event_date", "is_usual"))

    def fit_prior_days(condition: Column, alias: str) -> DataFrame:
        preceding = (
            Window.partitionBy("region_id")
            .orderBy("event_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        daily_aggs = [
            agg_fn(F.when(condition, F.col(name))).alias(name)
            for name, (_, agg_fn) in _MOMENTS.items()
        ]
        cumulative_aggs = [
            agg_fn(name).over(preceding).alias(name)
            for name, (_, agg_fn) in _MOMENTS.items()
        ]
        fitted = _solve_least_squares(
            moments.groupBy(*keys).agg(*daily_aggs).select(*keys, *cumulative_aggs)
        )
        return fitted.select(*keys, F.struct(*coef_cols).alias(alias))

    daily_totals = moments.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("trips", *_VARIABLES)],
        F.expr("sum(if(is_usual, 0, trips))").alias("outlier_count"),
    )
    fits = fit_prior_days(F.col("is_usual"), "trimmed").join(
        fit_prior_days(F.lit(True), "whole"), keys, "full"
    )
    tariffs = fits.select(*keys, F.coalesce("trimmed", "whole").alias("tariff")).select(
        *keys, "tariff.*"
    )
    expected = _expected_fare(F.col("trips"), F.col("km"), F.col("minutes"))
    return daily_totals.join(tariffs, keys).select(
        *keys,
        F.col("trips").alias("trip_count"),
        F.col("fare").alias("revenue"),
        expected.alias("expected_revenue"),
        F.try_divide("fare", expected).alias("charge_ratio"),
        "outlier_count",
    )


def _aggregate_moments(trips: DataFrame, *extra_keys: str) -> DataFrame:
    features = trips.withColumns(
        {"km": F.col("distance"), "minutes": F.col("duration") / MINUTE}
    )
    moments = [
        agg_fn(F.expr(sql_expr)).alias(name)
        for name, (sql_expr, agg_fn) in _MOMENTS.items()
    ]
    return features.groupBy("region_id", *extra_keys).agg(*moments)


def _solve_least_squares(moments: DataFrame) -> DataFrame:
    """Add the tariff coefficients and ``rmse``, dropping rows whose moments are insufficient for a fit."""
    covariances = {
        f"{a}_{b}": F.expr(f"({a}_{b} - {a} * {b} / trips) / trips")
        for a, b in _VARIABLE_PAIRS
    }
    return (
        moments.filter(
            f"trips >= {MIN_TRIPS} and least_km < most_km and least_minutes < most_minutes"
        )
        .withColumns(covariances)
        .filter(
            F.pow("km_minutes", 2)
            < MAX_COLLINEARITY * F.col("km_km") * F.col("minutes_minutes")
        )
        .withColumn(
            "determinant", F.expr("km_km * minutes_minutes - km_minutes * km_minutes")
        )
        .withColumn(
            "per_km",
            F.expr(
                "(km_fare * minutes_minutes - minutes_fare * km_minutes) / determinant"
            ),
        )
        .withColumn(
            "per_minute",
            F.expr("(minutes_fare * km_km - km_fare * km_minutes) / determinant"),
        )
        .withColumn(
            "base_fare", F.expr("(fare - per_km * km - per_minute * minutes) / trips")
        )
        .withColumn(
            "rmse",
            F.expr(
                "sqrt(greatest(fare_fare - per_km * km_fare - per_minute * minutes_fare, 0))"
            ),
        )
    )


def _expected_fare(trip_count: Column, km: Column, minutes: Column) -> Column:
    return (
        F.col("base_fare") * trip_count
        + F.col("per_km") * km
        + F.col("per_minute") * minutes
    )


def _expected_trip_fare() -> Column:
    return _expected_fare(F.lit(1), F.col("distance"), F.col("duration") / MINUTE)
