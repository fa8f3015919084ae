"""Trip duration model: distance times median pace, scaled by region and hour-of-day factors.

The factors are fitted by median polish on log pace. Medians are robust to the extreme paces that
valid trips can have, and suit a model evaluated on absolute error. Log pace is discretized into
integer steps, so the fit doesn't depend on partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.numbers import clamp
from ridemeter.functions.times import utc_hour_of_day
from ridemeter.functions.trips import RANGES
from ridemeter.operators.evaluation import scalar_aggregate
from ridemeter.operators.percentiles import exact_percentiles
from ridemeter.sources.scratch import materialize

MODEL_SCHEMA = "term string, level long, factor double"

_STEPS_PER_LOG = 200
# A level with this many trips has its observed effect shrunk by half.
_SHRINKAGE_TRIPS = 3


def fit_pace_model(train_df: DataFrame) -> DataFrame:
    """Fit the model on valid trips. It holds the median ``pace`` and at most 100 region and 24 hour factors."""
    paces = _with_hour(train_df).withColumn(
        "pace", F.try_divide("duration", "distance")
    )
    median_pace = exact_percentiles(paces, [], "pace", {"median": 50}).first()["median"]
    if median_pace is None:
        return train_df.sparkSession.createDataFrame([], MODEL_SCHEMA)
    step = F.rint(F.log(F.col("pace") / median_pace) * _STEPS_PER_LOG)
    counts = materialize(paces.groupBy("region_id", "hour", step.alias("step")).count())

    def fit_effects(term: str, other_effects: DataFrame | None = None) -> DataFrame:
        residuals = counts
        if other_effects is not None:
            residuals = counts.join(
                F.broadcast(other_effects), other_effects.columns[0]
            ).withColumn("step", F.expr("step - effect"))
        weight = F.sum("count") / (F.sum("count") + _SHRINKAGE_TRIPS)
        return residuals.groupBy(term).agg(
            F.rint(F.percentile("step", 0.5, F.col("count")) * weight).alias("effect")
        )

    def to_factors(effects: DataFrame) -> DataFrame:
        term = effects.columns[0]
        return effects.select(
            F.lit(term), term, F.exp(F.col("effect") / _STEPS_PER_LOG)
        )

    hour_effects = fit_effects("hour", fit_effects("region_id"))
    pace = train_df.sparkSession.range(1, numPartitions=1).select(
        F.lit("pace"), "id", F.lit(median_pace)
    )
    return (
        pace.union(to_factors(hour_effects))
        .union(to_factors(fit_effects("region_id", hour_effects)))
        .toDF("term", "level", "factor")
    )


def predict_durations(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_duration`` and a ``baseline_duration`` that uses only the median pace."""
    scored = _with_hour(trips).withColumn(
        "pace", scalar_aggregate(model.filter("term = 'pace'"), F.max("factor"))
    )
    baseline = predicted = F.col("distance") * F.col("pace")
    for term in ("region_id", "hour"):
        factors = model.filter(F.col("term") == term).selectExpr(
            f"level as {term}", f"factor as {term}_factor"
        )
        scored = scored.join(F.broadcast(factors), term, "left")
        predicted *= F.coalesce(f"{term}_factor", F.lit(1.0))
    return scored.filter("pace is not null").select(
        *trips.columns,
        _clamp_duration(baseline).alias("baseline_duration"),
        _clamp_duration(predicted).alias("predicted_duration"),
    )


def _with_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumn("hour", utc_hour_of_day("event_time"))


def _clamp_duration(seconds: Column) -> Column:
    return clamp(seconds, *RANGES["duration"])
