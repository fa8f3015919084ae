"""Jobs that fit and save models and summaries, and report evaluation metrics."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ridemeter.analytics.sketches import build_daily_id_sketches
from ridemeter.functions.times import DAY, add_seconds
from ridemeter.functions.trips import LOG_POSITION
from ridemeter.ingest.validation import filter_valid_trips
from ridemeter.models import demand, duration, tariffs, window_patterns
from ridemeter.sources.keyed import KeyedTable
from ridemeter.sources.layout import EVENT_DATE, PartitionLayout
from ridemeter.sources.runs import RunStore
from ridemeter.sources.scratch import materialized

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Holdout predictions, with the mean absolute error of the model and of a simple baseline."""

    model_error: float | None
    baseline_error: float | None
    predictions: DataFrame = field(repr=False)

    def figures(self) -> dict:
        return {"model_error": self.model_error, "baseline_error": self.baseline_error}


def get_holdout_cutoff(trips: DataFrame) -> Column:
    """Return a constant timestamp 24 hours before the latest trip, or null if there are no trips."""
    latest_micros = trips.agg(F.unix_micros(F.max("event_time"))).first()[0]
    return add_seconds(F.timestamp_micros(F.lit(latest_micros).cast("long")), -DAY)


def train_tariffs(trips: DataFrame, model_path: str) -> DataFrame:
    """Fit each region's tariff, save the coefficients to ``model_path``, and return them."""
    return _save(tariffs.fit_tariffs(trips), model_path)


def train_window_patterns(trips: DataFrame, model_path: str) -> DataFrame:
    """Fit each region's baseline window patterns from ``trips``, save them to ``model_path``, and return them."""
    with materialized(
        window_patterns.summarize_windows(filter_valid_trips(trips))
    ) as windows:
        return _save(window_patterns.fit_patterns(windows), model_path)


def train_durations(trips: DataFrame, model_path: str, target_path: str) -> Evaluation:
    """Fit and save the duration model, holding out the last 24 hours, and write holdout predictions to ``target_path``."""
    valid_trips = filter_valid_trips(trips).select(
        *LOG_POSITION, "region_id", "event_time", "duration", "distance"
    )
    is_holdout = F.col("event_time") > get_holdout_cutoff(valid_trips)
    model = _save(duration.fit_pace_model(valid_trips.filter(~is_holdout)), model_path)
    predictions = duration.predict_durations(
        valid_trips.filter(is_holdout), model
    ).drop("region_id", "event_time", "distance")
    return _evaluate(
        predictions, target_path, "duration", "predicted_duration", "baseline_duration"
    )


def backtest_demand(trips: DataFrame, target_path: str) -> Evaluation:
    """Forecast the last 24 hours from earlier data and write the forecasts alongside the actuals."""
    with materialized(demand.count_hourly_trips(trips)) as hourly_counts:
        first_forecast_hour = (
            (hourly_counts.agg(F.max("hour")).first()[0] or 0)
            + 1
            - demand.HORIZON_HOURS
        )
        predictions = demand.join_actuals(
            demand.forecast_day(hourly_counts, first_forecast_hour), hourly_counts
        )
        return _evaluate(
            predictions, target_path, "actual_trips", "forecast_trips", "naive_trips"
        )


def store_id_sketches(trips: DataFrame, target_path: str) -> DataFrame:
    """Overwrite the daily id sketches for the dates in ``trips`` and return the sketches for all dates."""
    daily_sketches = build_daily_id_sketches(trips)
    sketch_table = KeyedTable(
        trips.sparkSession,
        target_path,
        daily_sketches.schema,
        ["region_id"],
        PartitionLayout(EVENT_DATE, ["region_id"]),
    )
    sketch_table.merge(daily_sketches, scope=[EVENT_DATE])
    return sketch_table.read()


def _save(df: DataFrame, path: str) -> DataFrame:
    return RunStore(df.sparkSession, path).write(df)


def _evaluate(
    predictions: DataFrame,
    target_path: str,
    actual_col: str,
    model_col: str,
    baseline_col: str,
) -> Evaluation:
    def mean_absolute_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.col(prediction_col) - F.col(actual_col)))

    errors = Observation()
    saved_predictions = _save(
        predictions.observe(
            errors,
            mean_absolute_error(model_col).alias("model"),
            mean_absolute_error(baseline_col).alias("baseline"),
        ),
        target_path,
    )
    evaluation = Evaluation(
        errors.get["model"], errors.get["baseline"], saved_predictions
    )
    logger.info("%s against %s: %s", model_col, baseline_col, evaluation)
    return evaluation
