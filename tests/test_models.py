"""Test models against reference solutions and held-out data."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridemeter.ingest.validation import filter_valid_trips
from ridemeter.jobs import training
from ridemeter.metrics.windows import prepare_trips
from ridemeter.models import demand, features, tariffs, window_patterns
from ridemeter.plans import analytics, streams
from ridemeter.sources.feeds import load
from tests.support import (
    START_EPOCH,
    assert_rows_equal,
    timestamp_at,
    make_df,
    add_log_columns,
    collect_records,
    make_trip,
    values,
    write_feeds,
)


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return load(spark, data_dir, "trip_events")


def test_tariffs_match_least_squares_and_drift_uses_only_prior_days(
    spark, data_dir, events
):
    trips = collect_records(filter_valid_trips(events))
    expected_tariffs, expected_drift = [], []
    for region_id, count in Counter(row["region_id"] for row in trips).items():
        region_trips = [row for row in trips if row["region_id"] == region_id]
        samples = np.array(
            [
                (1, row["distance"], row["duration"] / 60, row["fare"])
                for row in region_trips
            ]
        )
        dates = np.array([row["event_time"].date() for row in region_trips])
        if count >= 30:
            coefficients, squared_error, *_ = np.linalg.lstsq(
                samples[:, :3], samples[:, 3]
            )
            expected_tariffs.append(
                (region_id, count, *coefficients, np.sqrt(squared_error[0] / count))
            )
        inlier_mask = np.full(count, True)
        for date in set(dates):
            if len(daily_samples := samples[dates == date]) >= 30:
                predicted = (
                    samples[:, :3]
                    @ np.linalg.lstsq(daily_samples[:, :3], daily_samples[:, 3])[0]
                )
                inlier_mask &= (dates != date) | (
                    (predicted / 2 <= samples[:, 3]) & (samples[:, 3] <= predicted * 2)
                )
        for date in set(dates):
            if len(prior_samples := samples[dates < date]) >= 30:
                train_samples = (
                    inliers
                    if len(inliers := samples[inlier_mask & (dates < date)]) >= 30
                    else prior_samples
                )
                *feature_sums, revenue = samples[dates == date].sum(axis=0)
                predicted = (
                    np.linalg.lstsq(train_samples[:, :3], train_samples[:, 3])[0]
                    @ feature_sums
                )
                expected_drift.append(
                    (
                        region_id,
                        date,
                        feature_sums[0],
                        revenue,
                        predicted,
                        revenue / predicted,
                        int(sum(~inlier_mask[dates == date])),
                    )
                )
    assert_rows_equal(analytics.fare_model(spark, data_dir), expected_tariffs)
    assert_rows_equal(analytics.tariff_drift(spark, data_dir), expected_drift)


def test_drift_reflects_full_price_increase_only_on_affected_day(spark, tmp_path):
    def make_priced_trip(day, n):
        fare = (6.0 + 2 * n + n % 7) * (1.3 if day == 3 else 1)
        return make_trip(
            event_time=timestamp_at(86_400 * day),
            distance=1.0 + n,
            duration=60 * (1 + n % 7),
            fare=fare,
        )

    feed_dir = write_feeds(
        tmp_path,
        trip_events=add_log_columns(
            make_priced_trip(day, n) for day in range(4) for n in range(30)
        ),
    )
    ratios = [
        row["charge_ratio"]
        for row in collect_records(
            analytics.tariff_drift(spark, feed_dir), "event_date"
        )
    ]
    assert ratios == pytest.approx([1.0, 1.0, 1.3])


def make_daily_trips(day, fare_multipliers):
    """Build one day of trips, each priced at the given multiple of a fixed tariff."""
    return [
        make_trip(
            event_time=timestamp_at(86_400 * day + n),
            distance=km,
            duration=60 * minutes,
            fare=(3 + 2 * km + minutes) * multiplier,
        )
        for n, multiplier in enumerate(fare_multipliers)
        for km, minutes in [(1.0 + n % 10, 1 + n % 10 % 3)]
    ]


def test_intraday_fare_spike_counts_toward_drift_but_is_excluded_from_fit(spark):
    trips_by_day = [
        make_daily_trips(0, [1] * 100),
        make_daily_trips(1, [1] * 90 + [4] * 10),
        make_daily_trips(2, [1] * 100),
    ]
    drift_df = tariffs.compute_daily_drift(
        make_df(
            spark,
            "trip_events",
            add_log_columns(row for daily_trips in trips_by_day for row in daily_trips),
        )
    )
    base_revenue = sum(row["fare"] for row in trips_by_day[0])
    assert_rows_equal(
        drift_df.drop("region_id", "event_date"),
        [
            (100, 1.3 * base_revenue, base_revenue, 1.3, 10),
            (100, base_revenue, base_revenue, 1.0, 0),
        ],
    )


def test_fare_outlier_in_small_region_does_not_drop_trips_or_days(spark):
    trips = [*make_daily_trips(0, [1] * 30), *make_daily_trips(1, [1] * 30)]
    trips[4]["fare"] = trips[34]["fare"] = 1_000.0
    drift_df = tariffs.compute_daily_drift(
        make_df(spark, "trip_events", add_log_columns(trips))
    )
    assert_rows_equal(
        drift_df.select("trip_count", "revenue"),
        [(30, sum(row["fare"] for row in trips[30:]))],
    )


def test_tariff_fit_skips_regions_with_collinear_features(spark):
    trips = [
        make_trip(distance=1.0 + n, duration=60 * (1 + n % 7), fare=6.0 + 2 * n + n % 7)
        for n in range(30)
    ]
    trips += [
        make_trip(region_id=2, distance=1.0 + n, duration=60 * (1 + n))
        for n in range(30)
    ]
    trips += [make_trip(region_id=3, distance=0.1, duration=60 + n) for n in range(30)]
    trips_df = make_df(spark, "trip_events", add_log_columns(trips))
    tariffs_df = tariffs.fit_tariffs(trips_df)
    assert_rows_equal(tariffs_df.drop("rmse"), [(1, 30, 3.0, 2.0, 1.0)])
    expected = [
        (row["region_id"], row["fare"] if row["region_id"] == 1 else None)
        for row in trips
    ]
    assert_rows_equal(
        tariffs.with_expected_fare(trips_df, tariffs_df).select(
            "region_id", "expected_fare"
        ),
        expected,
    )


def test_duration_model_beats_baseline_without_holdout_leakage(events, tmp_path):
    evaluation = training.train_durations(
        events, f"{tmp_path}/model", f"{tmp_path}/predictions"
    )
    assert evaluation.model_error < 0.8 * evaluation.baseline_error

    trips = collect_records(filter_valid_trips(events))
    cutoff = max(row["event_time"] for row in trips) - timedelta(days=1)
    paces = sorted(
        row["duration"] / row["distance"]
        for row in trips
        if row["event_time"] <= cutoff
    )
    median_pace = paces[(len(paces) - 1) // 2]
    baseline = [
        (
            row["log_partition"],
            row["log_offset"],
            row["duration"],
            min(max(row["distance"] * median_pace, 60), 7200),
        )
        for row in trips
        if row["event_time"] > cutoff
    ]
    assert_rows_equal(evaluation.predictions.drop("predicted_duration"), baseline)

    masked_duration = F.when(F.col("event_time") > cutoff, 60).otherwise(
        F.col("duration")
    )
    masked_df = (
        filter_valid_trips(events)
        .withColumn("duration", masked_duration)
        .repartition(5)
    )
    masked_evaluation = training.train_durations(
        masked_df, f"{tmp_path}/model", f"{tmp_path}/again"
    )
    assert values(masked_evaluation.predictions.drop("duration")) == values(
        evaluation.predictions.drop("duration")
    )


def test_empty_training_set_yields_no_predictions(spark, tmp_path):
    trips_df = make_df(spark, "trip_events", add_log_columns([make_trip()]))
    assert (
        values(
            training.train_durations(
                trips_df, f"{tmp_path}/model", f"{tmp_path}/out"
            ).predictions
        )
        == []
    )


def test_demand_forecast_beats_seasonal_naive_baseline(events, tmp_path):
    evaluation = training.backtest_demand(events, str(tmp_path))
    assert evaluation.model_error < 0.85 * evaluation.baseline_error

    trips = values(prepare_trips(events), "region_id", "event_time")
    counts = Counter(
        (region, time.replace(minute=0, second=0, microsecond=0))
        for region, time in trips
    )
    holdout_hours = [
        max(hour for _, hour in counts) - timedelta(hours=lag) for lag in range(24)
    ]
    train_regions = {region for region, hour in counts if hour < holdout_hours[-1]}
    expected = [
        (r, hour, counts[r, hour], counts[r, hour - timedelta(days=1)])
        for r in train_regions
        for hour in holdout_hours
    ]
    assert_rows_equal(evaluation.predictions.drop("forecast_trips"), expected)


def test_forecast_ignores_future_data_and_dampens_spikes(spark):
    first_hour = START_EPOCH // 3_600
    counts = {
        hour: 100 if hour < first_hour else 10**6
        for hour in range(first_hour - 72, first_hour + 24)
    }
    counts |= {first_hour - 24: 5_000, first_hour - 300: 1}
    counts_df = make_df(
        spark,
        "region_id bigint, hour bigint, trips bigint",
        [(1, *pair) for pair in counts.items()],
    )
    forecasts = [
        row[0]
        for row in values(demand.forecast_day(counts_df, first_hour), "forecast_trips")
    ]
    assert len(forecasts) == 24 and 100 <= min(forecasts) and max(forecasts) <= 115


def compute_forecast_errors(spark, hourly_counts):
    """Return the total absolute errors of the model and the naive baseline, holding out hours 0 to 23."""
    counts_df = make_df(
        spark,
        "region_id bigint, hour bigint, trips bigint",
        [(*key, n) for key, n in hourly_counts.items() if n],
    )
    backtest_rows = collect_records(
        demand.join_actuals(demand.forecast_day(counts_df, 0), counts_df)
    )
    return [
        sum(abs(row[f"{method}_trips"] - row["actual_trips"]) for row in backtest_rows)
        for method in ("forecast", "naive")
    ]


@pytest.mark.parametrize("days", [1, 2, 30])
def test_forecast_is_exact_for_regions_with_opposite_noiseless_seasonality(spark, days):
    counts = {
        (r, hour): 40 if hour % 24 // 12 == r - 1 else 5
        for r in (1, 2)
        for hour in range(-24 * days, 24)
    }
    assert compute_forecast_errors(spark, counts) == [0, 0]


def test_forecast_beats_naive_baseline_for_regions_with_opposite_noisy_seasonality(
    spark,
):
    rng = np.random.default_rng(3)
    rates = {
        (r, hour): 40 if hour % 24 // 12 == r % 2 else 0.5
        for r in range(1, 7)
        for hour in range(-24 * 30, 24)
    }
    model_error, naive_error = compute_forecast_errors(
        spark, {key: int(rng.poisson(rate)) for key, rate in rates.items()}
    )
    assert model_error < 0.85 * naive_error


def test_forecast_uses_history_regardless_of_age(spark):
    counts = {(1, hour): 50 for hour in [*range(-24 * 30, -24 * 15), *range(24)]}
    assert compute_forecast_errors(spark, counts) == [0, 24 * 50]


def test_recent_activity_uses_only_preceding_fifteen_minutes(spark):
    rng = random.Random(9)
    trips = add_log_columns(
        make_trip(
            region_id=rng.randint(1, 2),
            logged_at=timestamp_at(rng.randrange(0, 9_000, 20)),
            fare=rng.randint(0, 999) / 10,
        )
        for _ in range(400)
    )
    expected = []
    for row in trips:
        window_start = row["logged_at"] - timedelta(minutes=15)
        recent_trips = [
            t
            for t in trips
            if t["region_id"] == row["region_id"]
            and window_start <= t["logged_at"] < row["logged_at"]
        ]
        means = (
            (np.mean([t["fare"] for t in recent_trips]), 30.0)
            if recent_trips
            else (None, None)
        )
        expected.append(
            (0, row["log_offset"], row["region_id"], len(recent_trips), *means)
        )
    assert_rows_equal(
        features.compute_recent_activity(make_df(spark, "trip_events", trips)), expected
    )


def test_window_scores_are_mahalanobis_distances(spark, events):
    model_df = window_patterns.fit_patterns(
        window_patterns.summarize_windows(filter_valid_trips(events)).cache()
    ).cache()
    test_windows = [
        (1, timestamp_at(0), 8, 25.0, 900.0),
        (1, timestamp_at(0), 8, 400.0, 120.0),
        (999, timestamp_at(0), 1, 5.0, 60.0),
    ]
    windows_df = make_df(
        spark, window_patterns.SUMMARY_SCHEMA, test_windows
    ).withColumn("is_open", F.lit(False))
    scored_df = window_patterns.score_windows(windows_df, model_df)
    assert values(scored_df, "region_id", "avg_fare", "is_anomaly") == [
        (1, 25, False),
        (1, 400, True),
        (999, 5, False),
    ]

    [params] = collect_records(model_df.filter("region_id = 1 and hour = 8"))
    expected_trips = params["expected_trips"]
    fare_duration_cov = params["fare_duration"]
    covariance = [
        [1 + params["unrest"] * expected_trips, 0, 0],
        [0, params["var_fare"], fare_duration_cov],
        [0, fare_duration_cov, params["var_duration"]],
    ]
    volume_residual = 2 * (np.sqrt(8.375) - np.sqrt(expected_trips + 0.375))
    residuals = np.array(
        [
            volume_residual,
            np.log(401) - params["mean_fare"],
            np.log(120) - params["mean_duration"],
        ]
    )
    assert_rows_equal(
        scored_df.filter("is_anomaly").select("score"),
        [(np.sqrt(residuals @ np.linalg.solve(covariance, residuals)),)],
    )


def test_every_trip_is_scored_and_few_held_out_windows_are_anomalies(
    spark, data_dir, events
):
    scored_rows = collect_records(streams.stream_anomaly_scoring(spark, data_dir))
    assert (
        sum(row["trip_count"] for row in scored_rows)
        == filter_valid_trips(events).count()
    )
    holdout_rows = [
        row
        for row in scored_rows
        if not row["in_training_period"] and row["trip_count"]
    ]
    assert len(holdout_rows) > 1_000
    assert 0 < np.mean([row["is_anomaly"] for row in holdout_rows]) < 0.05


def test_injected_outage_and_surge_are_flagged(spark, tmp_path):
    rng = np.random.default_rng(4)
    outage_windows = range(200, 212)
    surge_window = 250

    def sample_trip_count(region_id, window):
        injected_counts = {(1, index): 0 for index in outage_windows} | {
            (2, surge_window): 120
        }
        return injected_counts.get((region_id, window), rng.integers(25, 36))

    trips = [
        make_trip(region_id=region_id, event_time=timestamp_at(900 * window))
        for region_id in (1, 2)
        for window in range(3 * 96)
        for _ in range(sample_trip_count(region_id, window))
    ]
    scored_df = streams.stream_anomaly_scoring(
        spark, write_feeds(tmp_path, trip_events=add_log_columns(trips))
    )
    assert values(
        scored_df.filter("is_anomaly"),
        "region_id",
        "window_start",
        "in_training_period",
    ) == [
        *[(1, timestamp_at(900 * window), False) for window in outage_windows],
        (2, timestamp_at(900 * surge_window), False),
    ]
