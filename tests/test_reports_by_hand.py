"""Test named reports on small inputs against hand-calculated results. Each test covers a boundary case."""

import math

import pytest
from pyspark.sql import functions as F
from ridemeter.plans import analytics, quality, serving
from tests.support import (
    START,
    assert_rows_equal,
    timestamp_at,
    add_log_columns,
    sample,
    make_trip,
    write_feeds,
)

API_TARGET = ("site", "api.invalid:8000")
HOUR = 3_600


@pytest.fixture
def report(spark, tmp_path):
    return lambda plan, **feeds: plan(spark, write_feeds(tmp_path, **feeds))


def make_counter_samples(metric, increase, **overrides):
    """Build samples for a counter that grows by ``increase`` in the ten seconds before the tick at ``timestamp_at(15)``."""
    return [
        sample(metric, 5, 1_000.0, **overrides),
        sample(metric, 15, 1_000.0 + increase, **overrides),
    ]


def filter_first_tick(df):
    return df.filter(F.col("tick") == timestamp_at(15)).drop("tick")


def test_revenue_deduplicates_retries_and_splits_at_midnight(report):
    midnight = timestamp_at(16 * HOUR)
    trips = [
        make_trip(trip_id="a", fare=1_000.5),
        make_trip(trip_id="a", fare=20.0, vehicle_type="luxury", payment_method="cash"),
        make_trip(trip_id="a", fare=99.0),
        make_trip(
            trip_id="b",
            region_id=2,
            distance=1.0,
            payment_method="cash",
            event_time=timestamp_at(16 * HOUR - 1e-6),
        ),
        make_trip(trip_id="c", event_time=midnight),
    ]
    next_day_groups = [
        ("total", "all"),
        ("region", "1"),
        ("vehicle_type", "unknown"),
        ("payment_method", "unknown"),
    ]
    assert_rows_equal(
        report(analytics.revenue_rollup, trip_events=add_log_columns(trips)),
        [
            (START.date(), "total", "all", 2, 30, 15, 5),
            (START.date(), "region", "1", 1, 20, 20, 4),
            (START.date(), "region", "2", 1, 10, 10, 10),
            (START.date(), "vehicle_type", "luxury", 1, 20, 20, 4),
            (START.date(), "vehicle_type", "unknown", 1, 10, 10, 10),
            (START.date(), "payment_method", "cash", 2, 30, 15, 5),
            *[(midnight.date(), *group, 1, 10, 10, 2) for group in next_day_groups],
        ],
    )


def test_trailing_fare_covers_current_and_previous_23_hours(report):
    fares = [(1, 0, 10.0), (1, 0, 20.0), (2, 0, 60.0), (1, 23, 60.0), (1, 24, 0.0)]
    trips = [
        make_trip(region_id=region, event_time=timestamp_at(hour * HOUR), fare=fare)
        for region, hour, fare in fares
    ]
    assert_rows_equal(
        report(analytics.fare_trend, trip_events=add_log_columns(trips)),
        [
            (1, START, 2, 15, 15, 30, 0.5),
            (1, timestamp_at(23 * HOUR), 1, 60, 30, 60, 1),
            (1, timestamp_at(24 * HOUR), 1, 0, 30, 0, None),
            (2, START, 1, 60, 60, 30, 2),
        ],
    )


def test_ranking_returns_top_ten_and_retains_previous_rank_beyond_limit(report):
    trips = [make_trip(region_id=region) for region in range(1, 12)]
    trips += [
        make_trip(region_id=region, event_time=timestamp_at(HOUR))
        for region in (11, 11, 11, 12)
    ]
    trips += [make_trip(region_id=11, event_time=timestamp_at(3 * HOUR))]
    assert_rows_equal(
        report(analytics.hourly_region_ranking, trip_events=add_log_columns(trips)),
        [
            *[(START, rank, rank, 1, 1 / 11, None) for rank in range(1, 11)],
            (timestamp_at(HOUR), 1, 11, 3, 0.75, 11),
            (timestamp_at(HOUR), 2, 12, 1, 0.25, None),
            (timestamp_at(3 * HOUR), 1, 11, 1, 1, None),
        ],
    )


def test_volume_anomalies_require_five_trips_and_use_one_hour_lookback(report):
    counts = [(1, 0, 4), (1, 60, 5), (1, 121, 5), (2, 0, 60), (2, 1, 31)]
    trips = [
        make_trip(region_id=region, event_time=timestamp_at(60 * minute))
        for region, minute, n in counts
        for _ in range(n)
    ]
    # After a minute with 60 trips, the anomaly threshold is 1 + 4 * sqrt(59), about 31.7.
    assert_rows_equal(
        report(analytics.volume_anomalies, trip_events=add_log_columns(trips)),
        [
            (1, timestamp_at(HOUR), 5, 1 / 15, math.sqrt(59) / 15),
            (1, timestamp_at(121 * 60), 5, 0, 0),
            (2, START, 60, 0, 0),
        ],
    )


def test_partition_load_breaks_ties_by_code_point(report):
    messages = [
        {"message_key": key, "payload": "é"} for key in ("2", "2", "10", "10", None)
    ]
    messages += [{"log_partition": 1, "payload": None}]
    assert_rows_equal(
        report(quality.partition_load, trip_messages=add_log_columns(messages)),
        [(0, 5, 10, 1, 2, "10", 0.4, 5 / 3), (1, 1, 0, 1, 0, None, None, 1 / 3)],
    )


def test_dead_letter_count_at_exactly_three_times_baseline_is_not_a_spike(report):
    counts = {0: 24, 12: 6, 13: 5, 30: 4}
    dead_letters = [
        {"logged_at": timestamp_at(300 * interval), "envelope": "{}"}
        for interval, n in counts.items()
        for _ in range(n)
    ]
    assert_rows_equal(
        report(quality.dead_letter_spikes, dead_letters=add_log_columns(dead_letters)),
        [(START, 24, 0, None), (timestamp_at(13 * 300), 5, 0.5, 10)],
    )


def test_three_second_latency_is_within_target(report):
    trips = [
        make_trip(logged_at=timestamp_at(10), event_time=timestamp_at(10 - delay))
        for delay in (-1, 0, 3, 3.001)
    ]
    latency_df = report(quality.ingest_latency, trip_events=add_log_columns(trips))
    assert_rows_equal(latency_df, [(START, 4, 0, 3_001, 3_001, 3_001, 1, 0.75)])


def test_region_audit_distinguishes_mirrored_from_clamped_keys(report):
    trips = [make_trip(region_id=region) for region in (100, -100, 101, -101, None)]
    assert_rows_equal(
        report(quality.region_key_audit, trip_events=add_log_columns(trips)),
        [
            (-1, "missing", 1, 0, 1),
            (100, "clamped", 2, 2, 0.5),
            (100, "kept", 1, 1, 0.25),
            (100, "mirrored", 1, 1, 0.25),
        ],
    )


def test_health_checks_have_higher_latency_threshold_than_other_requests(report):
    calls = [
        ("/health", 199.0),
        ("/health?x=1", 200.0),
        ("/metrics/region/1", 100.0),
        ("/metrics/region/1", None),
    ]
    requests = [(request_id, START, *call) for request_id, call in enumerate(calls)]
    assert_rows_equal(
        report(serving.api_endpoint_latency, api_requests=requests * 2),
        [
            ("health", START, 2, 2, 199.5, 199, 200, 1),
            ("region", START, 2, 1, 100, 100, 100, 1),
        ],
    )
