"""Tests for window metrics and late data handling, using synthetic trips."""

import math
import random

import pytest

from ridemeter.ingest import feed_health, replay
from ridemeter.metrics import lateness, windows
from tests.support import (
    START,
    assert_rows_equal,
    timestamp_at,
    make_df,
    add_log_columns,
    make_trip,
    values,
)


def make_events_df(spark, trips):
    return make_df(spark, "trip_events", add_log_columns(trips))


def test_window_metrics_for_two_trips(spark):
    trips = [
        make_trip(fare=10.0, duration=100, distance=5.0),
        make_trip(fare=20.0, duration=200, distance=10.0),
    ]
    metrics_df = windows.window_metrics(make_events_df(spark, trips))
    assert values(metrics_df) == [
        (1, START, timestamp_at(60), 2, 15.0, 15.0, 150.0, 100.0, 200.0)
    ]


def test_missing_values_lower_averages_and_windows_are_half_open(spark):
    trips = [
        make_trip(event_time=timestamp_at(59.999999)),
        make_trip(fare=math.nan, duration=None, distance=math.inf),
        {"event_time": timestamp_at(60)},
        make_trip(event_time=None),
    ]
    assert values(windows.window_metrics(make_events_df(spark, trips))) == [
        (-1, timestamp_at(60), timestamp_at(120), 1, 0.0, 0.0, 0.0, 0.0, 0.0),
        (1, START, timestamp_at(60), 2, 5.0, 5.0, 300.0, 600.0, 600.0),
    ]


def test_direct_and_merged_percentiles_use_nearest_rank(spark):
    rng = random.Random(4)
    durations_by_size = {
        size: [rng.randint(-5, 150) for _ in range(size)] for size in range(1, 121)
    }
    trips = [
        make_trip(event_time=timestamp_at(60 * size), duration=d)
        for size, durations in durations_by_size.items()
        for d in [*durations, None]
    ]
    events_df = make_events_df(spark, trips)
    direct_df = windows.window_metrics(events_df)
    assert values(direct_df, "window_start", "p50_duration", "p95_duration") == [
        (
            timestamp_at(60 * size),
            *[
                sorted(durations)[math.ceil(size * percentile / 100) - 1]
                for percentile in (50, 95)
            ],
        )
        for size, durations in durations_by_size.items()
    ]
    even_partials_df, odd_partials_df = (
        windows.merge_partials(
            windows.aggregate_partials(
                windows.prepare_trips(events_df.filter(predicate))
            )
        )
        for predicate in ("log_offset % 2 = 0", "log_offset % 2 = 1")
    )
    assert_rows_equal(
        windows.finalize_window_metrics(
            windows.merge_partials(even_partials_df.union(odd_partials_df))
        ),
        direct_df,
    )


@pytest.mark.parametrize("sizes", [("5m", "1h", "1d"), ("15m", "1m"), ("1d",)])
def test_rollups_match_direct_aggregation_for_each_window_size(spark, sizes):
    rng = random.Random(6)
    trips = [
        make_trip(
            region_id=rng.choice([1, -1, 500, None]),
            event_time=rng.choice(
                [
                    None,
                    timestamp_at(-0.000001),
                    timestamp_at(rng.randrange(7_200)),
                    timestamp_at(rng.randrange(57_000, 58_000)),
                ]
            ),
            fare=rng.choice([7.25, 12.5, math.nan, None]),
            duration=rng.choice([None, 600, rng.randint(-5, 900)]),
        )
        for _ in range(600)
    ]
    events_df = make_events_df(
        spark, [*trips, *trips[::3], {"event_time": timestamp_at(10**6)}]
    )
    expected = [
        (size, *metrics)
        for size in sizes
        for metrics in values(
            windows.window_metrics(events_df, windows.window_seconds(size))
        )
    ]
    assert_rows_equal(
        windows.compute_window_rollups(events_df, sizes).drop("p99_duration"), expected
    )
    assert (
        values(windows.compute_window_rollups(make_events_df(spark, []), sizes)) == []
    )


def test_late_trip_is_dropped_only_if_its_window_has_closed(spark):
    event_seconds = [390.0009, 90.0001, 89.9999, 60, 59.9, None]
    trips = [
        make_trip(
            event_time=None if second is None else timestamp_at(second),
            log_offset=n * 10**6,
        )
        for n, second in enumerate(event_seconds)
    ]
    events_df = make_events_df(
        spark, [*trips, make_trip(event_time=timestamp_at(0), log_partition=1)]
    )
    assert values(
        lateness.find_late_trips(events_df),
        "event_time",
        "watermark",
        "delay_ms",
        "window_closed",
    ) == [
        (timestamp_at(59.9), timestamp_at(90), 30_100, True),
        (timestamp_at(60), timestamp_at(90), 30_000, False),
        (timestamp_at(89.9999), timestamp_at(90), 1, False),
    ]
    assert values(lateness.compare_lateness_allowances(events_df, [300, 331])) == [
        (300, 6, 4, 1, 1 / 6),
        (331, 6, 0, 0, 0.0),
    ]
    assert values(lateness.summarize_dropped_trips(events_df)) == [
        (1, START.date(), 6, 1, 10.0, 3, 1, 0)
    ]


def test_idle_partitions_do_not_stall_the_watermark(spark):
    arrivals = [(0, 50, 1000), (1, 55, 400), (1, 100, 500), (1, 175, 600)]
    trips = [
        make_trip(
            log_partition=p,
            logged_at=timestamp_at(arrival_second),
            event_time=timestamp_at(event_second),
        )
        for p, arrival_second, event_second in arrivals
    ]
    events_df = make_events_df(spark, trips)
    assert values(lateness.compute_watermark_progress(events_df)) == [
        (timestamp_at(60), 2, timestamp_at(100), -40.0),
        (timestamp_at(120), 0, timestamp_at(700), -580.0),
        (timestamp_at(180), 1, timestamp_at(700), -520.0),
    ]


def test_replay_schedule_preserves_relative_event_timing(spark):
    events_df = make_events_df(
        spark,
        [
            make_trip(event_time=event_time)
            for event_time in (
                timestamp_at(30),
                None,
                START,
                timestamp_at(30),
                timestamp_at(86_430.5),
            )
        ],
    )
    assert values(
        replay.build_replay_schedule(events_df, 10),
        "send_order",
        "log_offset",
        "wait_seconds",
        "send_after_seconds",
    ) == [
        (1, 2, 0.0, 0.0),
        (2, 0, 3.0, 3.0),
        (3, 3, 0.0, 3.0),
        (4, 4, 8640.05, 8643.05),
    ]
    with pytest.raises(ValueError):
        replay.build_replay_schedule(events_df, 0)


def test_duplicate_detection_treats_null_and_nan_as_values(spark):
    fares_by_trip_id = {
        "": [math.nan, math.nan, 4.0],
        "huge": [1e18, 3.0],
        "a": [1.0],
        "A": [1.0],
        None: [1.0, 1.0],
    }
    trips = [
        make_trip(trip_id=trip_id, fare=fare, duration=None)
        for trip_id, fares in fares_by_trip_id.items()
        for fare in fares
    ]
    events_df = make_events_df(spark, trips)
    duplicates_df = feed_health.find_duplicate_trips(events_df)
    assert values(duplicates_df, "trip_id", "copies", "variants", "surplus_fare") == [
        ("", 3, 2, 4.0),
        ("huge", 2, 2, 3.0),
    ]
