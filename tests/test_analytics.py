"""Tests for approximate aggregates, sigma-clipped thresholds and hotspots against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from ridemeter.analytics import anomalies, sketches
from ridemeter.ingest.validation import filter_valid_trips
from ridemeter.metrics.windows import prepare_trips
from ridemeter.plans import analytics
from ridemeter.sources.feeds import load
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    flood_fill,
    make_df,
    add_log_columns,
    collect_records,
    make_trip,
    values,
)


def sigma_clip_fares_reference(trips):
    fares_by_region = defaultdict(list)
    for row in trips:
        fares_by_region[row["region_id"]].append(row["fare"])
    for region_id, fares in fares_by_region.items():
        inliers, iterations = np.array(fares), 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) - 3 * inliers.std() > 1e-9
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        yield region_id, len(fares), len(
            inliers
        ), iterations, inliers.mean(), inliers.std(), inliers.mean() + 3 * inliers.std()


def test_fare_thresholds_match_reference_on_trip_feed(spark, data_dir):
    expected = list(
        sigma_clip_fares_reference(
            collect_records(filter_valid_trips(load(spark, data_dir, "trip_events")))
        )
    )
    assert max(row[3] for row in expected) > 2
    assert_rows_equal(analytics.fare_alert_thresholds(spark, data_dir), expected)


def test_fare_thresholds_are_exact_for_sub_cent_differences(spark):
    rng = random.Random(8)
    trips = [make_trip(region_id=1, fare=20 + rng.expovariate(300)) for _ in range(400)]
    trips += [make_trip(region_id=2, fare=0.1)] * 30 + [
        make_trip(region_id=2, fare=900.0),
        make_trip(region_id=3),
    ]
    assert_rows_equal(
        anomalies.compute_fare_thresholds(
            make_df(spark, "trip_events", add_log_columns(trips))
        ),
        list(sigma_clip_fares_reference(trips)),
    )


def test_no_fare_anomalies_when_median_absolute_deviation_is_zero(spark):
    trips = [make_trip(fare=fare) for fare in (10.0, 10.0, 10.0, 900.0)]
    trips += [
        make_trip(region_id=2, fare=fare, distance=1.0)
        for fare in (9.0, 10.0, 11.0, 900.0)
    ]
    anomalies_df = anomalies.detect_fare_anomalies(
        make_df(spark, "trip_events", add_log_columns(trips))
    )
    assert_rows_equal(anomalies_df, [(0, 7, 2, 900.0, 10.0, 890 / 1.4826)])


def test_hotspots_match_reference_on_trip_feed(spark, data_dir):
    points = values(
        load(spark, data_dir, "trip_events"),
        "pickup_location.lat",
        "pickup_location.lon",
    )
    valid_points = [
        (lat, lon)
        for lat, lon in points
        if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180
    ]
    pickups = Counter(
        (math.floor(lat * 500), math.floor(lon * 500)) for lat, lon in valid_points
    )
    roots = flood_fill(
        {
            cell
            for cell, count in pickups.items()
            if count * len(pickups) > len(valid_points)
        }
    )
    sizes = Counter(roots.values())
    totals = Counter(roots[cell] for cell in pickups.elements() if cell in roots)
    assert max(sizes.values()) > 2
    expected = [
        (*cell, pickups[cell], *root, sizes[root], totals[root])
        for cell, root in roots.items()
    ]
    assert_rows_equal(analytics.pickup_hotspots(spark, data_dir), expected)


@pytest.fixture(scope="module")
def periods(spark, data_dir):
    grouped_trips = defaultdict(list)
    for row in collect_records(prepare_trips(load(spark, data_dir, "trip_events"))):
        for period in ("all", row["event_time"].date().isoformat()):
            grouped_trips[row["region_id"], period].append(row)
    return grouped_trips


def test_approx_duration_percentiles_are_within_half_percent_rank_error(
    spark, data_dir, periods
):
    exact = {
        key: sorted(t["duration"] for t in trips if t["duration"] is not None)
        for key, trips in periods.items()
    }
    estimates = values(analytics.approx_duration_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(durations) for key, durations in exact.items() if durations
    }
    for region_id, period, count, *percentiles in estimates:
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                exact[region_id, period][min_rank - 1]
                <= estimate
                <= exact[region_id, period][max_rank - 1]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, periods):
    estimates = values(analytics.approx_distinct_trips(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(rows) for key, rows in periods.items()
    }
    for region_id, period, _, *approx_counts in estimates:
        exact = [
            len({row[name] for row in periods[region_id, period]} - {None})
            for name in ("trip_id", "driver_id")
        ]
        assert approx_counts == pytest.approx(exact, rel=0.05, abs=2)


def test_daily_sketches_merge_across_date_range(spark):
    ids_by_day = [["", "a"], ["a", "A", None], ["z"]]
    trips = [
        make_trip(trip_id=trip_id, event_time=timestamp_at(86_400 * day))
        for day, ids in enumerate(ids_by_day)
        for trip_id in ids
    ]
    sketches_df = sketches.build_daily_id_sketches(
        make_df(spark, "trip_events", add_log_columns(trips))
    )
    assert values(
        sketches.estimate_distinct_ids_between(
            sketches_df, date(2026, 3, 9), date(2026, 3, 10)
        )
    ) == [(1, 5, 3, 0)]
