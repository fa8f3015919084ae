"""Tests for the producer's validation rules on typed trips and uploads."""

import math

from pyspark.sql import functions as F

from ridemeter.functions.trips import region_key
from ridemeter.ingest import validation
from tests.support import make_df, add_log_columns, collect_records, make_trip, values


def test_bounds_are_inclusive_and_all_violations_are_reported(spark):
    cases = [
        (
            make_trip(
                trip_id="🚕" * 50, region_id=100, fare=0.0, duration=60, distance=0.1
            ),
            "",
        ),
        (
            make_trip(
                trip_id="\t a\N{NO-BREAK SPACE}",
                fare=1000.0,
                duration=7200,
                distance=200.0,
            ),
            "",
        ),
        (make_trip(trip_id="x" * 50 + " ", fare=math.nan), "fare,trip_id"),
        (
            make_trip(trip_id="\N{EM SPACE}", region_id=0, distance=math.inf),
            "distance,region_id,trip_id",
        ),
        (make_trip(fare=-5.0, duration=59), "duration,fare"),
        ({}, "distance,duration,event_time,fare,region_id,trip_id"),
    ]
    events_df = make_df(spark, "trip_events", add_log_columns(row for row, _ in cases))
    results = collect_records(validation.check_trips(events_df), "log_offset")
    assert [row["violations"] for row in results] == [
        violations for _, violations in cases
    ]
    assert [row["clean_trip_id"] for row in results] == [
        "🚕" * 50,
        "a",
        "x" * 50,
        None,
        "trip_1",
        None,
    ]
    assert values(validation.filter_valid_trips(events_df), "log_offset") == [
        (0,),
        (1,),
    ]


def test_region_key_normalizes_ids(spark):
    expected = {None: -1, 0: 1, -4: 4, 7: 7, 101: 100, -250: 100, -(2**63): 100}
    keyed_df = make_df(
        spark, "id bigint", [(raw_id,) for raw_id in expected]
    ).withColumn("key", region_key(F.col("id")))
    assert dict(values(keyed_df)) == expected


def test_uploads_are_accepted_or_rejected_atomically(spark):
    uploads_df = make_df(
        spark,
        "trip_batches",
        [
            (None, [make_trip(trip_id=" a "), make_trip(trip_id="b", region_id=2)]),
            ("one bad", [make_trip(), make_trip(trip_id=None, fare=-1.0)]),
            ("null element", [None, make_trip()]),
            ("null list", None),
            ("empty", []),
        ],
    )
    exploded_df = validation.explode_accepted_uploads(uploads_df)
    assert values(exploded_df, "batch_id", "event_no", "batch_size", "trip_id") == [
        (None, 1, 2, "a"),
        (None, 2, 2, "b"),
    ]
    assert values(validation.get_rejected_uploads(uploads_df)) == [
        ("null element", 2, 1, "distance,duration,event_time,fare,region_id,trip_id"),
        ("null list", None, None, "events"),
        ("one bad", 2, 2, "fare,trip_id"),
    ]
    assert values(validation.find_upload_trips_in_region(uploads_df, 1)) == [
        (None, 2, 1, [" a "]),
        ("empty", 0, 0, []),
        ("null element", 2, 1, ["trip_1"]),
        ("null list", 0, 0, []),
        ("one bad", 2, 2, ["trip_1", None]),
    ]
