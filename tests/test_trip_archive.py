"""Tests for the long-term trip archive. Invalid records are synthetic."""

import json
import re

import pytest

from ridemeter.functions.trips import TRIP_FIELDS
from ridemeter.jobs.trip_archive import archive_trips, open_archive
from ridemeter.sources.runs import RunStore
from tests.support import (
    START,
    timestamp_at,
    list_data_files,
    make_df,
    add_log_columns,
    make_trip,
    values,
)

SUBMITTED_ID = "trip_00000000-0000-0000-0000-000000000000"
NEXT_DAY = timestamp_at(86_400)
COLUMNS = ("trip_id", "source", "event_date", "event_time", "copy_count")
EXPECTED_HISTORY = [
    ("everywhere", "messages", NEXT_DAY.date(), NEXT_DAY, 5),
    (SUBMITTED_ID, "submissions", START.date(), timestamp_at(0.123456), 1),
    ("undated", "batches", NEXT_DAY.date(), NEXT_DAY, 3),
]


def make_payload(**overrides):
    return json.dumps(make_trip(event_time="2026-03-10T08:00:00Z") | overrides)


@pytest.fixture(scope="module")
def feeds(spark):
    csv_lines = [",".join(TRIP_FIELDS)]
    csv_lines += [
        f"{trip_id},1,2026-03-09 08:00:00,10,600,5"
        for trip_id in ("everywhere", "undated", "")
    ]
    submission = {
        "trip_id": SUBMITTED_ID,
        "event_time": "2026-03-09T09:00:00.1234569+01:00",
    }
    upload = (
        "twice",
        [
            make_trip(trip_id="everywhere"),
            make_trip(trip_id="undated", event_time=NEXT_DAY),
        ],
    )
    feeds_by_source = {
        "events": (
            "trip_events",
            add_log_columns(
                [
                    make_trip(trip_id="everywhere", fare=-1.0),
                    make_trip(trip_id=" everywhere "),
                ]
            ),
        ),
        "messages": (
            "trip_messages",
            add_log_columns(
                [{"payload": make_payload(trip_id="everywhere")}, {"payload": "{"}]
            ),
        ),
        "csv": (
            "trip_csv_lines",
            [
                *[("a", n + 1, text) for n, text in enumerate(csv_lines)],
                ("b", 1, "trip_id"),
            ],
        ),
        "submissions": (
            "trip_submissions",
            [
                (1, START, make_payload(**submission)),
                (2, START, make_payload(**submission, duration=7_201)),
            ],
        ),
        "batches": (
            "trip_batches",
            [upload, upload, ("spoilt", [make_trip(), make_trip(region_id=0)])],
        ),
    }
    return {source: make_df(spark, *feed) for source, feed in feeds_by_source.items()}


def test_archive_deduplicates_trips_and_is_idempotent(spark, feeds, tmp_path, capsys):
    assert (
        values(
            archive_trips(feeds, f"{tmp_path}/history", f"{tmp_path}/rejects"), *COLUMNS
        )
        == EXPECTED_HISTORY
    )
    assert values(
        RunStore(spark, f"{tmp_path}/rejects").read(), "source", "origin", "reason"
    ) == [
        ("batches", "spoilt:1", "refused_upload"),
        ("batches", "spoilt:2", "region_id"),
        ("csv", "a:4", "trip_id"),
        ("csv", "b", "missing_columns"),
        ("events", "0:0", "fare"),
        ("messages", "0:1", "malformed"),
        ("submissions", "2", "duration"),
    ]
    files_before = list_data_files(tmp_path)
    archive_trips(feeds, f"{tmp_path}/history", f"{tmp_path}/rejects")
    assert list_data_files(tmp_path) == files_before

    open_archive(spark, f"{tmp_path}/history").read().filter(
        "event_date = '2026-03-10'"
    ).explain("formatted")
    assert re.search("PartitionFilters: .*= 2026-03-10", capsys.readouterr().out)


def test_incremental_feed_loads_match_full_load(feeds, tmp_path):
    for source in ("csv", "events", "batches", "messages", "submissions"):
        history_df = archive_trips(
            {source: feeds[source]}, f"{tmp_path}/history", f"{tmp_path}/rejects"
        )
    assert values(history_df, *COLUMNS) == EXPECTED_HISTORY
