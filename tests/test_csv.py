"""Tests for reading, publishing and exporting CSV. The malformed lines are synthetic."""

import csv
import json
import math
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from ridemeter.functions.trips import TRIP_FIELDS, TRIP_SCHEMA
from ridemeter.ingest import csv_lines, sample_trips
from ridemeter.jobs import csv_publishing
from ridemeter.jobs.trips import export_trips
from ridemeter.plans import ingest
from ridemeter.sources.csv_files import read_csv_lines, write_trips_csv
from ridemeter.sources.runs import RunStore
from ridemeter.sources.topics import open_topic
from tests.support import (
    START,
    timestamp_at,
    list_data_files,
    make_df,
    add_log_columns,
    collect_records,
    make_trip,
    values,
    write_feeds,
)

HEADER = ",".join(TRIP_FIELDS)


def make_csv_lines_df(spark, **files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_df(spark, "trip_csv_lines", [row for row in rows if row[2] is not None])


def make_csv_line(trip_id, second, fare="10"):
    return f"{trip_id},1,2026-03-09T08:00:{second:02d}Z,{fare},600,5"


def test_headers_require_exact_column_names(spark):
    lines_df = make_csv_lines_df(
        spark,
        quoted=[
            '"fare","trip_id",note,region_id,event_time,duration,distance',
            "x",
            "",
            "  ",
            "\t",
        ],
        cased=["Trip_ID, region_id,event_time,fare,duration,distance", "x"],
        broken=['"' + HEADER],
        headless=[None, "x"],
    )
    assert values(
        csv_lines.parse_file_headers(lines_df).drop("cell_count", "places")
    ) == [
        ("broken", False, HEADER, 0),
        ("cased", False, "trip_id,region_id", 1),
        ("headless", False, HEADER, 1),
        ("quoted", True, "", 2),
    ]


def test_fields_are_cast_independently(spark):
    all_fields = ",".join(sorted(TRIP_FIELDS))
    cases = [
        (
            '"a,""b""", 2.9 ,2026-03-09 05:00:00.1234567-03:00,"1e1",60.99,.5,9',
            "sent",
            "",
        ),
        (
            "a,north,soon,NaN,inf,1e999,",
            "unreadable",
            "distance,duration,event_time,fare,region_id",
        ),
        (
            '"",2147483648,2026-02-30T08:00:00Z,$5,,5,',
            "unreadable",
            "duration,event_time,fare,region_id,trip_id",
        ),
        ("a,1,2026-03-09T08:00:00,10,600,5", "unreadable", all_fields),
        ('"a,1,2026-03-09T08:00:00,10,600,5,', "unreadable", all_fields),
        ('"a"b,1,2026-03-09T08:00:00,10,600,5,', "unreadable", all_fields),
        ("a,999,2026-03-09T08:00:00,-10,600,5,", "invalid", ""),
        (f"{'x' * 50} ,1,2026-03-09T08:00:00,10,600,5,", "invalid", ""),
    ]
    lines_df = make_csv_lines_df(
        spark, trips=[f"{HEADER},fare", *[text for text, _, _ in cases]]
    )
    results = collect_records(
        csv_lines.validate_lines(
            csv_lines.filter_data_lines(lines_df),
            csv_lines.parse_file_headers(lines_df),
        ),
        "line_no",
    )
    assert [
        (row["line_text"], row["outcome"], row["failed_fields"]) for row in results
    ] == cases
    assert [results[0][name] for name in TRIP_FIELDS] == [
        'a,"b"',
        2,
        timestamp_at(0.123456),
        10.0,
        60,
        0.5,
    ]
    assert results[-1]["event_time"] == START


@pytest.fixture
def depot(spark):
    lines = [
        HEADER,
        make_csv_line("c", 30),
        make_csv_line("bad", 5, fare="-1"),
        "",
        make_csv_line("a", 10),
        "junk",
        make_csv_line("b", 10),
    ]
    return make_csv_lines_df(
        spark, good=lines, refused=["trip_id", make_csv_line("x", 1)], empty=[HEADER]
    )


def test_replay_publishes_in_event_time_order_and_accounts_for_every_line(
    spark, depot, tmp_path
):
    report = csv_publishing.replay_csv(
        depot, open_topic(spark, f"{tmp_path}/topic"), f"{tmp_path}/reports"
    )

    assert values(report.messages, "send_order", "trip_id") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    messages = collect_records(
        open_topic(spark, f"{tmp_path}/topic").read(), "log_offset"
    )
    assert [json.loads(row["payload"])["trip_id"] for row in messages] == [
        "a",
        "b",
        "c",
    ]
    assert json.loads(messages[0]["payload"]) == make_trip(
        trip_id="a", event_time="2026-03-09T08:00:10Z"
    )
    assert (
        report.refused_files,
        report.total_events,
        report.sent_events,
        report.failed_events,
    ) == (1, 5, 3, 2)
    assert report.success_pct == 60 and report.events_per_second > 0
    assert values(
        RunStore(spark, f"{tmp_path}/reports/rejected_lines").read(),
        "line_no",
        "outcome",
    ) == [
        (3, "invalid"),
        (6, "unreadable"),
    ]
    assert values(
        RunStore(spark, f"{tmp_path}/reports/files").read(),
        "file_name",
        "accepted",
        "success_pct",
    ) == [
        ("empty", True, None),
        ("good", True, 60.0),
        ("refused", False, None),
    ]


def test_replay_orders_by_event_time_per_file_and_region_across_part_files(
    spark, tmp_path
):
    rng = random.Random(1)
    topic = open_topic(spark, f"{tmp_path}/topic")

    def make_unordered_lines(trip_id):
        seconds = rng.sample(range(9_000), 400)
        return [
            HEADER,
            *[
                f"{trip_id},{rng.randint(1, 3)},{timestamp_at(second).isoformat()},10,600,5"
                for second in seconds
            ],
        ]

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report = csv_publishing.replay_csv(
            make_csv_lines_df(
                spark, a=make_unordered_lines("a"), b=make_unordered_lines("b")
            ),
            topic,
            f"{tmp_path}/r",
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list_data_files(tmp_path / "topic")) > 2
    assert values(report.messages, "file_name", "send_order") == [
        (name, n + 1) for name in "ab" for n in range(400)
    ]

    times_by_key = defaultdict(list)
    for row in collect_records(topic.read(), "log_offset"):
        payload = json.loads(row["payload"])
        times_by_key[
            payload["trip_id"], payload["region_id"], row["log_partition"]
        ].append(payload["event_time"])
    assert len(times_by_key) == 6 and all(
        times == sorted(times) for times in times_by_key.values()
    )


@pytest.mark.parametrize(
    ("publish", "expected"),
    [
        (csv_publishing.replay_csv, ["a", "b"]),
        (csv_publishing.bulk_publish_csv, ["a", "c"]),
    ],
)
def test_limit_is_applied_before_validation(spark, depot, tmp_path, publish, expected):
    report = publish(
        depot, open_topic(spark, f"{tmp_path}/topic"), f"{tmp_path}/reports", limit=3
    )
    assert [
        row["trip_id"] for row in collect_records(report.messages, "send_order")
    ] == expected
    assert (report.total_events, report.failed_events) == (3, 1)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for name, line_ending in (("a.csv", "\n"), ("b.csv", "\r\n")):
        (tmp_path / name).write_text(
            "".join(f"{n if n % 7 else ''}{line_ending}" for n in range(1, 2001)),
            newline="",
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = values(read_csv_lines(spark, str(tmp_path)), "line_no", "line_text")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == [(n, str(n) if n % 7 else "") for n in range(1, 2001) for _ in "ab"]


def test_export_round_trips_losslessly_and_overwrites_previous_export(spark, tmp_path):
    ids = ['a,"b"', '"', "back\\slash\\", '\\"', "two\nlines", "a\rb", "a\r\nb"]
    ids += ["#é車🚕", "null", "trip_id", "same", "same"]
    trips = [
        make_trip(trip_id=trip_id, event_time=timestamp_at(0.000001), fare=0.1 + 0.2)
        for trip_id in ids
    ]
    export_trips(
        make_df(spark, TRIP_SCHEMA, [make_trip(trip_id="earlier")]), str(tmp_path)
    )
    exported_df = export_trips(
        make_df(spark, TRIP_SCHEMA, [*trips, make_trip(fare=math.nan)]), str(tmp_path)
    )
    assert values(exported_df) == sorted(tuple(row.values()) for row in trips)

    csv_reader_ids = []
    for path in Path(write_trips_csv(exported_df, str(tmp_path))).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_reader_ids += [row["trip_id"] for row in csv.DictReader(file)]
    assert sorted(csv_reader_ids) == sorted(ids)


def test_sample_trips_are_realistic_and_deterministic(spark):
    count = 20_000
    rows = collect_records(
        sample_trips.generate_trips(spark, count, seed=3, partitions=7), "trip_id"
    )
    assert rows == collect_records(
        sample_trips.generate_trips(spark, count, seed=3, partitions=2), "trip_id"
    )
    assert rows != collect_records(
        sample_trips.generate_trips(spark, count, seed=4), "trip_id"
    )

    columns = {name: np.array([row[name] for row in rows]) for name in TRIP_FIELDS}
    assert list(columns["trip_id"]) == [f"trip_{n:06d}" for n in range(count)]
    minutes = np.array(
        [
            (time - sample_trips.SERVICE_START).total_seconds() / 60
            for time in columns["event_time"]
        ]
    )
    assert 0 <= minutes.min() and minutes.max() <= 1079
    assert np.abs(minutes - 1080 * np.arange(count) / count).max() <= 60
    for region_id, profile in enumerate(sample_trips.REGIONS, start=1):
        durations = columns["duration"][columns["region_id"] == region_id]
        assert len(durations) / count == pytest.approx(
            profile.share, abs=2.5 / math.sqrt(count)
        )
        assert (
            profile.shortest <= durations.min() and durations.max() <= profile.longest
        )
        assert durations.mean() == pytest.approx(
            (profile.shortest + profile.longest) / 2, rel=0.02
        )
        assert durations.std() == pytest.approx(
            (profile.longest - profile.shortest) / 6, rel=0.05
        )
    for name, low, high, decimals in (("distance", 0.5, 50, 1), ("fare", 5, 100, 2)):
        assert all(
            low <= value <= high and value == round(value, decimals)
            for value in columns[name].tolist()
        )
        assert np.corrcoef(columns[name], columns["duration"])[0, 1] > 0.5


def test_sample_export_row_count_matches_feed(spark, tmp_path):
    exported_df = ingest.sample_trips_job(
        spark,
        write_feeds(
            tmp_path, trip_events=add_log_columns([make_trip(trip_id=None)] * 3)
        ),
    )
    assert values(exported_df, "trip_id") == [
        ("trip_000000",),
        ("trip_000001",),
        ("trip_000002",),
    ]
    assert values(exported_df) == values(
        sample_trips.generate_trips(spark, 3, ingest.SAMPLE_SEED)
    )
