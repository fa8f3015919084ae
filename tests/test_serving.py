"""Tests for the metrics store and its lookups. Malformed values are synthetic."""

import json
import re

import pytest

from ridemeter.ingest.messages import encode_trips
from ridemeter.jobs import request_serving, store_upkeep
from ridemeter.serving import lookups, request_answers, request_log
from ridemeter.serving.store import MetricsStore
from ridemeter.serving.stored_windows import INITIAL_SCAN_SIZE, StoredWindows
from ridemeter.sources.runs import RunStore
from tests.support import (
    START,
    START_EPOCH,
    timestamp_at,
    list_data_files,
    make_df,
    add_log_columns,
    collect_records,
    make_trip,
    values,
)


def make_store_key(region_id, minute):
    return f"region:{region_id}:window:{START_EPOCH + int(60 * minute)}"


def value(trip_count=2, **overrides):
    base_fields = {
        "regionId": 1,
        "windowStart": START_EPOCH,
        "windowEnd": START_EPOCH + 60.0,
        "tripCount": trip_count,
    }
    return json.dumps(
        base_fields
        | {"avgFare": 10, "totalDistance": 3.5, "avgDuration": 100.0}
        | overrides
    )


def make_write_log_df(spark, *writes):
    """Build a write log DataFrame from (second, key, value) tuples."""
    return make_df(
        spark,
        "store_writes",
        [(n, timestamp_at(second), *rest) for n, (second, *rest) in enumerate(writes)],
    )


def make_messages_df(spark, *trips):
    messages_df = encode_trips(make_df(spark, "trip_events", add_log_columns(trips)))
    return messages_df.select("log_partition", "log_offset", "logged_at", "payload")


def test_lookup_never_falls_back_to_an_older_window_or_write(spark):
    writes_df = make_write_log_df(
        spark,
        (5, make_store_key(1, 0), value(1)),
        (5, make_store_key(1, 0), value(7, p50Duration="n/a", p95Duration=9)),
        (9, "region:1:window:999999999", value(3)),
        (9, make_store_key(1, 1) + ":bak", value(4)),
        (1, make_store_key(2, 0), value()),
        (2, make_store_key(2, 1), ""),
        (1, make_store_key(3, 0), value()),
        (2, make_store_key(3, 0), value()[:-1]),
        (1, make_store_key(4, 0), value(2.5)),
        (1, make_store_key(5, 0), value(avgFare="10")),
        (1, make_store_key("06", 0), value()),
    )
    responses = collect_records(
        lookups.get_latest_metrics(StoredWindows.of_log(writes_df)), "region_id"
    )
    assert [row["status"] for row in responses] == [200, 404, 500, 500, 500] + [
        404
    ] * 95
    assert list(responses[0].values()) == [
        1,
        200,
        START,
        timestamp_at(60),
        7,
        10.0,
        3.5,
        100.0,
        None,
        9.0,
    ]
    assert values(
        lookups.get_latest_metrics(StoredWindows.of_log(writes_df), region_id=3)
    ) == [(3, 500, *[None] * 8)]


def test_lookups_reject_unsupported_windows_and_metrics(spark):
    stored_windows = StoredWindows.of_log(make_write_log_df(spark))
    with pytest.raises(ValueError, match="1m"):
        lookups.get_latest_metrics(stored_windows, window="5m")
    with pytest.raises(ValueError, match="tips"):
        lookups.get_top_regions(stored_windows, ["tips"])
    with pytest.raises(ValueError, match="7m"):
        lookups.get_rollup_window(stored_windows, "7m")


def test_rankings_timelines_and_rollups(spark):
    stored_windows = StoredWindows.of_log(
        make_write_log_df(
            spark,
            (0, make_store_key(1, 1), value(1, avgFare=40)),
            (0, make_store_key(1, 3), value(3, avgFare=20)),
            (0, make_store_key(2, 4), value(0)),
            (0, make_store_key(2, 11), value(3)),
            (0, make_store_key(2, 12), "broken"),
            (0, make_store_key(3, -500), value(9)),
        )
    )
    assert values(
        lookups.get_top_regions(stored_windows, ["trip_count"], 2),
        "region_rank",
        "region_id",
    ) == [(1, 3), (2, 1)]

    timeline = collect_records(
        lookups.get_timeline(
            stored_windows, region_id=1, hours=2, as_of=timestamp_at(150)
        ),
        "window_start",
    )
    assert [row["window_start"] for row in timeline] == [
        timestamp_at(60 * minute) for minute in range(-117, 3)
    ]
    assert [
        (row["has_entry"], row["avg_fare"], row["p50_duration"])
        for row in timeline[-3:]
    ] == [
        (False, 0.0, 0.0),
        (True, 40.0, None),
        (False, 0.0, 0.0),
    ]
    assert values(lookups.get_rollup_window(stored_windows, "5m", offset=2)) == [
        (1, START, timestamp_at(300), 2, 4, 25.0, 7.0, 100.0),
        (2, START, timestamp_at(300), 1, 0, 0.0, 3.5, 0.0),
    ]
    assert values(
        lookups.get_rollup_window(stored_windows, "5m", offset=2, region_id=2),
        "region_id",
    ) == [(2,)]
    assert values(lookups.get_top_regions(stored_windows, ["avg_fare"], 1, "5m")) == [
        ("avg_fare", 1, 1, START, 25.0)
    ]
    rollup_timeline = values(
        lookups.get_timeline(stored_windows, region_id=1, window="5m"),
        "window_start",
        "trip_count",
    )
    assert rollup_timeline == [
        (timestamp_at(300 * step), 4 if step == 0 else 0) for step in range(-9, 3)
    ]


def test_latest_valid_entry_is_found_beyond_initial_scan(spark):
    malformed_writes = [
        (0, make_store_key(1, minute), "broken")
        for minute in range(1, 2 * INITIAL_SCAN_SIZE)
    ]
    stored_windows = StoredWindows.of_log(
        make_write_log_df(
            spark,
            (0, make_store_key(1, 0), value(5)),
            (0, make_store_key(2, -1), value(1)),
            *malformed_writes,
        )
    )
    assert values(stored_windows.newest_entries(), "region_id", "trip_count") == [
        (1, 5),
        (2, 1),
    ]
    assert stored_windows.newest_start() == START_EPOCH


def test_lookups_prune_partitions_in_store_compacted_and_rebuilt_tables(
    spark, tmp_path, capsys
):
    trips = [
        make_trip(region_id=2),
        make_trip(event_time=timestamp_at(86_400)),
        make_trip(event_time=timestamp_at(86_400), fare=30.0),
    ]
    store = MetricsStore(spark, f"{tmp_path}/store")
    store_upkeep.merge_window_metrics(
        make_df(spark, "trip_events", add_log_columns(trips)), store
    )
    store_upkeep.compact_writes(
        store.read(), f"{tmp_path}/compacted", f"{tmp_path}/aside"
    )
    store_upkeep.rebuild_history(
        make_messages_df(spark, *trips), f"{tmp_path}/rebuilt", f"{tmp_path}/rejects"
    )

    for table_name in ("store", "compacted", "rebuilt"):
        stored_windows = StoredWindows.open(spark, f"{tmp_path}/{table_name}")
        for region_id, fare in ((1, 20.0), (2, 10.0)):
            assert values(
                lookups.get_latest_metrics(stored_windows, region_id),
                "status",
                "avg_fare",
            ) == [(200, fare)]
        assert values(
            lookups.get_top_regions(stored_windows, ["trip_count"]),
            "region_rank",
            "region_id",
        ) == [(1, 1), (2, 2)]
        timeline_df = lookups.get_timeline(stored_windows, region_id=1)
        capsys.readouterr()
        timeline_df.explain("formatted")
        plan = capsys.readouterr().out
        assert plan.count("Location:") == 1 and plan.count("from_json(") == (
            table_name == "store"
        )
        assert re.search(r"PartitionFilters: .*>= 2026-03-10.*<= 2026-03-10", plan)
        assert re.search(
            r"PushedFilters: .*EqualTo\(region_id,1\).*GreaterThanOrEqual\(window_start",
            plan,
        )
        assert values(
            timeline_df.filter("has_entry"), "window_start", "trip_count"
        ) == [(timestamp_at(86_400), 2)]


def test_merge_replaces_whole_values_and_is_idempotent(spark, tmp_path):
    store = MetricsStore(spark, str(tmp_path))
    store.restore(
        make_write_log_df(
            spark,
            (0, make_store_key(1, 0), "old"),
            (1, make_store_key(1, 0), ""),
            (0, "lock:1", "{broken"),
        )
    )
    trips_df = make_df(
        spark, "trip_events", add_log_columns([make_trip(), make_trip(region_id=None)])
    )

    merged_df = store_upkeep.merge_window_metrics(trips_df, store)
    assert values(
        merged_df, "store_key", "outcome", "previous_value", "trip_count"
    ) == [
        ("lock:1", "kept", "{broken", None),
        (make_store_key(-1, 0), "inserted", None, 1),
        (make_store_key(1, 0), "replaced", "", 1),
    ]
    values_by_key = dict(values(merged_df, "store_key", "store_value"))
    assert values_by_key["lock:1"] == "{broken"
    assert json.loads(values_by_key[make_store_key(1, 0)]) == json.loads(
        value(1, totalDistance=5, avgDuration=600, p50Duration=600, p95Duration=600)
    )
    files_before = list_data_files(tmp_path)
    rerun_df = store_upkeep.merge_window_metrics(trips_df, store)
    assert values(rerun_df, "store_key", "store_value") == sorted(values_by_key.items())
    assert list_data_files(tmp_path) == files_before


def test_expiry_removes_only_stale_windows_and_is_idempotent(spark, tmp_path):
    store = MetricsStore(spark, str(tmp_path))
    store.restore(
        make_write_log_df(
            spark,
            (0, make_store_key(1, 0), "a"),
            (0, make_store_key(2, 0), "b"),
            (1, make_store_key(2, 0), "c"),
            (0, "lock:1", "d"),
        )
    )
    for expected in ([(make_store_key(1, 0),)], []):
        expiry_df = store_upkeep.expire_windows(
            store, ttl_seconds=100, as_of=timestamp_at(100)
        )
        assert values(expiry_df.filter("expired"), "store_key") == expected
        assert values(store.read(), "store_value") == [("c",), ("d",)]
    assert values(
        spark.read.parquet(str(tmp_path)).filter("run > 0"), "run", "store_value"
    ) == [(1, "c"), (1, "d")]


def test_compaction_quarantines_unrecognized_keys_and_malformed_values(spark, tmp_path):
    writes_df = make_write_log_df(
        spark,
        (0, make_store_key(1, 0), "x"),
        (1, make_store_key(1, 0), value()),
        (0, make_store_key(2, 0), "y"),
        (0, "lock:1", value()),
    )
    entries_df = store_upkeep.compact_writes(
        writes_df, f"{tmp_path}/entries", f"{tmp_path}/aside"
    )
    assert values(entries_df, "region_id", "write_count") == [(1, 2)]
    assert values(
        RunStore(spark, f"{tmp_path}/aside").read(), "problem", "store_value"
    ) == [
        ("foreign_key", value()),
        ("unreadable_value", "y"),
    ]


def test_rebuild_overwrites_only_dates_in_the_log(spark, tmp_path):
    def rebuild(*trips):
        return store_upkeep.rebuild_history(
            make_messages_df(spark, *trips),
            f"{tmp_path}/history",
            f"{tmp_path}/rejects",
        )

    rebuild(
        make_trip(region_id=1), make_trip(region_id=2, event_time=timestamp_at(86_400))
    )
    history_df = rebuild(make_trip(region_id=3), make_trip(trip_id=None))
    assert values(history_df, "region_id", "event_date") == [
        (2, timestamp_at(86_400).date()),
        (3, START.date()),
    ]
    assert values(RunStore(spark, f"{tmp_path}/rejects").read(), "status") == [
        ("missing_key",)
    ]


def test_replayed_lookups_return_latest_window_as_of_request_time(spark):
    writes_df = make_write_log_df(
        spark,
        (70, make_store_key(1, 0), ""),
        (130, make_store_key(1, 1), ""),
        (130, make_store_key(1, 1), ""),
        (140, make_store_key(1, 0), ""),
    )
    requests = [
        (69, "/metrics/region/1"),
        (70, "/metrics/region/001?window=5m&window=1m"),
        (90_000, "/metrics/region/1?xwindow=5m"),
        (200, "/metrics/region/1?window=1m&window="),
        (200, "/metrics/region/2"),
        (200, "/metrics/region/1/"),
    ]
    requests_df = make_df(
        spark,
        "api_requests",
        [
            (n, timestamp_at(second), url, None)
            for n, (second, url) in enumerate(requests)
        ]
        * 2,
    )
    replayed_df = request_log.replay_lookups(requests_df, writes_df)
    assert values(
        replayed_df, "request_id", "outcome", "write_id", "staleness_seconds"
    ) == [
        (0, "not_found", None, None),
        (1, "found", 0, 10.0),
        (2, "found", 2, 89_880.0),
        (3, "bad_window", None, None),
        (4, "not_found", None, None),
    ]


def test_batch_and_single_requests_return_point_in_time_results(spark, tmp_path):
    writes_df = make_write_log_df(
        spark,
        (60, make_store_key(1, 0), value(1, avgFare=40)),
        (120, make_store_key(1, 1), value(3, avgFare=20)),
        (200, make_store_key(1, 1), "broken"),
        (300, make_store_key(1, 1), value(7)),
        (60, make_store_key(2, 0.5), value(2)),
    )
    valid_requests = [
        (119, "/metrics/regions/top", {}, [(2, START, 2), (1, START, 1)]),
        (
            120,
            "/metrics/regions/top?limit=1&hours=x",
            {"limit": 1},
            [(1, timestamp_at(60), 3)],
        ),
        (
            250,
            "/metrics/regions/top?metric=avg_fare",
            {"metric": "avg_fare"},
            [(1, START, 1), (2, START, 2)],
        ),
        (
            10**6,
            "/metrics/regions/top?window=1m&window=1h",
            {"window": "1h"},
            [(1, START, 8), (2, START, 2)],
        ),
        (
            199,
            "/metrics/timeline/01?window=5m",
            {"region_id": 1, "window": "5m"},
            [(1, START, 4)],
        ),
        (
            3_600,
            "/metrics/timeline/1",
            {"region_id": 1},
            [(1, START, 1), (1, timestamp_at(60), 7)],
        ),
        (
            3_600.000001,
            "/metrics/timeline/1",
            {"region_id": 1},
            [(1, timestamp_at(60), 7)],
        ),
    ]
    invalid_requests = [
        (500, "/metrics/regions/top?metric=Avg_fare&window=2m"),
        (500, "/metrics/timeline/1?hours=12345"),
    ]
    rows = [
        (n, timestamp_at(second), url, None)
        for n, (second, url, *_) in enumerate(valid_requests + invalid_requests)
    ]
    history_path = f"{tmp_path}/history"
    rejects_path = f"{tmp_path}/refusals"
    batch_responses = collect_records(
        request_serving.serve_requests(
            make_df(spark, "api_requests", rows * 2),
            writes_df,
            history_path,
            rejects_path,
        )
    )

    assert values(RunStore(spark, rejects_path).read(), "request_id", "refused") == [
        (7, "metric,window"),
        (8, "hours"),
    ]
    assert len(batch_responses) == sum(len(expected) for *_, expected in valid_requests)
    for request_id, (second, _, options, expected) in enumerate(valid_requests):
        single_response = request_answers.build_single_response(
            StoredWindows.open(spark, history_path),
            as_of=timestamp_at(second),
            **options,
        )
        single_response = [
            {"request_id": request_id, **row}
            for row in collect_records(single_response, "position")
        ]
        assert [
            (row["region_id"], row["window_start"], row["trip_count"])
            for row in single_response
        ] == expected
        assert all(row in batch_responses for row in single_response)
