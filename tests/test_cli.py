"""End-to-end CLI tests, from CSV ingestion to serving lookups."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ridemeter.cli import main
from ridemeter.sources.feeds import SCHEMAS, get_feed_path


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args], spark)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_generated_csv_to_lookups_end_to_end(run, tmp_path):
    [report] = run("sample-trips", tmp_path / "csv", "--rows", 300, "--seed", 1)
    assert sum(region["trip_count"] for region in report["regions"]) == 300

    regions = {
        row["region_id"]: row
        for row in run("csv-to-serving", tmp_path / "csv", tmp_path / "work")
    }
    assert sorted(regions) == [1, 2, 3, 4, 5]
    assert 280 <= sum(row["stored_trips"] for row in regions.values()) < 300

    store_path = tmp_path / "work" / "store"
    [response] = run("lookup", store_path, "--region", 5)
    assert (response["status"], response["avg_fare"]) == (200, regions[5]["avg_fare"])
    [top_region] = run("top-regions", store_path, "--metric", "avg_fare", "--limit", 1)
    assert top_region["metric_value"] == max(
        row["avg_fare"] for row in regions.values()
    )
    assert run("show-dead-letters", tmp_path / "work" / "dead_letters") == []
    window_count = sum(row["stored_windows"] for row in regions.values())
    assert run("expire-store", store_path, "--as-of", "2999-01-01T00:00:00") == [
        {"expired": window_count}
    ]
    assert [row["status"] for row in run("lookup", store_path, "--region", 5)] == [404]


def test_header_only_csv_produces_empty_store(run, tmp_path):
    (tmp_path / "trips.csv").write_text(
        "trip_id,region_id,event_time,fare,duration,distance\n"
    )
    assert run("csv-to-serving", tmp_path / "trips.csv", tmp_path / "work") == []


CLI_SCENARIOS = [
    "export-trips {trip_events} {w}/csv; bulk-publish {w}/csv {w}/t {w}/r --limit 9; rebuild-metrics {w}/t {out} {w}/x",
    "publish-trips {trip_events} {w}/topic; stream-metrics {w}/topic {out} {w}/letters {w}/state",
    "redrive-letters {dead_letters} {w}/topic {w}/state; rebuild-metrics {w}/topic {out} {w}/rejects",
    "merge-metrics {trip_events} {w}/s; compact-store {w}/s {out} {w}/aside; timeline {w}/s; lookup {out}",
    "stream-view first-copies {trip_events} {out} {w}/state",
    "stream-drop-late {trip_events} {out} {w}/state; previous-window {out} --region 1",
    "stream-closed-windows {trip_events} {out} {w}/state; top-regions {out} --window 1h; timeline {out} --window 5m",
    "serve-requests {api_requests} {store_writes} {w}/h {out} {w}/refused; request {w}/h --region 1 --hours 2",
    "archive-trips {out} {w}/rejects --events {trip_events} --topic {trip_messages} --batches {trip_batches}",
    "schedule-replay {trip_events} {out} --speed 2.5",
    "train-patterns {trip_events} {w}/model; stream-scores {trip_events} {w}/model {out} {w}/state",
    "alert-rules {metric_samples} {out} --threshold HighConsumerLag=0 --hold HighConsumerLag=15 APIDown=0",
    "alert-notifications {alert_posts} {out} --group-wait 0",
    "dashboards {metric_samples} {out} --new-samples {metric_samples}",
    "archive-samples {metric_samples} {out}",
    "train-tariffs {trip_events} {out}",
    "train-durations {trip_events} {w}/model {out}",
    "backtest-demand {trip_events} {out}",
]


def test_cli_scenarios_write_non_empty_output(spark, data_dir, tmp_path):
    feed_paths = {
        feed: get_feed_path(str(Path(data_dir).with_name("sf0.001")), feed)
        for feed in SCHEMAS
    }

    def scenario_writes_rows(index):
        work_dir = tmp_path / str(index)
        for command in CLI_SCENARIOS[index].split(";"):
            main(
                [
                    arg.format(w=work_dir, out=work_dir / "out", **feed_paths)
                    for arg in command.split()
                ],
                spark,
            )
        return not spark.read.parquet(str(work_dir / "out")).isEmpty()

    with ThreadPoolExecutor(4) as pool:
        has_output = list(pool.map(scenario_writes_rows, range(len(CLI_SCENARIOS))))
    assert dict(zip(CLI_SCENARIOS, has_output, strict=True)) == dict.fromkeys(
        CLI_SCENARIOS, True
    )


def test_named_queries(run, data_dir):
    [descriptions] = run("list-queries")
    assert all(descriptions.values()) and "window_metrics" in descriptions
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in descriptions if f"`{name}`" not in documentation] == []
    assert {row["measure"] for row in run("query", "trip_profile", data_dir)} == {
        "fare",
        "duration",
        "distance",
    }


def test_invalid_request_exits_with_error_message(run, data_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("lookup", f"{data_dir}/store_writes.parquet", "--window", "5m")
    assert exc_info.value.code == 2
    assert "only the 1m window" in capsys.readouterr().err
