"""Tests for physical plan properties that only matter at scale and that small functional tests would miss."""

import re

import pytest
from pyspark.sql import functions as F

from ridemeter.ingest import csv_lines
from ridemeter.ingest.messages import parse_accepted_trips
from ridemeter.metrics.windows import window_metrics
from ridemeter.operators.ordering import top_n_per_key
from ridemeter.plans import analytics, serving, windows
from ridemeter.sources.feeds import load
from ridemeter.sources.keyed import KeyedTable
from ridemeter.sources.layout import PartitionLayout
from ridemeter.sources.scratch import materialize
from tests.support import START, make_df


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_window_metrics_prune_columns_and_preaggregate_before_single_shuffle(
    spark, data_dir, explain
):
    plan_text = explain(windows.window_metrics(spark, data_dir))
    assert (
        "struct<region_id:bigint,event_time:timestamp,fare:double,duration:int,distance:double>"
        in plan_text
    )
    assert "partial_percentile_disc" in plan_text
    assert plan_text.count("hashpartitioning(") == 1


def test_rollups_preaggregate_and_explode_only_after_last_shuffle(
    spark, data_dir, explain
):
    plan_text = explain(windows.window_rollups(spark, data_dir))
    operators = re.findall(
        r"^\(\d+\) (Scan|HashAggregate|Exchange|Generate)\b", plan_text, re.MULTILINE
    )
    branches = " ".join(operators).split("Scan ")[1:]
    assert branches
    for branch in branches:
        assert branch.startswith("HashAggregate Exchange")
        assert branch.rindex("Exchange") < branch.index("Generate")


def test_filters_on_parsed_messages_do_not_reparse_json(spark, data_dir, explain):
    plan_text = explain(
        window_metrics(
            parse_accepted_trips(load(spark, data_dir, "trip_messages"))
        ).filter(F.col("region_id") > 1)
    )
    assert plan_text.count("from_json(") == 1
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    ("plan", "pushed"),
    [(analytics.fare_trend, "LessThanOrEqual(fare,1000.0)")],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, explain, plan, pushed):
    assert pushed in re.search("PushedFilters: .*", explain(plan(spark, data_dir)))[0]


@pytest.mark.parametrize(
    "plan", [windows.late_event_audit, serving.lookup_replay_as_of]
)
def test_ordered_queries_partition_by_block_without_joins(
    spark, data_dir, explain, plan
):
    plan_text = explain(plan(spark, data_dir))
    assert "_block" in re.findall(r"hashpartitioning\(.*", plan_text)[-1]
    assert "Join" not in plan_text and "CartesianProduct" not in plan_text


def test_keyed_table_read_sorts_only_after_single_shuffle(spark, tmp_path, explain):
    schema = "time timestamp, name string, amount double"
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["time", "name"],
        PartitionLayout("time", ["name"]),
    )
    table.upsert(make_df(spark, schema, [(START, "a", 1.0)]))
    assert re.findall(
        r"^\(\d+\) (Exchange|Sort)$", explain(table.read()), re.MULTILINE
    ) == ["Exchange", "Sort"]


def test_csv_header_join_does_not_shuffle_lines(spark, data_dir, explain):
    lines_df = load(spark, data_dir, "trip_csv_lines")
    headers_df = materialize(csv_lines.parse_file_headers(lines_df))
    assert "hashpartitioning(" not in explain(
        csv_lines.validate_lines(csv_lines.filter_data_lines(lines_df), headers_df)
    )


def test_per_key_limit_is_applied_before_shuffle(spark, data_dir, explain):
    top_n_df = top_n_per_key(
        load(spark, data_dir, "trip_csv_lines"),
        ["file_name"],
        ["line_no"],
        100,
        "place",
    )
    assert "100, Partial" in explain(top_n_df)
