"""Tests for output tables, topics and scratch space."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridemeter.sources import runs, scratch
from ridemeter.sources.keyed import KeyedTable
from ridemeter.sources.layout import PartitionLayout
from ridemeter.sources.runs import RunStore
from ridemeter.sources.topics import KafkaTopic, open_topic
from tests.support import (
    START,
    timestamp_at,
    list_data_files,
    make_df,
    collect_records,
    values,
)

SCHEMA = "time timestamp, id int, amount int"
MONDAY, TUESDAY = START, timestamp_at(86_400)
LAYOUT = PartitionLayout("time", ["id"])


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["time", "id"], LAYOUT)
    keyed_table.upsert(
        make_df(spark, SCHEMA, [(MONDAY, 1, 10), (MONDAY, 2, 20), (TUESDAY, 1, 30)])
    )
    return keyed_table


def test_upsert_only_appends_plain_parquet_files(spark, table, tmp_path):
    snapshot_df = table.read()
    files_before = list_data_files(tmp_path)
    table.upsert(make_df(spark, SCHEMA, [(MONDAY, 2, 21), (MONDAY, 3, None)]))
    assert values(table.read()) == [
        (MONDAY, 1, 10),
        (MONDAY, 2, 21),
        (MONDAY, 3, None),
        (TUESDAY, 1, 30),
    ]
    assert values(snapshot_df, "amount") == [(10,), (20,), (30,)]
    assert files_before < list_data_files(tmp_path)
    assert {file.parent.name for file in list_data_files(tmp_path) - files_before} == {
        "event_date=2026-03-09"
    }
    assert values(
        spark.read.parquet(str(tmp_path)).filter("event_date = '2026-03-10'"), "amount"
    ) == [(30,)]


def test_merge_writes_only_changed_rows(spark, table, tmp_path):
    updates_df = make_df(spark, SCHEMA, [(MONDAY, 1, 10), (MONDAY, 2, None)])
    table.merge(updates_df)
    files_before = list_data_files(tmp_path)
    table.merge(updates_df)
    assert list_data_files(tmp_path) == files_before
    assert values(table.read(), "amount") == [(None,), (10,), (30,)]
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_scoped_merge_preserves_other_partitions_and_deleted_keys_can_be_reinserted(
    spark, table
):
    table.merge(make_df(spark, SCHEMA, [(MONDAY, 9, 90)]), scope=["event_date"])
    assert values(table.read()) == [(MONDAY, 9, 90), (TUESDAY, 1, 30)]
    table.upsert(make_df(spark, SCHEMA, [(MONDAY, 1, 11)]), instead_of=table.read())
    assert values(table.read()) == [(MONDAY, 1, 11)]


def test_read_by_key_prunes_date_partitions(spark, table):
    matched_df = table.read(
        make_df(
            spark, "time timestamp, id int", [(TUESDAY, 1), (timestamp_at(10**6), 1)]
        )
    )
    assert values(matched_df, "amount") == [(30,)]
    assert all("event_date=2026-03-10" in file for file in matched_df.inputFiles())


def test_run_supersedes_previous_run_unless_failed_or_unchanged(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    df = make_df(spark, SCHEMA, [(MONDAY, 1, None), (None, 2, 2)])
    assert values(store.write(df, LAYOUT)) == values(df)
    files_before = list_data_files(tmp_path)
    store.write(df.repartition(2), LAYOUT)
    with pytest.raises(PySparkException):
        store.write(
            df.withColumn("amount", F.raise_error("on purpose").cast("int")), LAYOUT
        )
    assert list_data_files(tmp_path) == files_before
    store.write(make_df(spark, SCHEMA, [(MONDAY, None, 1), (None, 2, 2)]), LAYOUT)
    assert values(store.read(), "id") == [(None,), (2,)]
    assert values(spark.read.parquet(str(tmp_path)), "run") == [(0,), (0,), (1,), (1,)]
    store.write(store.read().drop("amount"), LAYOUT)
    assert "amount" not in store.read().columns


def test_writer_deletes_only_its_own_old_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "KEPT_RUNS", 2)
    RunStore(spark, str(tmp_path)).write_numbered(spark.range(1), 0)
    writer = RunStore(spark, str(tmp_path))
    for row_count, run in enumerate((0, 1, 2, 3, 3)):
        writer.write_numbered(spark.range(row_count), run)
    assert sorted(run_dir.name for run_dir in tmp_path.glob("run=*")) == [
        "run=0",
        "run=2",
        "run=3",
    ]
    assert (writer.read(0).count(), writer.read().count()) == (1, 3)


def test_missing_output_reads_as_empty_only_with_a_schema(spark, tmp_path):
    assert values(RunStore(spark, f"{tmp_path}/new", SCHEMA).read()) == []
    assert (
        values(KeyedTable(spark, f"{tmp_path}/new", SCHEMA, ["id"], LAYOUT).read())
        == []
    )
    with pytest.raises(FileNotFoundError):
        RunStore(spark, str(tmp_path)).read()


def test_file_topic_assigns_unique_offsets_and_deduplicates_by_delivery_id(
    spark, tmp_path
):
    topic = open_topic(spark, str(tmp_path))
    messages_df = make_df(
        spark,
        "message_key string, payload string",
        [("1", "a"), ("1", "a"), (None, None)],
    )
    for delivery_id in (None, "named", "named"):
        topic.publish(messages_df, delivery=delivery_id)
    topic.publish(messages_df.limit(0))
    topic.publish(make_df(spark, "message_key string, payload string", [("1", "last")]))
    records = collect_records(
        topic.read().filter("logged_at is not null"), "log_offset"
    )
    assert (
        len(records)
        == len({(row["log_partition"], row["log_offset"]) for row in records})
        == 7
    )
    assert (
        len({row["log_partition"] for row in records if row["message_key"] == "1"}) == 1
    )
    assert records[-1]["payload"] == "last"


def test_kafka_topic_publishes_large_files_in_ordered_bounded_batches(
    spark, monkeypatch
):
    topic = KafkaTopic(spark, "a.invalid:9092", "events", wave_size=40)
    batches = []
    monkeypatch.setattr(
        topic, "send", lambda batch_df: batches.append(collect_records(batch_df))
    )
    lines = [
        (file_name, n, str(n % 2), "")
        for file_name, line_count in (("long", 100), ("short", 5))
        for n in range(line_count)
    ]
    topic.publish(
        make_df(
            spark, "file string, line int, message_key string, payload string", lines
        ),
        ["file", "line"],
    )
    assert [len(batch) for batch in batches] == [45, 40, 20]
    sent_lines = [
        row["line"]
        for batch in batches
        for row in batch
        if (row["file"], row["message_key"]) == ("long", "1")
    ]
    assert sent_lines == list(range(1, 100, 2))


def test_kafka_topic_maps_to_and_from_connector_schema(spark):
    topic = open_topic(
        spark, "kafka://a.invalid:9092,b.invalid:9092/events", "envelope"
    )
    assert (
        topic.read_options["kafka.bootstrap.servers"] == "a.invalid:9092,b.invalid:9092"
    )
    assert (topic.read_options["subscribe"], topic.read_options["startingOffsets"]) == (
        "events",
        "earliest",
    )
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = topic.from_records(
        make_df(spark, schema, [(b"5", "é".encode(), 2, 40, START)])
    )
    assert values(messages_df) == [(2, 40, START, "5", "é")]
    assert values(topic.to_records(messages_df), "key", "value") == [("5", "é")]
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a.invalid:9092")


def test_scratch_dir_is_resolved_from_session_config(spark):
    def make_fake_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}
        )

    assert (
        scratch.get_shared_dir(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_dir(make_fake_session("yarn", None))
    assert scratch.create_scratch_dir(spark, "test").startswith(
        scratch.get_shared_dir(spark)
    )


@pytest.mark.parametrize("size", [0, 3, 4])
def test_materialize_small_writes_files_only_above_row_limit(spark, size):
    materialized_df = scratch.materialize_small(spark.range(size), most_in_plan=3)
    assert materialized_df.count() == size and bool(materialized_df.inputFiles()) == (
        size > 3
    )
