"""Tests for shard assignment and the lookup table's balance and stability."""

from collections import Counter

import pytest
import xxhash

from ridemeter.llm import sharding
from ridemeter.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_input_columns,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import collect_records, values


def test_shards_claim_preferred_free_slots_round_robin(monkeypatch):
    preferences = {0: [1, 3, 0, 2, 4], 1: [1, 2, 3, 4, 0], 2: [2, 0, 3, 1, 4]}
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, size: iter(preferences[shard])
    )
    assert build_lookup_table([2, 0, 1, 1], 5) == [2, 0, 1, 0, 1]


def test_slots_are_balanced_and_few_are_reassigned_on_shard_removal():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    assert set(Counter(before).values()) == {TABLE_SIZE // 50, TABLE_SIZE // 50 + 1}
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after, strict=True))
        < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "table_size"), [(0, 7), (8, 7), (2, 49), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, table_size):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), table_size)


def test_assigns_each_row_to_the_shard_for_its_hash_slot(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 300_000,
        *({"doc_id": doc_id} for doc_id in (3, 3, None, None, -(2**63))),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    sharded_rows = collect_records(
        assign_shards(docs_df, [4, 9, 30], table_size=307), "doc_id"
    )
    lookup_table = build_lookup_table([4, 9, 30], 307)
    assert len(sharded_rows) == len(texts) and sharded_rows[-1] == sharded_rows[-2]
    assert all(
        row["shard_id"] == lookup_table[row["slot"]]
        and preserves_input_columns(row, "slot", "shard_id")
        for row in sharded_rows
    )
    for row in sharded_rows[:-2]:
        digest = xxhash.xxh64_digest(
            row["doc_id"].to_bytes(8, "little", signed=True), 42
        )
        assert row["slot"] == int.from_bytes(digest, signed=True) % 307
    assert assign_shards(make_documents_df(spark, []), range(3)).isEmpty()


def test_assignment_uses_native_broadcast_join_and_writes_balanced_shards(
    spark, tmp_path, capsys
):
    sharded_df = assign_shards(spark.range(20_000).toDF("doc_id"), range(4))
    plan = get_physical_plan(sharded_df, capsys)
    assert "BroadcastHashJoin" in plan and not any(
        keyword in plan for keyword in ("hashpartitioning", "Python", "RDD")
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    shard_sizes = values(
        spark.read.parquet(f"{tmp_path}/shards").groupBy("shard_id").count()
    )
    assert shard_sizes == [(shard, pytest.approx(5_000, abs=250)) for shard in range(4)]
