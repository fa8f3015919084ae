"""Tests for incrementally maintained token totals against a full recount."""

import random
from collections import Counter

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridemeter.llm import corpus
from ridemeter.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from ridemeter.llm.word_tokenizer import WordTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_input_columns,
    unpacked,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_records, values

TOKENIZER = corpus.load_word_tokenizer()
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_buffer(TOKENIZER.vocabulary)
TOKEN_COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long"
)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text() | st.text("aΣ 's\n\u0301\xa0\x1c1<|>") | st.text("abİ .,!"),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    encoded = TOKENIZER.encode_all([text.encode() for text in texts])
    assert list(map(unpacked, encoded)) == [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rejects_vocabulary_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer.from_file("byte_bpe_50k.json")


def test_counts_edge_case_rows_and_groups_totals_by_tokenizer_version(spark, tmp_path):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, "x", "long text " * 150_000, "y" * 500]
        )
    )
    counts_df = count_tokens(docs_df, TOKENIZER)
    rows = collect_records(counts_df)
    for row in rows:
        assert row["n_tokens"] == len(
            REFERENCE_TOKENIZER.encode(row["text"] or "", add_special_tokens=False)
        )
        assert preserves_input_columns(row, "n_tokens")

    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit(
        build_insert_deltas(counts_df).unionByName(
            build_insert_deltas(count_tokens(docs_df, corpus.load_byte_tokenizer()))
        ),
        0,
    )
    totals = {row["tokenizer_version"]: row for row in collect_records(rollup.totals())}
    assert set(totals) == {TOKENIZER.version, corpus.load_byte_tokenizer().version}
    assert totals[TOKENIZER.version]["n_tokens"] == sum(row["n_tokens"] for row in rows)
    assert [row["n_docs"] for row in totals.values()] == [len(rows)] * 2


def test_rollup_applies_random_deltas_idempotently(spark, tmp_path):
    rng, current_rows = random.Random(11), []
    for batch_id in range(3):
        rng.shuffle(current_rows)
        deletes, updates, current_rows = (
            current_rows[:15],
            [(*row, rng.randrange(99)) for row in current_rows[15:25]],
            current_rows[25:],
        )
        inserts = [
            (
                rng.choice(["a", None]),
                rng.choice(["x", "y", None]),
                "v1",
                rng.randrange(99),
            )
            for _ in range(30)
        ]
        current_rows += inserts + [(*row[:3], row[4]) for row in updates]
        updates_df = make_df(
            spark,
            TOKEN_COUNTS_SCHEMA.replace("n_tokens", "previous_tokens")
            + ", n_tokens long",
            updates,
        )
        deltas_df = build_insert_deltas(
            make_df(spark, TOKEN_COUNTS_SCHEMA, inserts)
        ).union(build_delete_deltas(make_df(spark, TOKEN_COUNTS_SCHEMA, deletes)))
        deltas_df = deltas_df.union(build_update_deltas(updates_df))

        rollup = TokenRollup(spark, str(tmp_path))
        assert [
            rollup.commit(deltas_df, commit_id) for commit_id in (batch_id, batch_id, 0)
        ] == [True, False, False]
        doc_counts = Counter(row[:3] for row in current_rows)
        expected = [
            (*group_key, n, sum(row[3] for row in current_rows if row[:3] == group_key))
            for group_key, n in doc_counts.items()
        ]
        assert_rows_equal(rollup.totals(), expected)

    history_df = (
        spark.read.parquet(str(tmp_path))
        .groupBy("batch")
        .agg(F.sum("docs_change"), F.sum("n_docs"))
    )
    assert values(history_df) == [(0, 30, 30), (1, 15, 45), (2, 15, 60)]


def test_failed_out_of_order_and_empty_batches_leave_totals_unchanged(spark, tmp_path):
    rollup = TokenRollup(spark, f"{tmp_path}/new")
    counts_df = make_df(
        spark, TOKEN_COUNTS_SCHEMA, [("a", "x", "v1", 5), ("a", "x", "v1", None)]
    )
    assert values(rollup.totals()) == []
    rollup.commit(build_insert_deltas(counts_df.limit(0)), 0)
    rollup.commit(build_insert_deltas(counts_df), 1)
    with pytest.raises(PySparkException):
        rollup.commit(
            build_insert_deltas(
                counts_df.withColumn("n_tokens", F.raise_error("on purpose"))
            ),
            2,
        )
    with pytest.raises(ValueError, match="before batch 2"):
        rollup.commit(build_insert_deltas(counts_df), 3)
    assert values(rollup.totals()) == [("a", "x", "v1", 2, 5)]
    assert rollup.commit(build_delete_deltas(counts_df), 2)
    assert values(rollup.totals()) == [] and values(rollup.totals(1), "n_docs") == [
        (2,)
    ]
