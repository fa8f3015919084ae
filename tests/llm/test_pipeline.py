"""Tests for the pipeline on a corpus with injected cases, and for the corpus queries on the stored tables."""

import hashlib
import random
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ridemeter.llm import corpus, queries, queries_sql
from ridemeter.sources.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    preserves_input_columns,
    generate_mixed_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, assert_rows_equal, collect_records, values


def write_corpus(corpus_dir, rows):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), f"{corpus_dir}/documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id long, quality int", rows[::2]),
        f"{corpus_dir}/labels.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng, rows = random.Random(17), generate_mixed_corpus(500)
    single_line_text = generate_prose(rng, "north", 280, words_per_line=999)
    unique_text = generate_prose(rng, rows[2]["lang"], 100)
    injected_texts = {
        600: None,
        601: "1234 5678",
        602: "Это текст на другом языке. " * 9,
        603: rows[1]["text"],
        604: unique_text + "\n" + "\n".join(rows[2]["text"].split("\n")[:3]),
        605: single_line_text,
        606: f"{single_line_text} the",
    }
    rows += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ] + [rows[3]]
    corpus_dir, docs_df = write_corpus(tmp_path, rows), with_conflicting_columns(
        make_documents_df(spark, rows)
    )

    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in values(
                    docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
                )
            ]
        )
        docs_df = filtered_df
    assert removed_ids_by_stage == [
        [600, 601, 602],
        list(range(0, 500, 5)),
        [603],
        [3, 606],
    ]

    output_by_id = {row["doc_id"]: row for row in collect_records(docs_df)}
    assert all(preserves_input_columns(row) for row in output_by_id.values())
    assert all(
        row["text"] == rows[doc_id]["text"]
        for doc_id, row in output_by_id.items()
        if doc_id < 500
    )
    assert (output_by_id[604]["text"], output_by_id[604]["n_chars"]) == (
        unique_text,
        len(unique_text),
    )

    chunks = collect_records(
        corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir), "doc_id"
    )
    encoded = corpus.load_word_tokenizer().encode_all(
        [output_by_id[doc_id]["text"].encode() for doc_id in sorted(output_by_id)]
    )
    assert [chunk["ids"] for chunk in chunks] == [
        ids + b"\x02\0\0\0" for ids in encoded
    ]
    assert all(chunk["ids_crc32"] == zlib.crc32(chunk["ids"]) for chunk in chunks)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("quality_classifier", [None, 3, 3, 4]),
        ("line_dedup", [None, None, 1, 2, 3, 3, 4]),
        ("simhash_near_dedup", [None, 1, 3, 4]),
        ("packing", [None, None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, expected
):
    rng = random.Random(18)
    duplicate_row = {
        "doc_id": 3,
        "text": generate_prose(rng, "north", 100),
        "lang": "north",
    }
    rows = [
        {},
        {"doc_id": 1, "text": ""},
        {"doc_id": 2, "lang": "north"},
        duplicate_row,
        duplicate_row,
    ]
    rows += [
        {"text": generate_prose(rng, "north", 100)},
        {"doc_id": 4, "text": generate_prose(rng, "north", 100_000), "lang": "north"},
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_corpus(tmp_path, rows)
    )
    assert values(
        result_df.filter("start = 0") if name == "packing" else result_df, "doc_id"
    ) == list(zip(expected))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()


@pytest.fixture(scope="module")
def stored(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def test_stored_documents_round_trip_through_bpe(spark, data_dir, stored):
    digests = values(
        queries.byte_pair_round_trip(spark, data_dir), "doc_id", "decoded_sha256"
    )
    assert dict(digests) == {
        doc_id: hashlib.sha256(row["text"].encode()).hexdigest()
        for doc_id, row in stored.items()
    }


def test_language_id_accuracy_on_held_out_documents(spark, data_dir, stored):
    predictions = collect_records(queries.predicted_languages(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == stored[row["doc_id"]]["lang"]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_quality_classifier_recall_on_held_out_documents(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_predictions = values(
        scored_df.join(corpus.read_table(spark, data_dir, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    for label, min_recall in ((1, 0.95), (0, 0.9)):
        assert (
            np.mean(
                [
                    predicted == label
                    for quality, predicted in labelled_predictions
                    if quality == label
                ]
            )
            > min_recall
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (
            queries.texts_without_repeated_lines,
            queries_sql.TEXTS_WITHOUT_REPEATED_LINES,
        ),
        (queries.quality_rule_verdicts, queries_sql.BASE_QUALITY_MEASURES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["lines", "measures", "neighbours"],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement).to_arrow_table()
    assert_rows_equal(query(spark, data_dir).select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.texts_without_repeated_lines,
        queries.quality_rule_verdicts,
        queries.simhash_groups,
        queries.sharded_documents,
        queries.packed_pieces,
    ],
)
def test_queries_cover_every_stored_document(spark, data_dir, query):
    corpus_dir = str(Path(data_dir).with_name("sf0.001"))
    assert set(values(query(spark, corpus_dir), "doc_id")) == set(
        values(corpus.read_documents(spark, corpus_dir), "doc_id")
    )


def test_every_twentieth_stored_embedding_gets_twenty_neighbours(spark, data_dir):
    query_ids = values(
        corpus.read_table(spark, data_dir, "embeddings").filter("vec_id % 20 = 0"),
        "vec_id",
    )
    actual = values(queries.nearest_embeddings(spark, data_dir), "query_id", "rank")
    assert actual == [
        (vec_id, rank) for (vec_id,) in query_ids for rank in range(1, 21)
    ]
