"""Tests for impact-ordered top-k search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest

from ridemeter.llm.queries_sql import NEAREST_EMBEDDINGS
from ridemeter.llm.top_k import ImpactIndex, quantise, top_k
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, values

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(vectors, query_ids, k, extra_rows=()):
    results = []
    rows = [*vectors.items(), *extra_rows]
    for query_id in query_ids:
        pairs = [
            (query, n, v)
            for vec_id, query in rows
            if vec_id == query_id
            for n, v in rows
            if n != query_id
        ]
        neighbors = sorted(
            (-sum(a * b for a, b in zip(query, v, strict=False)), n)
            for query, n, v in pairs
        )[:k]
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(neighbors, start=1)
        ]
    return sorted(results)


def quantize_vectors(embeddings):
    return {n: [math.floor(64 * x) for x in vector] for n, vector in embeddings.items()}


@pytest.mark.parametrize("spread", [0.0, 0.6, 8, 3_000, 1e8])
def test_index_is_exact_across_magnitudes_and_with_many_ties(spread):
    rng = np.random.default_rng(12)
    matrix = np.rint(rng.normal(0, spread, (400, 12))).astype(np.int64)
    matrix[::3] = matrix[0] + rng.integers(0, 2, (134, 12)) * (spread > 1_000)
    ids = rng.permutation(400)
    actual = np.hstack(list(ImpactIndex(ids, matrix).search(ids[:30], matrix[:30], 5)))
    expected = brute_force_top_k(
        dict(zip(ids.tolist(), matrix.tolist(), strict=True)), ids[:30].tolist(), 5
    )
    assert sorted(map(tuple, actual.T.tolist())) == sorted(
        (query_id, n, score) for query_id, _, n, score in expected
    )


def test_search_terminates_early_without_reading_lowest_impact_level():
    matrix = np.rint(np.random.default_rng(13).normal(0, 8, (3_000, 32))).astype(
        np.int64
    )
    index = ImpactIndex(np.arange(3_000), matrix)
    index._levels[-1] = None
    assert np.hstack(list(index.search(np.arange(10), matrix[:10], 20))).shape == (
        3,
        200,
    )


def test_results_are_independent_of_shard_and_block_size(spark):
    embeddings = np.random.default_rng(14).normal(0, 0.1, (300, 8)).astype(np.float32)
    embeddings[100:200] = embeddings[0]
    vectors_df = quantise(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(embeddings.tolist()))
    )
    expected = brute_force_top_k(
        dict(enumerate(np.floor(64.0 * embeddings).astype(int).tolist())),
        range(0, 300, 20),
        20,
    )
    assert (
        values(
            top_k(
                vectors_df.filter("vec_id % 20 = 0"),
                vectors_df,
                20,
                shard_size=16,
                block_size=2,
            )
        )
        == expected
    )


def test_handles_edge_case_and_invalid_vectors(spark):
    valid = {
        0: [0.5, -0.001],
        -20: [0.5],
        2: [],
        3: [0.0, 0.0],
        4: [-1.0, 1.0, 9.0],
        5: [2.0**24, 0.0],
    }
    duplicates = {4: [-1.0, 1.0, 9.0], 3: [1.0, 1.0]}
    rows = [*valid.items(), *duplicates.items(), (None, [1.0, 1.0]), (6, None)]
    rows += [
        (n, [1.0, invalid])
        for n, invalid in enumerate([None, math.nan, math.inf, -math.inf], start=7)
    ]
    vectors_df = quantise(
        with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    )
    expected = brute_force_top_k(
        quantize_vectors(valid), valid, 20, quantize_vectors(duplicates).items()
    )
    assert (
        values(top_k(with_conflicting_columns(vectors_df), vectors_df, 20)) == expected
    )


@pytest.mark.parametrize("shard_size", [1, 100])
def test_scores_are_exact_for_large_magnitude_queries_and_candidates(spark, shard_size):
    embeddings = {
        0: [1.0, 1.0, 0.02],
        1: [0.5, 0.5, 0.5],
        2: [2.0**50, 0.0, 0.05],
        3: [0.0, 2.0**26, -1.0],
    }
    # These values overflow a long, but they either cancel out or score too low to reach the top k.
    embeddings |= {
        4: [-(2.0**100), -(2.0**100)],
        5: [0.0, 0.0, 0.5, 2.0**90, -(2.0**90)],
    }
    embeddings |= {6: [0.0, 0.0, 9.0, 1.0, 1.0]}
    vectors_df = quantise(make_df(spark, EMBEDDINGS_SCHEMA, embeddings.items()))
    assert values(top_k(vectors_df, vectors_df, 2, shard_size)) == brute_force_top_k(
        quantize_vectors(embeddings), embeddings, 2
    )


@pytest.mark.parametrize("huge", [3e38, -3e38, 2.0**51])
def test_raises_when_score_overflows_long(spark, huge):
    vectors_df = quantise(
        make_df(spark, EMBEDDINGS_SCHEMA, [(0, [0.0, 1.0]), (1, [1.0, huge])])
    )
    with pytest.raises(Exception, match="does not fit in a long"):
        top_k(vectors_df, vectors_df, 20).collect()


def test_duplicate_id_handling_matches_sql_reference(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [0.0, 2.0]),
        (1, [0.0, 0.0]),
        (1, [5.0, 5.0]),
        (20, [-1.0, 1.0]),
    ]
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, rows + [(2, [1.0, 1.0])] * 30)
    expected = (
        duckdb.connect()
        .register("embeddings", embeddings_df.toArrow())
        .sql(NEAREST_EMBEDDINGS)
        .fetchall()
    )
    vectors_df = quantise(embeddings_df)
    assert values(
        top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20, shard_size=8)
    ) == sorted(expected)


def test_empty_or_single_vector_input_returns_no_rows(spark):
    single_df, empty_df = (
        quantise(make_df(spark, EMBEDDINGS_SCHEMA, rows)) for rows in ([(0, [1.0])], [])
    )
    for queries_df, candidates_df in (
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
        (empty_df, empty_df),
    ):
        assert top_k(queries_df, candidates_df, 3).isEmpty()
