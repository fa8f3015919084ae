"""Tests for the packing plan and the round trip between documents and packed sequences."""

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ridemeter.llm import corpus
from ridemeter.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from ridemeter.llm.packing_plan import (
    enumerate_size_combinations,
    plan_patterns,
    solve_repeats,
)
from ridemeter.llm.tokenizing import pack_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    unpacked,
    with_conflicting_columns,
)
from tests.support import make_df, collect_records, values

TOKENIZER = corpus.load_word_tokenizer()
END, PAD = 2, 49_999


def validate_and_count_sequences(histogram, sequence_length, **plan_options):
    """Assert that the plan contains exactly the given chunks and return its sequence count."""
    assigned_counts = Counter()
    patterns = plan_patterns(histogram, sequence_length, **plan_options)
    for remaining_capacity, repeats, runs in patterns:
        assert (
            repeats > 0
            and 0
            <= remaining_capacity
            == sequence_length - sum(length * count for length, count in runs)
            < sequence_length
        )
        for length, count in runs:
            assigned_counts[length] += repeats * count
    assert assigned_counts == Counter(histogram)
    return sum(pattern.repeats for pattern in patterns)


def test_enumerates_each_exact_fit_combination_once():
    expected = [
        sizes
        for sizes in combinations_with_replacement(range(11, -1, -1), 4)
        if sum(sizes) == 11
    ]
    assert sorted(map(tuple, enumerate_size_combinations(11, 4).tolist())) == sorted(
        expected
    )


@pytest.mark.parametrize("seed", range(5))
def test_solve_repeats_finds_least_squares_optimum(seed):
    combinations = enumerate_size_combinations(16, 3)
    demand = np.random.default_rng(seed).integers(0, 50, 17) * 1.0
    repeats = np.zeros(len(combinations))
    for index, count in solve_repeats(combinations, demand).items():
        repeats[index] = count
    matrix = np.array([np.bincount(sizes, minlength=17) for sizes in combinations])
    negative_gradient = matrix @ (np.arange(17) * (demand - repeats @ matrix))
    assert (
        repeats.min() >= 0
        and negative_gradient.max() < 1e-4
        and np.abs(negative_gradient[repeats > 0]).max() < 1e-4
    )


def test_least_squares_finds_a_perfect_packing_that_best_fit_misses():
    histogram = {7: 6_000, 5: 6_000, 4: 6_000}
    assert (
        validate_and_count_sequences(histogram, 16)
        == 6_000
        < validate_and_count_sequences(histogram, 16, depth=1)
    )


@settings(deadline=None, max_examples=150, database=None)
@given(st.data(), st.integers(1, 70))
def test_plan_covers_arbitrary_histograms_exactly(data, sequence_length):
    counts = st.integers(1, 5) | st.integers(1, 10**12)
    validate_and_count_sequences(
        data.draw(st.dictionaries(st.integers(1, sequence_length), counts)),
        sequence_length,
        length_classes=16,
    )


@pytest.mark.parametrize("copies", [1, 10**8])
def test_realistic_histogram_has_under_two_padding_tokens_per_thousand(copies):
    lengths = np.random.default_rng(15).lognormal(6.3, 1, 5_000).astype(int) % 4_096 + 1
    histogram = {
        length: count * copies for length, count in Counter(lengths.tolist()).items()
    }
    assert int(lengths.sum()) * copies > 0.998 * 4_096 * validate_and_count_sequences(
        histogram, 4_096
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(16)
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(TOKENIZER.vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, "north", rng.randrange(40)) for _ in range(200)),
        *[None] * 100,
    ]
    texts += ["a " * 63, "a " * 64, "long text " * 20_000]
    rows = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    rows += [rows[20], {"doc_id": None, "text": "no id"}]
    expected = Counter()
    for row in rows:
        ids = [
            *reference_tokenizer.encode(
                row["text"] or "", add_special_tokens=False
            ).ids,
            END,
        ]
        expected.update(
            (row["doc_id"], start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )

    assigned_df = assign_chunks_to_sequences(
        chunk_documents(
            with_conflicting_columns(make_documents_df(spark, rows)), TOKENIZER, END, 64
        ),
        64,
    )
    sequences = collect_records(assemble_sequences(assigned_df, PAD, 64), "sequence_id")
    actual = Counter()
    for sequence in sequences:
        ids, end = unpacked(sequence["ids"]), 0
        for chunk in sequence["pieces"]:
            assert chunk["offset"] == end
            end += chunk["length"]
            actual[chunk["doc_id"], chunk["start"], *ids[chunk["offset"] : end]] += 1
        assert end == sequence["n_tokens"] <= 64 and set(ids[end:]) <= {PAD}
    assert actual == expected
    assert [sequence["sequence_id"] for sequence in sequences] == list(
        range(len(sequences))
    )
    assert sum(sequence["n_tokens"] for sequence in sequences) > 0.99 * 64 * len(
        sequences
    )


def test_assignment_is_independent_of_partitioning_and_preserves_other_columns(spark):
    schema = "doc_id long, start long, length long, offset string, draw string, piece string, copies string"
    chunks_df = make_df(
        spark, schema, [(n, 0, 1 + n % 3, "old", "a", "b", "c") for n in range(300)]
    )
    assignments = values(assign_chunks_to_sequences(chunks_df, 8))
    assert assignments == values(
        assign_chunks_to_sequences(chunks_df.repartition(11), 8)
    )
    assert {row[3:6] for row in assignments} == {("a", "b", "c")}
    lengths = defaultdict(int)
    for row in assignments:
        lengths[row[6]] += row[2]
    assert list(lengths.values()) == [8] * 75


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    schema = "sequence_id long, offset long, length long, doc_id long, start long, ids binary"
    assigned_df = make_df(
        spark,
        schema,
        [(length, 0, length, 0, 0, pack_ids([7] * length)) for length in (3, 4)],
    )
    sequences = collect_records(assemble_sequences(assigned_df, PAD, 8), "sequence_id")
    assert [unpacked(row["ids"]) for row in sequences] == [[7] * 3 + [PAD] * 5, [7] * 4]


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert assign_chunks_to_sequences(
        chunk_documents(make_documents_df(spark, []), TOKENIZER, END)
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        assign_chunks_to_sequences(
            make_df(
                spark,
                "doc_id long, start long, length long",
                [(0, 0, n) for n in (0, 8, 9, None)],
            ),
            8,
        )
