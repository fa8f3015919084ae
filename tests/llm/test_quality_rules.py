"""Tests for quality rules, using a pure-Python reference and injected low-quality text."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridemeter.llm.quality_rules import (
    MEASURES,
    apply_quality_rules,
    jensen_shannon_distance,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_low_quality_text,
    generate_mixed_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_records

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_words = len(
        {
            n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(start, start + 8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def make_numbered_words(count, first=0):
    return " ".join(f"w{n}" for n in range(first, first + count))


def test_metrics_match_reference_for_edge_case_duplicate_and_boundary_rows(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "<a> #1 50% x|y 🚕*",
        make_numbered_words(19),
        make_numbered_words(20),
    ]
    texts += [
        f"{make_numbered_words(word_count)} {make_numbered_words(15)}"
        for word_count in (84, 85)
    ]
    texts += ["".join(rng.choices(["a ", "b ", "a\n", "\t"], k=120)) for _ in range(30)]
    texts.append(
        f"{make_numbered_words(80_000)} {make_numbered_words(20_000, first=500)}"
    )
    rows = [
        {"doc_id": n, "text": text, "lang": "north"} for n, text in enumerate(texts)
    ]
    rows += [rows[-2], {"doc_id": None, "text": "no id"}]

    results = collect_records(
        apply_quality_rules(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    assert Counter(
        tuple(row[name] for name in ("doc_id", *MEASURES, "base_failed"))
        for row in results
    ) == Counter(
        (row["doc_id"], *compute_reference_metrics(row["text"] or "")) for row in rows
    )
    assert not any(row["kept"] and row["base_failed"] for row in results)


def test_rejects_divergent_texts_and_skips_checks_with_insufficient_data(spark):
    rng = random.Random(5)
    rows = generate_mixed_corpus(300)
    cases = {
        1_000: ("north", generate_prose(rng, "south", 300)),
        1_001: ("north", generate_prose(rng, "south", 30)),
        1_002: (None, generate_prose(rng, "south", 300)),
        1_003: ("rare", generate_low_quality_text(rng, "south", 300, kind=0)),
        1_004: ("north", " ".join("ABCDEFGHIJKLMNOPQRSTU")),
    }
    injected_rows = [
        {"doc_id": doc_id, "lang": lang, "text": text}
        for doc_id, (lang, text) in cases.items()
    ]
    results = collect_records(
        apply_quality_rules(make_documents_df(spark, rows + injected_rows)), "doc_id"
    )

    assert [row["kept"] for row in results[:300]] == [
        row["quality"] == 1 for row in rows
    ]
    assert [
        (row["kept"], row["class_distance"] is None, row["word_distance"] is None)
        for row in results[300:]
    ] == [
        (False, False, False),
        (True, False, True),
        (True, False, True),
        (False, False, True),
        (True, True, True),
    ]


def test_near_duplicate_majority_does_not_skew_baseline(spark):
    rows = generate_mixed_corpus(300)
    spam = generate_low_quality_text(random.Random(6), "north", 150, kind=0)
    near_duplicates = [
        {"doc_id": 1_000 + n, "lang": "north", "text": f"{spam} {n}"}
        for n in range(150)
    ]
    results = collect_records(
        apply_quality_rules(make_documents_df(spark, rows + near_duplicates)), "doc_id"
    )
    assert [row["kept"] for row in results] == [row["quality"] == 1 for row in rows] + [
        False
    ] * 150


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1, 3], [10, 30]),
        ([5, 0], [0, 2]),
        ([1, 0, 0], [1, 1, 0]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    df = make_df(
        spark,
        "n int, p array<int>, q array<int>",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    distances = collect_records(
        df.select(
            "n", jensen_shannon_distance(F.col("p"), F.col("q")).alias("distance")
        ),
        "n",
    )
    half_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert [row["distance"] for row in distances] == [
        0,
        1,
        pytest.approx(half_overlap_distance),
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).isEmpty()
