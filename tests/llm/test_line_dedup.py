"""Tests for line deduplication against a sequential reference implementation."""

import random

import pytest

from ridemeter.llm.line_dedup import find_first_occurrences, remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_input_columns,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import collect_records, values


def deduplicate_lines_reference(texts, window_size):
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_lines = [
            (n, trimmed)
            for n, line in enumerate(lines)
            if (trimmed := line.strip(" \t\x0b\x0c\r"))
        ]
        duplicate_indices = set()
        for start in range(len(nonblank_lines) - window_size + 1):
            window = tuple(
                line for _, line in nonblank_lines[start : start + window_size]
            )
            if window in seen:
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window)
        removed_line_numbers = {nonblank_lines[i][0] for i in duplicate_indices}
        for i in duplicate_indices & {i - 1 for i in duplicate_indices}:
            removed_line_numbers.update(
                range(nonblank_lines[i][0], nonblank_lines[i + 1][0])
            )
        deduplicated_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_line_numbers
        )
        results.append(
            (
                deduplicated_text if removed_line_numbers else text,
                len(removed_line_numbers),
            )
        )
    return results


def test_removes_later_occurrences_and_merges_overlapping_windows(spark):
    texts = [
        "a\nb\nc\nd",
        "x\n a\nb\r\n\nc\nd\n\ny\na\nb\nc",
        "a\nb\nz\nc\nd",
        "a\nb\nc\nd",
    ]
    rows = collect_records(
        remove_repeated_lines(make_documents_df(spark, texts)), "doc_id"
    )
    assert [row["text"] for row in rows] == [texts[0], "x\n\ny", texts[2], ""]
    assert rows[1]["removed_spans"] == [
        {"first_line": 1, "last_line": 5},
        {"first_line": 8, "last_line": 10},
    ]
    assert [row["n_lines_removed"] for row in rows] == [0, 8, 0, 4]


@pytest.mark.parametrize("width", [1, 3])
def test_random_edge_case_and_long_texts_match_reference(spark, width):
    rng = random.Random(width)
    lines = ["a", "b", "c", "d", "e", "ab", " a", "", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(200)),
    ]
    texts.append("\n".join(f"line {n % 30_000}" for n in range(50_000)))
    rows = collect_records(
        remove_repeated_lines(make_documents_df(spark, texts), width), "doc_id"
    )
    assert [
        (row["text"], row["n_lines_removed"]) for row in rows
    ] == deduplicate_lines_reference(texts, width)


def test_duplicate_rows_get_same_result_and_null_ids_sort_last(spark):
    rows = [
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (None, "a\nb\nc"),
        (None, "p\nq\nr"),
        (7, "x\ny\nz\n1"),
        (7, "x\ny\nz\n2"),
    ]
    docs_df = make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    deduplicated_df = remove_repeated_lines(with_conflicting_columns(docs_df))
    assert values(deduplicated_df, "doc_id", "n_lines_removed") == [
        (None, 0),
        (None, 3),
        (5, 0),
        (5, 0),
        (7, 0),
        (7, 3),
    ]
    assert all(
        preserves_input_columns(row, "n_lines_removed")
        for row in collect_records(deduplicated_df)
    )


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()


def test_plan_uses_partial_aggregation_and_no_python_udfs_or_window_functions(
    spark, capsys
):
    docs_df = make_documents_df(spark, ["a"])
    plan = get_physical_plan(
        find_first_occurrences(docs_df, 3), capsys
    ) + get_physical_plan(remove_repeated_lines(docs_df), capsys)
    assert "partial_min" in plan and "Python" not in plan and "Window" not in plan
