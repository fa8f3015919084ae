"""Removing passages of lines that occurred earlier in the corpus, with built-in functions only.

Every window of consecutive lines is hashed, and an aggregate finds each hash's first occurrence.
Only those first occurrences go back to their documents; all of a document's other windows are
repeats. So a passage that a billion documents share is reduced inside each task, and is never joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.logic import let
from ridemeter.llm.columns import (
    with_struct_fields,
    document_key,
    has_word,
    unique_column_name,
    text_or_empty,
)
from ridemeter.sources.scratch import materialize

_PADDING = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every line that lies in a later occurrence of a window of ``window_lines`` lines.

    The first occurrence is the one with the smallest ``doc_id`` and then the smallest line number,
    so a document can also repeat itself. Lines end at ``\\n`` and are compared without surrounding
    white space. Windows skip blank lines, which go only if they lie inside a removed span.

    Returns every row with its remaining ``text``, ``n_lines_removed``, and ``removed_spans``: the
    merged ranges ``(first_line, last_line)``, counted from 0. A text with too few lines, an empty
    and a null one stay as they are; a complete copy becomes empty. Null ids come after all others,
    and different texts with one id are ordered by their hash. Rows that share both id and text are
    one document, and all get its result. Other columns pass through.
    """
    if window_lines < 1:
        raise ValueError(f"window_lines must be positive, but is {window_lines}")
    key = unique_column_name(docs, "key")
    firsts = unique_column_name(docs, "firsts")
    # Against a plain scan, adaptive execution can split the partition of a row that is repeated very often.
    # Hashing the short lists of positions spares the texts a sort.
    positions = materialize(find_first_occurrences(docs, window_lines)).toDF(
        key, firsts
    )
    joined = docs.withColumn(key, document_key()).join(
        positions.hint("shuffle_hash"), key, "left"
    )
    kept_windows = F.coalesce(firsts, F.array().cast("array<int>"))
    cleaned = let(
        _split_lines(),
        lambda bound: _remove_spans(
            bound, _find_repeated_spans(bound, kept_windows, window_lines)
        ),
    )
    return with_struct_fields(joined, cleaned).drop(key, firsts)


def find_first_occurrences(docs: DataFrame, window_lines: int) -> DataFrame:
    """For each document ``key`` that has any, the ``positions`` of the windows that occur there first."""
    hashed = docs.select(
        document_key().alias("key"),
        _hash_windows(_split_lines(), window_lines).alias("hashes"),
    )
    return (
        hashed.select("key", F.posexplode_outer("hashes").alias("position", "hash"))
        .filter(F.col("position").isNotNull())
        .groupBy("hash.forward", "hash.backward")
        .agg(F.min(F.struct("key", "position")).alias("first"))
        .groupBy("first.key")
        .agg(F.collect_list("first.position").alias("positions"))
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _hash_windows(lines: Column, width: int) -> Column:
    """128 bits for each window; among a trillion windows, 64 would collide."""

    def hashes(content: Column) -> Column:
        def window(start: Column) -> Column:
            members = [content[start + step] for step in range(width)]
            return F.struct(
                F.xxhash64(*members).alias("forward"),
                F.xxhash64(F.lit(width), *reversed(members)).alias("backward"),
            )

        return F.transform(_positions(F.size(content) - width + 1), window)

    return let(
        F.array_remove(
            F.transform(lines, lambda line: F.btrim(line, F.lit(_PADDING))), ""
        ),
        hashes,
    )


def _find_repeated_spans(lines: Column, kept_windows: Column, width: int) -> Column:
    """The line ranges under all other windows than ``kept_windows``, merged where they overlap or touch."""

    def merge(line_numbers: Column, repeats: Column) -> Column:
        def is_far(position: Column, neighbour: Column) -> Column:
            return F.coalesce(
                F.abs(position - F.get(repeats, neighbour)) > width, F.lit(True)
            )

        return F.zip_with(
            F.filter(repeats, lambda position, index: is_far(position, index - 1)),
            F.filter(repeats, lambda position, index: is_far(position, index + 1)),
            lambda opening, closing: F.struct(
                line_numbers[opening].alias("first_line"),
                line_numbers[closing + width - 1].alias("last_line"),
            ),
        )

    def spans(line_numbers: Column) -> Column:
        repeats = F.array_except(
            _positions(F.size(line_numbers) - width + 1), kept_windows
        )
        return let(repeats, lambda bound: merge(line_numbers, bound))

    return let(
        F.filter(_positions(F.size(lines)), lambda number: has_word(lines[number])),
        spans,
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    def result(bound: Column) -> Column:
        removed = F.flatten(
            F.transform(
                bound, lambda span: F.sequence(span["first_line"], span["last_line"])
            )
        )
        kept = F.transform(
            F.array_except(_positions(F.size(lines)), removed),
            lambda number: lines[number],
        )
        return F.struct(
            F.when(F.size(bound) > 0, F.array_join(kept, "\n"))
            .otherwise(F.col("text"))
            .alias("text"),
            F.size(removed).cast("long").alias("n_lines_removed"),
            bound.alias("removed_spans"),
        )

    return let(spans, result)
