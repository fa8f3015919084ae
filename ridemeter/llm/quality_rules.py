"""Rule-based quality filtering against per-language reference histograms, using only built-in Spark functions.

Two base rules reject texts that are too short or too repetitive. Two histograms are computed for
each text: one over character classes, and one over its language's most common words plus a bin for
all other words. A document is kept if both are close to its language's reference histograms (the
``*_norm`` columns) by Jensen-Shannon distance.

A reference histogram holds each bin's median proportion over all of the language's documents, which
is robust to outliers. The median is computed within length buckets first and then across buckets,
so copies of one text affect only one bucket, even if they make up most of the documents.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.logic import let
from ridemeter.llm.columns import (
    has_word,
    split_on_whitespace,
    array_sum,
    text_or_empty,
)
from ridemeter.operators.ordering import top_n_per_key
from ridemeter.sources.scratch import materialize

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
_LENGTH_BUCKETS_PER_DOUBLING = 4

# A character belongs to the first class that matches it. Unmatched characters go into a final catch-all class.
CHARACTER_CLASSES = {
    "letter": r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]",
    "space": r"[\x20\x09-\x0D\p{Z}]",
    "capital": r"[\p{Lu}\p{Lt}]",
    "symbol": rf"[{SYMBOLS}\p{{S}}]",
    "punctuation": r"\p{P}",
    "digit": r"\p{N}",
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances range from 0 (identical histograms) to 1."""

    min_words: int = 20
    max_repeat_percent: int = 30
    common_words: int = 16
    max_class_distance: float = 0.19
    max_word_distance: float = 0.25
    # Minimum sample sizes: a histogram of fewer items, or a reference from fewer documents, is too noisy to compare.
    min_chars_compared: int = 100
    min_words_compared: int = 50
    min_norm_documents: int = 10


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute metrics for each row's full ``text`` and check them against the reference for its ``lang``.

    Output columns:

    - ``doc_id``, ``n_words``, ``word_chars`` (characters in words) and ``n_symbols`` (count of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any occurrence of a repeated 8-gram;
    - ``base_failed``: the text has too few words, or too many repeated words;
    - ``kept``: the base rules pass, and no distance exceeds its threshold plus a sampling noise tolerance;
    - ``class_distance`` and ``word_distance``: null if a minimum sample size isn't met.

    Null text has no words and fails. If ``lang`` is null or has too few documents, character classes
    are compared with the corpus-wide reference and the word comparison is skipped. Ties between
    common words are broken alphabetically. Duplicate rows are each counted and returned. Other
    columns are ignored, and empty input returns no rows.
    """
    texts_df = docs.select(
        "doc_id", F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    metrics_df = materialize(_compute_text_metrics(texts_df, rules))
    lang_references_df, corpus_reference = _compute_reference_histograms(
        metrics_df, rules
    )

    def distance(counts_col: str, reference: Column, min_count: int) -> Column:
        return F.when(
            array_sum(F.col(counts_col)) >= min_count,
            jensen_shannon_distance(F.col(counts_col), reference),
        )

    def is_within_threshold(
        distance_col: str, counts_col: str, threshold: float
    ) -> Column:
        # A sample of n items in b bins diverges from its source distribution by about b / (8 n ln 2).
        sampling_noise = F.try_divide(
            F.size(counts_col), 8 * math.log(2) * array_sum(F.col(counts_col))
        )
        return F.coalesce(
            F.col(distance_col) <= F.sqrt(threshold**2 + sampling_noise), F.lit(True)
        )

    distances_df = metrics_df.join(lang_references_df, "lang", "left").withColumns(
        {
            "class_distance": distance(
                "class_counts",
                F.coalesce("class_norm", corpus_reference),
                rules.min_chars_compared,
            ),
            "word_distance": distance(
                "word_counts", F.col("word_norm"), rules.min_words_compared
            ),
        }
    )
    passes_rules = (
        ~F.col("base_failed")
        & is_within_threshold(
            "class_distance", "class_counts", rules.max_class_distance
        )
        & is_within_threshold("word_distance", "word_counts", rules.max_word_distance)
    )
    return distances_df.select(
        "doc_id",
        *MEASURES,
        "base_failed",
        passes_rules.alias("kept"),
        "class_distance",
        "word_distance",
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance of two histograms of any scale; null if either is null or all zero."""

    def normalize(histogram: Column) -> Column:
        return let(
            array_sum(histogram),
            lambda total: F.transform(
                histogram, lambda count: F.try_divide(count, total)
            ),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    divergence = array_sum(
        F.zip_with(
            normalize(left),
            normalize(right),
            lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
        )
    )
    return F.sqrt(F.abs(divergence))


def _find_common_words(texts_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent alphabetic words for each language."""
    word = F.explode(split_on_whitespace(F.col("text"))).alias("word")
    words_df = texts_df.filter(F.col("lang").isNotNull()).select("lang", word)
    word_counts_df = words_df.groupBy("lang", "word").agg(
        (-F.count("*")).alias("rarity")
    )
    # Referencing the aggregate blocks predicate pushdown, so the regex runs per distinct word, not per occurrence.
    alphabetic_df = word_counts_df.filter(
        F.when(F.col("word").rlike(r"^[\p{L}\p{M}]+$"), F.col("rarity")).isNotNull()
    )
    top_words_df = top_n_per_key(
        alphabetic_df, ["lang"], ["rarity", "word"], top_n, "place"
    )
    return top_words_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("common")
    )


def _compute_text_metrics(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    # Materialize the word lists so Spark knows their size and broadcasts them if small, avoiding a shuffle of the texts.
    joined_df = texts_df.join(
        materialize(_find_common_words(texts_df, rules.common_words)), "lang", "left"
    )
    text = F.col("text")
    words = F.col("words")
    hashes = F.col("hashes")
    other_chars = F.col("unusual")
    # Use a separate projection for each step so that it is evaluated once and with codegen.
    prepared_df = (
        joined_df.withColumn("parts", split_on_whitespace(text))
        .select(
            *joined_df.columns,
            F.array_remove("parts", "").alias("words"),
            (F.size("parts") - 1).alias("spaces"),
            F.length(text).alias("chars"),
            # Most text is long runs of a-z and whitespace. Stripping them first leaves little for the slower regexes.
            F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("unusual"),
        )
        .withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
    )
    word_chars = F.col("chars") - F.col("spaces")
    counts = (
        F.size(words),
        word_chars,
        F.octet_length(other_chars)
        - F.octet_length(F.regexp_replace(other_chars, SYMBOLS, "")),
        let(F.filter(F.split(text, "\n"), has_word), _count_duplicates),
        F.when(
            _has_duplicate_window_hash(hashes), _count_repeated_words(words)
        ).otherwise(0),
    )
    stripped_counts = F.array(word_chars - F.length(other_chars), "spaces")
    other_counts = _count_character_classes(
        other_chars, list(CHARACTER_CLASSES.values())
    )
    metrics_df = prepared_df.select(
        "doc_id",
        "lang",
        *(
            count.cast("long").alias(name)
            for name, count in zip(MEASURES, counts, strict=True)
        ),
        F.zip_with(
            other_counts, stripped_counts, lambda x, y: x + F.coalesce(y, F.lit(0))
        ).alias("class_counts"),
        _count_common_words(hashes, F.col("common"), rules.common_words).alias(
            "word_counts"
        ),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    other_word_count = (F.col("n_words") - array_sum(F.col("word_counts"))).cast("int")
    return metrics_df.withColumns(
        {
            "word_counts": F.array_prepend("word_counts", other_word_count),
            "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
        }
    )


def _compute_reference_histograms(
    metrics_df: DataFrame, rules: QualityRules
) -> tuple[DataFrame, Column]:
    """Return each language's ``class_norm`` and ``word_norm``, and the corpus-wide character class reference."""
    num_bins = {"class": len(CHARACTER_CLASSES) + 1, "word": rules.common_words + 1}

    def median_proportions(kind: str) -> Column:
        # Rounded proportions have at most 2,001 distinct values, which bounds the exact median's aggregation state.
        scaled = (
            F.try_divide(F.col(f"{kind}_counts")[n] * 2_000.0, F.col(f"{kind}_total"))
            for n in range(num_bins[kind])
        )
        return F.array(*(F.median(F.round(proportion)) for proportion in scaled)).alias(
            f"{kind}_norm"
        )

    def reference_histogram(kind: str) -> Column:
        medians = F.array(
            *(F.median(F.col(f"{kind}_norm")[n]) for n in range(num_bins[kind]))
        )
        return F.when(F.sum("documents") >= rules.min_norm_documents, medians).alias(
            f"{kind}_norm"
        )

    by_length_df = materialize(
        metrics_df.filter(
            ~F.col("base_failed") & (F.col("n_words") >= rules.min_words_compared)
        )
        .withColumns(
            {f"{kind}_total": array_sum(F.col(f"{kind}_counts")) for kind in num_bins}
        )
        .groupBy(
            "lang",
            F.floor(F.log2("n_words") * _LENGTH_BUCKETS_PER_DOUBLING).alias(
                "length_class"
            ),
        )
        .agg(F.count("*").alias("documents"), *map(median_proportions, num_bins))
    )
    by_language_df = materialize(
        by_length_df.groupBy("lang").agg(*map(reference_histogram, num_bins))
    )
    return by_language_df, F.lit(
        by_length_df.agg(reference_histogram("class")).first()[0]
    ).cast("array<double>")


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(items) - F.size(F.array_distinct(items))


def _has_duplicate_window_hash(word_hashes: Column) -> Column:
    """Check whether any two windows share a hash. This prefilter lets most texts skip the exact word comparison."""

    def double_window(hashes: Column, width: int) -> Column:
        def combine(left: Column, right: Column) -> Column:
            return F.shiftleft(left, width).bitwiseXOR(right)

        return let(
            hashes,
            lambda arr: F.zip_with(arr, F.slice(arr, width + 1, F.size(arr)), combine),
        )

    hashes, num_windows = word_hashes, F.size(word_hashes) - REPEAT_WINDOW + 1
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = double_window(hashes, 2**power)
    return F.when(
        num_windows > 1,
        F.size(F.array_distinct(F.slice(hashes, 1, num_windows))) < num_windows,
    )


def _count_repeated_words(words: Column) -> Column:
    def window_at(start: Column) -> Column:
        window_words = (words[start + offset] for offset in range(REPEAT_WINDOW))
        return F.struct(
            F.concat_ws(" ", *window_words).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, index - 1)["words"],
                F.get(sorted_windows, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # Each window adds the words not covered by the previous one; ``least`` skips the first window's null gap.
        return array_sum(
            F.transform(
                starts,
                lambda start, n: F.least(
                    start - F.get(starts, n - 1), F.lit(REPEAT_WINDOW)
                ),
            )
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), window_at
    )
    return let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words)


def _count_character_classes(text: Column, patterns: list[str]) -> Column:
    """Count characters per class, stripping each class in turn so that later patterns scan only the remainder."""
    if not patterns:
        return F.array(F.length(text))
    return let(
        F.regexp_replace(text, f"{patterns[0]}+", ""),
        lambda rest: F.concat(
            F.array(F.length(text) - F.length(rest)),
            _count_character_classes(rest, patterns[1:]),
        ),
    )


def _count_common_words(
    word_hashes: Column, common_words: Column, num_bins: int
) -> Column:
    """Count the occurrences of each common word."""
    size = F.size(word_hashes)
    return F.array(
        *(
            size
            - F.size(F.array_remove(word_hashes, F.xxhash64(F.get(common_words, n))))
            for n in range(num_bins)
        )
    )
