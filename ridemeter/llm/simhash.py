"""Near-duplicate detection and deduplication using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so any number of exact duplicates costs one row.
:mod:`multi_index` finds edges between similar fingerprints, and :mod:`components` computes the
connected components.
"""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.llm.columns import document_key, unique_column_name
from ridemeter.llm.components import find_connected_components
from ridemeter.llm.multi_index import BITS, find_spanning_edges
from ridemeter.llm.workers import map_bytes
from ridemeter.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 50_000


def compute_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Text is
    split on ASCII whitespace, and only A-Z is lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, and is weighted by its frequency. Shorter text forms a
    single shingle. Null text and text with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, but is {shingle_words}")
    return map_bytes(
        text,
        lambda texts: [_simhash_bytes(utf8, shingle_words) for utf8 in texts],
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Texts with
    no words get no special treatment. Edges depend only on the text: repeated rows are duplicates,
    and rows with a null id are included, so ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    return fingerprints_df.join(clusters_df, "bits").select(
        _extract_doc_id("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("bits"), BITS // 4, "0")).alias("fingerprint"),
        _extract_doc_id("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    _, clusters_df = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys_df = clusters_df.filter("leads").select(
        F.col("leader").alias(key_col)
    )
    # Each task deduplicates its rows before the shuffle. Identical key types let the join reuse that shuffle.
    keyed_df = docs.withColumn(
        key_col, document_key().cast(canonical_keys_df.schema[key_col].dataType)
    )
    deduped_df = keyed_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    ).filter(F.col(row_number_col) == 1)
    return deduped_df.join(canonical_keys_df.hint("shuffle_hash"), key_col).drop(
        key_col, row_number_col
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``bits``, and the canonical key (``leader``) for each distinct ``bits``.

    Both DataFrames are materialized so that a join between them can split skewed fingerprints.
    """
    fingerprint = compute_simhash(F.col("text"), shingle_words)
    fingerprints_df = materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("bits"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("bits").agg(F.min("key").alias("first"))
    )
    roots_df = find_connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "bits")
    components_df = materialize(
        distinct_df.join(roots_df, "bits", "left").withColumn(
            "root", F.coalesce("root", "bits")
        )
    )
    min_keys_df = materialize(
        components_df.groupBy("root").agg(F.min("first").alias("leader"))
    )
    clusters_df = components_df.join(min_keys_df, "root").select(
        "bits", "leader", (F.col("first") == F.col("leader")).alias("leads")
    )
    return fingerprints_df, materialize(clusters_df)


def _extract_doc_id(key_col: str) -> Column:
    return F.when(~F.col(key_col)["no_id"], F.col(key_col)["id"])


def _simhash_bytes(utf8: bytes, shingle_words: int) -> int:
    words = utf8.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])
