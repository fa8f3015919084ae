"""Packing tokenized documents into training sequences with little padding.

Only documents longer than the sequence length are split. :mod:`packing_plan` turns the histogram of
chunk lengths into slots, and the n-th chunk of each length is assigned to the n-th slot of that length.
"""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.llm.columns import with_struct_fields
from ridemeter.llm.packing_plan import PackingPattern, plan_patterns
from ridemeter.llm.tokenizing import ENCODE_BATCH_BYTES, ID_BYTES, Tokenizer, pack_ids
from ridemeter.llm.workers import map_bytes
from ridemeter.operators.ordering import with_preceding_aggregates
from ridemeter.sources.scratch import materialize

SEQUENCE_LENGTH = 4_096

_TOKENS_PER_SHARD = 1 << 22

_PLACEMENT_COLUMNS = (
    "length",
    "first_piece",
    "end_piece",
    "copies",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result into chunks of at most ``window`` tokens.

    Returns ``doc_id``, the chunk's ``start`` offset in the document, its ``length``, its packed
    ``ids``, and the document's ``doc_tokens``. Null or empty text yields one chunk containing only
    ``eos_id``. Duplicate rows and rows with null ids are chunked like any others. Other columns
    are dropped.
    """
    if window < 1:
        raise ValueError(f"window must be positive, but is {window}")
    packed_eos = pack_ids([eos_id])
    chunk_bytes = window * ID_BYTES

    def encode_and_chunk(texts: list[bytes]) -> list[tuple[int, list[bytes]]]:
        ids_with_eos = (ids + packed_eos for ids in tokenizer.encode_all(texts))
        return [
            (
                len(ids) // ID_BYTES,
                [
                    ids[start : start + chunk_bytes]
                    for start in range(0, len(ids), chunk_bytes)
                ],
            )
            for ids in ids_with_eos
        ]

    encoded = map_bytes(
        F.col("text"),
        encode_and_chunk,
        "struct<doc_tokens long, pieces array<binary>>",
        ENCODE_BATCH_BYTES,
    )
    chunks = with_struct_fields(docs.select("doc_id", "text"), encoded).select(
        "doc_id", "doc_tokens", F.posexplode("pieces").alias("number", "ids")
    )
    return chunks.select(
        "doc_id",
        (F.col("number").cast("long") * window).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
        "doc_tokens",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` within that sequence. Both are zero-based with no gaps.

    Requires ``doc_id``, ``start`` and a ``length`` between 1 and ``window``. Other columns are carried
    through the single shuffle, so drop unneeded ones first. Chunks of equal length are ordered by a
    hash of id and start, independent of partitioning. Duplicate rows each get their own slot, and
    empty input returns no rows.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    length = F.col("length").cast("long")
    # Group out-of-range lengths under null so at most ``window + 1`` rows are collected.
    histogram = dict(
        chunks.groupBy(F.when(length.between(1, window), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length of 1 to {window}"
        )
    placements = spark.createDataFrame(
        _build_placement_table(plan_patterns(histogram, window))
    )

    numbered = with_preceding_aggregates(
        chunks.select(
            length,
            F.xxhash64("doc_id", "start").alias("draw"),
            F.struct("*").alias("piece"),
        ),
        keys=["length"],
        order=["draw"],
        block=F.pmod("draw", _shard_count_by_length(histogram, window)[length]),
        aggregates={"earlier": (F.sum, F.lit(1))},
    ).withColumn("earlier", F.coalesce("earlier", F.lit(0)))
    assigned_chunks = numbered.join(F.broadcast(placements), "length").filter(
        "earlier >= first_piece AND earlier < end_piece"
    )
    return assigned_chunks.selectExpr(
        "piece.*",
        "first_sequence + (earlier - first_piece) DIV copies AS sequence_id",
        "first_offset + (earlier - first_piece) % copies * length AS offset",
    )


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate chunks into sequences with ``sequence_id``, ``n_tokens``, packed ``ids`` and source ``pieces``.

    Each sequence is padded to ``window`` tokens with ``pad_id``, unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("members")
    )
    ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded = F.rpad(ids, window * ID_BYTES, F.lit(pack_ids([pad_id])))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.transform("members", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def _shard_count_by_length(histogram: Mapping[int, int], window: int) -> Column:
    """Return an array of the shard counts used for row numbering, indexed by chunk length.

    Scaling with the square root of the chunk count keeps both the size and the number of shards small.
    Tokens per shard are also limited so that a task can sort a shard in memory.
    """
    chunk_counts = [histogram.get(length, 1) for length in range(window + 1)]
    shard_counts = [
        max(4 * isqrt(count), count * length // _TOKENS_PER_SHARD)
        for length, count in enumerate(chunk_counts)
    ]
    return F.from_json(F.lit(json.dumps(shard_counts)), "array<long>")


def _build_placement_table(patterns: Iterable[PackingPattern]) -> pa.Table:
    """Build one row per run in each pattern, with the range of same-length chunks assigned to that run.

    A plan has only a few patterns per length, and each pattern's distinct lengths fit in one window.
    The table size is therefore bounded by the window size: roughly 10,000 rows for 4,096 tokens.
    """
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for _, repeats, runs in patterns:
        offset = 0
        for length, copies in runs:
            first_chunk = assigned_counts[length]
            assigned_counts[length] += repeats * copies
            placement = (
                length,
                first_chunk,
                assigned_counts[length],
                copies,
                sequence_id,
                offset,
            )
            rows.append(dict(zip(_PLACEMENT_COLUMNS, placement, strict=True)))
            offset += length * copies
        sequence_id += repeats
    return pa.Table.from_pylist(
        rows, pa.schema((name, pa.int64()) for name in _PLACEMENT_COLUMNS)
    )
