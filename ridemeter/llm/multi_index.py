"""Hamming distance search over 64-bit fingerprints using multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each with a small search radius, such that any two fingerprints
within the maximum distance are within the radius in at least one segment. Each segment has its own
table. A fingerprint probes every value in the Hamming ball around its segment value, and candidates
are verified on all 64 bits. There are no false negatives.

Each table is partitioned into *cells* by the segment's leading bits, and oversized cells are split
into *blocks* of bounded size. Spark enumerates the bit flips that change the cell, and the task
comparing two blocks enumerates the rest. Tasks emit a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.llm.workers import distribute_library
from ridemeter.sources.scratch import materialize

BITS = 64
BLOCK_SIZE = 16_384


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits starting at bit ``shift``, searched within Hamming distance ``radius``."""

    shift: int
    width: int
    radius: int


def split_into_segments(count: int, max_distance: int) -> list[Segment]:
    """Split the bits into near-equal segments such that the sum of ``radius + 1`` exceeds ``max_distance``."""
    segments, shift = [], 0
    for remainder in reversed(range(count)):
        width = (BITS + remainder) // count
        radius = (max_distance + 1 + remainder) // count - 1
        if radius >= 0:
            segments.append(Segment(shift, width, radius))
        shift += width
    return segments


def choose_optimal_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segmentation that minimizes lookups and expected false candidates. Recall is unaffected."""

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            comb(s.width, flips) * (1 + n_fingerprints / 2**s.width)
            for s in segments
            for flips in range(s.radius + 1)
        )

    return min(
        (
            split_into_segments(count, max_distance)
            for count in range(2, max(2, max_distance // 2 + 1) + 1)
        ),
        key=estimate_cost,
    )


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for flips in range(radius + 1)
        for bits in combinations(range(width), flips)
    ]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_count: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges ``(node, target)`` with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must contain distinct longs in ``bits`` and is scanned multiple times.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be 0 to {BITS - 1}, but is {max_distance}")
    n_fingerprints = fingerprints.count()
    segments = (
        split_into_segments(segment_count, max_distance)
        if segment_count
        else choose_optimal_segments(n_fingerprints, max_distance)
    )
    cell_bits = min(
        (n_fingerprints // block_size).bit_length(),
        *(segment.width for segment in segments),
    )

    def get_cell_id(segment: Segment) -> Column:
        return F.shiftrightunsigned(
            "bits", segment.shift + segment.width - cell_bits
        ).bitwiseAND((1 << cell_bits) - 1)

    entries = fingerprints.select(
        "bits",
        F.posexplode(F.array(*map(get_cell_id, segments))).alias("segment", "cell"),
    )
    cells = materialize(
        entries.groupBy("segment", "cell").agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
    )
    blocks = materialize(
        entries.join(cells, ["segment", "cell"])
        .groupBy(
            "segment",
            "cell",
            F.pmod(F.xxhash64("bits"), F.col("blocks")).alias("block"),
        )
        .agg(F.collect_list("bits").alias("members"))
    )

    cell_masks = F.array(
        *(F.lit(hamming_ball(cell_bits, segment.radius)) for segment in segments)
    )
    block_pairs = (
        blocks.select(
            "segment",
            F.struct("cell", "block").alias("home"),
            F.col("members").alias("probes"),
        )
        .withColumn("flip", F.explode(cell_masks[F.col("segment")]))
        .withColumn("cell", F.col("home.cell").bitwiseXOR(F.col("flip")))
        .filter("cell <= home.cell")
        .join(cells, ["segment", "cell"])
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter("struct(cell, block) <= home")
        .join(blocks.hint("shuffle_hash"), ["segment", "cell", "block"])
        .select("segment", F.bit_count("flip").alias("flipped"), "probes", "members")
    )

    def match_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_index, n_flipped, probes, members in zip(
                *batch.columns, strict=True
            ):
                segment = segments[segment_index.as_py()]
                suffix = Segment(
                    segment.shift,
                    segment.width - cell_bits,
                    segment.radius - n_flipped.as_py(),
                )
                forest = _build_spanning_forest(
                    probes.values.to_numpy(),
                    members.values.to_numpy(),
                    suffix,
                    max_distance,
                )
                yield pa.record_batch(forest, names=["node", "target"])

    distribute_library(fingerprints.sparkSession)
    return block_pairs.mapInArrow(match_block_pairs, "node long, target long")


def _build_spanning_forest(
    probes: np.ndarray, members: np.ndarray, segment: Segment, max_distance: int
) -> list[np.ndarray]:
    """Return the non-root fingerprints of a block pair and their roots, the smallest in each local component."""
    nodes, node_indices = np.unique(
        np.concatenate([probes, members]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    for probe_rows, member_rows in _iter_matches(
        probes.view(np.uint64), members.view(np.uint64), segment, max_distance
    ):
        roots = _union_trees(
            roots, node_indices[probe_rows], node_indices[len(probes) + member_rows]
        )
    has_parent = roots != np.arange(len(nodes))
    return [nodes[has_parent], nodes[roots[has_parent]]]


def _iter_matches(
    probes: np.ndarray, members: np.ndarray, segment: Segment, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of verified matches. Each batch has at most one pair per probe to bound memory use."""
    probe_keys, member_keys = (
        (bits >> segment.shift) & ((1 << segment.width) - 1)
        for bits in (probes, members)
    )
    table_rows = np.argsort(member_keys)
    table_keys = member_keys[table_rows]
    for mask in hamming_ball(segment.width, segment.radius):
        cursor, end = (
            np.searchsorted(table_keys, probe_keys ^ mask, side)
            for side in ("left", "right")
        )
        active_rows = np.flatnonzero(cursor < end)
        while len(active_rows):
            candidate_rows = table_rows[cursor[active_rows]]
            is_match = (
                np.bitwise_count(probes[active_rows] ^ members[candidate_rows])
                <= max_distance
            )
            yield active_rows[is_match], candidate_rows[is_match]
            cursor[active_rows] += 1
            active_rows = active_rows[cursor[active_rows] < end[active_rows]]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the trees of each node pair, compressing paths so every node points directly to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
