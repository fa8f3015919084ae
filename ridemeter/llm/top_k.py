"""Exact top-k search by integer inner product, using an impact-ordered index (Anh and Moffat, 2006).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard and searches it for one block, and the per-shard results are merged for each query.
Vectors whose norm could overflow the index's accumulators fall back to brute-force search with
arbitrary-precision integers.
"""

from collections.abc import Iterator
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.llm.workers import distribute_library
from ridemeter.operators.ordering import top_n_per_key
from ridemeter.sources.scratch import materialize

SHARD_SIZE = 8_192
BLOCK_SIZE = 2_048

_IMPACT_BITS = 6
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4_096
# Early termination is attempted once the residual norms fall to this fraction of the total norm,
# and succeeds when at most _CANDIDATES_PER_RESULT * k candidates remain.
_UNSCANNED_FRACTION = 1 / 8
_CANDIDATES_PER_RESULT = 16
# No partial inner product of vectors up to this norm can overflow a long.
_MAX_INDEXED_NORM = 2.0**31
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_OVERFLOW_MESSAGE = "the score of vectors %d and %d does not fit in a long"


def quantise(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Quantise each component of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    The integers are stored as doubles because they may overflow a long. Rows with a null id, a null
    embedding, or a null or non-finite component are dropped.
    """

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        # Spark's floor saturates at the limits of a long. Doubles of magnitude 2^52 or more are already integers.
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < np.inf
    )
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", quantise_component).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from :func:`quantise`; other columns are ignored. Candidates with the
    query's own id are excluded, and ties go to the smaller id. Duplicate rows are ranked separately,
    and queries with the same id share one ranking. Shorter vectors are zero-padded. The result is
    empty if either input is empty. Raises an error if a top-k score does not fit in a long.
    """
    if k < 1:
        raise ValueError(f"k must be positive, but is {k}")
    # Cap duplicates at k: identical rows tie, so at most k of them can appear in a ranking.
    capped_copies = F.explode(
        F.array_repeat("vector", F.least("count", F.lit(k)).cast("int"))
    ).alias("vector")
    queries, candidates = (
        materialize(
            df.groupBy("vec_id", "vector").count().select("vec_id", capped_copies)
        )
        for df in (queries, candidates)
    )
    num_blocks = queries.count() // block_size + 1
    num_shards = candidates.count() // shard_size + 1

    def assign_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), num_buckets).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = _search_shard(block, shard, k) if len(block) and len(shard) else ()
        return pa.concat_tables(
            [_RESULT_SCHEMA.empty_table(), *results]
        ).combine_chunks()

    distribute_library(queries.sparkSession)
    query_groups = (
        queries.withColumn("block", assign_bucket(num_blocks))
        .withColumn("shard", explode_buckets(num_shards))
        .groupBy("shard", "block")
    )
    candidate_groups = (
        candidates.withColumn("shard", assign_bucket(num_shards))
        .withColumn("block", explode_buckets(num_blocks))
        .groupBy("shard", "block")
    )
    shard_results_df = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    sortable_df = shard_results_df.withColumns(
        {"too_low": F.isnull("score"), "loss": F.bitwise_not("score")}
    )
    ranked_df = top_n_per_key(
        sortable_df, ["query_id"], ["too_low", "loss", "vec_id"], k, "rank"
    )
    score = F.coalesce(
        "score", F.raise_error(F.format_string(_OVERFLOW_MESSAGE, "query_id", "vec_id"))
    )
    return ranked_df.select(
        "query_id", F.col("rank").cast("int"), "vec_id", score.alias("score")
    )


class ImpactIndex:
    """Inverted index over one shard, with a posting segment per dimension and signed quantised impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self.dimensions = vectors.shape[1]
        dropped_bits = max(
            0, int(np.abs(vectors).max(initial=0)).bit_length() - _IMPACT_BITS
        )
        self._impacts = np.sign(vectors) * (
            np.abs(vectors) >> dropped_bits << dropped_bits
        )
        self._lengths = np.linalg.norm(vectors, axis=1)
        by_level = groupby(self._segments(), lambda segment: abs(segment[0]))
        self._levels = [(level, list(segments)) for level, segments in by_level]
        # Impact levels after which early termination is attempted, mapped to the residual norms at that level.
        self._proof_points = dict(
            takewhile(
                lambda entry: entry[1].sum()
                <= _UNSCANNED_FRACTION * self._lengths.sum(),
                (
                    (level, self._unread_below(level))
                    for level, _ in reversed(self._levels)
                ),
            )
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield the exact top ``k`` per query as arrays with three rows: query ids, candidate ids and scores.

        Segments are accumulated score-at-a-time, in descending impact order. A query terminates
        early once score bounds prune all but a few candidates, which are then rescored exactly.
        Accumulators use the narrowest integer type that no score can overflow.
        """
        score_bound = self._lengths.max() * np.linalg.norm(queries, axis=1).max()
        dtype = next(
            (
                dtype
                for dtype in (np.int16, np.int32)
                if 0 < score_bound < np.iinfo(dtype).max - 1
            ),
            np.int64,
        )
        accumulators = np.zeros((len(self._ids), len(query_ids)), dtype)
        for level, segments in self._levels:
            contributions = np.ascontiguousarray(level * queries.T, dtype)
            for impact, dimension, rows in segments:
                partial_scores = accumulators.take(rows, axis=0)
                accumulators[rows] = (np.add if impact > 0 else np.subtract)(
                    partial_scores, contributions[dimension], out=partial_scores
                )
            if level in self._proof_points:
                candidate_mask = self._possible_members(
                    accumulators, self._proof_points[level], query_ids, queries, k
                )
                done = (
                    np.count_nonzero(candidate_mask, axis=1)
                    <= _CANDIDATES_PER_RESULT * k
                )
                yield self._rescore(
                    candidate_mask[done], query_ids[done], queries[done], k
                )
                if done.all():
                    return
                accumulators = accumulators.compress(~done, axis=1)
                query_ids = query_ids[~done]
                queries = queries[~done]
        candidate_mask = self._possible_members(
            accumulators, self._unread_below(0), query_ids, queries, k
        )
        yield self._rescore(candidate_mask, query_ids, queries, k)

    def _segments(self) -> Iterator[tuple[int, int, np.ndarray]]:
        dimensions, rows = np.nonzero(self._impacts.T)
        impacts = self._impacts[rows, dimensions]
        order = np.argsort((impacts < 0) - 2 * np.abs(impacts), kind="stable")
        impacts = impacts[order]
        dimensions = dimensions[order]
        rows = rows[order]
        starts = np.flatnonzero(
            np.diff(impacts, prepend=0) | np.diff(dimensions, prepend=0)
        )
        return zip(
            impacts[starts].tolist(),
            dimensions[starts].tolist(),
            np.split(rows, starts)[1:],
            strict=True,
        )

    def _unread_below(self, level: int) -> np.ndarray:
        """Return each vector's residual norm after accumulating all impacts of magnitude ``level`` or more."""
        return np.linalg.norm(
            self._vectors - self._impacts * (np.abs(self._impacts) >= level), axis=1
        )

    def _possible_members(
        self,
        accumulators: np.ndarray,
        residual_norms: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a per-query mask of the rows whose upper bound is at least the k-th largest lower bound.

        Self-matches are excluded. By Cauchy-Schwarz, the residual contributes at most its norm times
        the query's norm. The margin also covers worst-case rounding error in the bounds themselves.
        """
        float_type = np.result_type(accumulators.dtype, np.float32).type
        rounding_error = (
            4 * (self.dimensions + 4) * np.finfo(float_type).eps * self._lengths
        )
        margin = np.outer(
            float_type(np.linalg.norm(queries, axis=1)),
            float_type(residual_norms + rounding_error),
        )
        is_not_self = query_ids[:, None] != self._ids
        kth_index = max(len(self._ids) - k, 0)
        scores = np.ascontiguousarray(accumulators.T, float_type)
        scores[~is_not_self] = -np.inf
        lower_bounds = scores - margin
        lower_bounds.partition(kth_index, axis=1)
        return (
            np.add(scores, margin, out=margin) >= lower_bounds[:, [kth_index]]
        ) & is_not_self

    def _rescore(
        self,
        candidate_mask: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
    ) -> np.ndarray:
        query_indices, rows = np.nonzero(candidate_mask)
        scores = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_indices[batch]], self._vectors[rows[batch]]
            )
        order = np.lexsort((self._ids[rows], -scores, query_indices))
        top_indices = order[
            np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k
        ]
        return np.stack(
            [
                query_ids[query_indices[top_indices]],
                self._ids[rows[top_indices]],
                scores[top_indices],
            ]
        )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.Table]:
    """Yield tables that together contain each query's top ``k`` within the shard.

    Uses the index when both vectors' norms are within the limit, and brute force otherwise.
    """
    ids = shard["vec_id"].to_numpy()
    vectors = _to_padded_matrix(shard["vector"])
    is_indexed = _is_indexable(vectors)
    index = (
        ImpactIndex(ids[is_indexed], vectors[is_indexed].astype(np.int64))
        if is_indexed.any()
        else None
    )
    for batch in block.to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_padded_matrix(batch["vector"], vectors.shape[1])
        can_use_index = _is_indexable(queries)
        if index and can_use_index.any():
            for results in index.search(
                query_ids[can_use_index], queries[can_use_index].astype(np.int64), k
            ):
                yield pa.table(list(results), schema=_RESULT_SCHEMA)
        for query_mask, candidate_mask in (
            (can_use_index, ~is_indexed),
            (~can_use_index, np.full(len(ids), True)),
        ):
            if query_mask.any() and candidate_mask.any():
                yield _search_brute_force(
                    query_ids[query_mask],
                    queries[query_mask],
                    ids[candidate_mask],
                    vectors[candidate_mask],
                    k,
                )


@np.errstate(over="ignore")
def _is_indexable(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1) <= _MAX_INDEXED_NORM


@np.errstate(over="ignore", invalid="ignore")
def _search_brute_force(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the exact top ``k`` at any magnitude, pruning with doubles and rescoring with Python integers.

    A score above the range of a long would rank first, so it raises immediately. A score below the
    range is returned as null, since other candidates may still push it out of the top ``k``.
    """
    to_int = np.frompyfunc(int, 1, 1)
    abs_vectors = np.abs(vectors)
    limits = np.iinfo(np.int64)
    relative_error = 4 * (vectors.shape[1] + 4) * np.finfo(float).eps
    kth_index = max(len(ids) - k, 0)
    results = []
    for query_id, query in zip(query_ids.tolist(), queries, strict=True):
        approx_scores = vectors @ query
        margin = relative_error * (abs_vectors @ np.abs(query))
        is_not_self = ids != query_id
        lower_bounds = np.where(
            is_not_self & np.isfinite(approx_scores - margin),
            approx_scores - margin,
            -np.inf,
        )
        candidate_mask = is_not_self & ~(
            approx_scores + margin < np.partition(lower_bounds, kth_index)[kth_index]
        )
        neg_scores = -(to_int(vectors[candidate_mask]) @ to_int(query))
        for neg_score, vec_id in sorted(
            zip(neg_scores, ids[candidate_mask].tolist(), strict=True)
        )[:k]:
            if -neg_score > limits.max:
                raise OverflowError(_OVERFLOW_MESSAGE % (query_id, vec_id))
            results.append(
                {
                    "query_id": query_id,
                    "vec_id": vec_id,
                    "score": -neg_score if -neg_score >= limits.min else None,
                }
            )
    return pa.Table.from_pylist(results, _RESULT_SCHEMA)


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest, or padded or truncated to ``dimensions`` if given."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), dimensions or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]
