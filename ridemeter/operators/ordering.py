"""Order-dependent operators that avoid processing all rows of a key in one task.

A window partitioned by a key sorts all rows of that key in a single partition. These operators
split each key's rows into consecutive blocks, process the blocks in parallel, and propagate only
one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.sources.scratch import materialize

BLOCK = "_block"
SLICE = "slice_id"
SEQUENCE = "slice_sequence"

# Up to this rank, Spark's window group limit optimization drops excess rows before the shuffle.
_EARLY_LIMIT_RANK = 1_000

Aggregate = Callable[[str], Column]


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    aggregates: Mapping[str, tuple[Aggregate, Column]],
    start: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over all preceding rows of the same key; they are null for the first row.

    ``aggregates`` maps each new column to ``F.max``, ``F.min`` or ``F.sum`` and its input.
    ``block`` assigns rows to blocks and must be non-decreasing along ``order``. Each block
    is seeded with one extra row that summarizes all earlier blocks. ``start`` optionally provides
    each key's initial aggregates, covering rows that precede ``df``.
    """
    inputs = df.withColumns(
        {BLOCK: block, **{name: value for name, (_, value) in aggregates.items()}}
    )

    def aggregate_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    summaries = inputs.groupBy(*keys, BLOCK).agg(
        *[agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()]
    )
    if start is not None:
        summaries = summaries.unionByName(start, allowMissingColumns=True)
    seeds = summaries.withColumns(aggregate_preceding(keys, [BLOCK]))
    return (
        inputs.withColumn("_real", F.lit(True))
        .unionByName(seeds.withColumn("_real", F.lit(False)), allowMissingColumns=True)
        .withColumns(aggregate_preceding([BLOCK, *keys], ["_real", *order]))
        .filter("_real")
        .drop(BLOCK, "_real")
    )


def explode_overlapping_blocks(
    df: DataFrame, position: Column, block_size: int, reach: int
) -> DataFrame:
    """Assign each row a ``BLOCK`` of ``block_size`` positions and replicate it to blocks up to ``reach`` positions ahead.

    A window partitioned by block can then look back ``reach`` positions from any of its original rows.
    """
    return df.withColumn(
        BLOCK,
        F.explode(
            F.sequence(
                F.floor(position / block_size), F.floor((position + reach) / block_size)
            )
        ),
    )


def in_own_block(position: Column, block_size: int) -> Column:
    """Return a predicate that excludes the replicas added by :func:`explode_overlapping_blocks`."""
    return F.floor(position / block_size) == F.col(BLOCK)


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    frame: tuple[int, int],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add rolling sums per key over the range ``frame``, relative to each row's integer ``position_col``.

    A frame of ``(-12, -1)`` covers the twelve preceding positions. Empty frames sum to 0.
    """
    lookback = -frame[0]
    block_size = 16 * (lookback + 1)
    window = Window.partitionBy(BLOCK, *keys).orderBy(position_col).rangeBetween(*frame)
    return (
        explode_overlapping_blocks(df, F.col(position_col), block_size, lookback)
        .withColumns(
            {
                name: F.coalesce(F.sum(value).over(window), F.lit(0))
                for name, value in values.items()
            }
        )
        .filter(in_own_block(F.col(position_col), block_size))
        .drop(BLOCK)
    )


def sort_into_range_partitions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort by a unique ``order``, adding a partition ID ``SLICE`` and row ID ``SEQUENCE``.

    Range boundaries are nondeterministic, so materialize the result before reusing it.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return partitioned.withColumns(
        {SLICE: F.spark_partition_id(), SEQUENCE: F.monotonically_increasing_id()}
    )


def with_row_number_from_partitions(
    partitioned: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Convert materialized ``SLICE`` and ``SEQUENCE`` columns to a one-based row number per key."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
    # Materialize so Spark knows the size and can broadcast the offsets if small, avoiding a shuffle of the input.
    offsets = materialize(
        partitioned.groupBy(*keys, SLICE)
        .agg(F.count("*").alias("size"), F.min(SEQUENCE).alias("first"))
        .select(*keys, SLICE, (preceding_count - F.col("first") + 1).alias("_shift"))
    )
    numbered = partitioned.join(offsets, [*keys, SLICE]).withColumn(
        output_col, F.col(SEQUENCE) + F.col("_shift")
    )
    return numbered.drop(SLICE, SEQUENCE, "_shift")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a ``row_number`` by a unique ``order`` for groups of any size, or globally if ``keys`` is empty."""
    return with_row_number_from_partitions(
        materialize(sort_into_range_partitions(df, [*keys, *order])), keys, output_col
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key by a unique ``order``, with a one-based rank in ``rank_col``."""
    if limit < 0:
        raise ValueError(f"limit must not be negative, but is {limit}")
    if limit > _EARLY_LIMIT_RANK:
        return with_row_number(df, keys, order, rank_col).filter(
            F.col(rank_col) <= limit
        )
    candidates = df if keys else df.orderBy(*order).limit(limit)
    ranked = candidates.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, using partial aggregation before the shuffle."""
    return _extreme_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    return _extreme_per_key(df, keys, order, F.max)


def _extreme_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    return (
        df.groupBy(*keys)
        .agg(agg_func(F.struct(*order, *other_cols)).alias("row"))
        .select(*keys, "row.*")
    )
