"""Helpers for controlling recomputation, scheduling and parallelism."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.sources.files import Location

# A Parquet file up to this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def with_pushdown_barrier(
    df: DataFrame, output_col: str, expression: Column
) -> DataFrame:
    """Add an expensive column and block predicate pushdown so that later filters don't recompute it.

    Spark pushes a filter below a projection by inlining the column's expression at every
    reference. It can't do that with the output of a generator.
    """
    return df.withColumn(output_col, F.explode(F.array(expression)))


def ensure_parallelism(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle, before expensive per-row work.

    Larger inputs are returned unchanged. For a stream, input size is taken from the batch scan ``like``.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = (df if like is None else like).inputFiles()
    is_small = 0 < len(files) <= cores // 2 and all(
        Location(spark, unquote(file)).size() <= _ROW_GROUP_BYTES for file in files
    )
    return df.repartition(cores) if is_small else df


def repartition_by_row_count(
    df: DataFrame, rows_per_partition: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys``, targeting ``rows_per_partition`` rows each, or fewer to use all cores.

    Triggers a count of ``df``. Spark sizes tasks by compressed bytes, which are a poor estimate of
    the memory that repetitive rows need.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(df.count() / rows_per_partition)), *keys)


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery for use in other queries."""
    return df.agg(aggregate).scalar()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that small stages share the cluster, and return their results.

    Waits for all steps to finish before raising the first error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
