"""Deterministic, bounded-size sampling for model fitting."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 1 << 52


def hash_to_uniform(*key_cols: Column | str) -> Column:
    """Hash ``key_cols`` to a uniform value in [0, 1). It is deterministic, so task retries produce the same value."""
    return F.pmod(F.xxhash64(*key_cols), _NUM_HASH_BUCKETS) / _NUM_HASH_BUCKETS


def collect_bottom_k_sample(df: DataFrame, size: int) -> pa.Table:
    """Collect the ``size`` distinct rows with the lowest ``draw``, in an order independent of partitioning.

    Pre-filter ``df`` to roughly ``size`` rows to bound the total number of rows that the tasks send.
    """
    tiebreak_cols = [name for name in df.columns if name != "draw"]
    return df.distinct().orderBy("draw", *tiebreak_cols).limit(size).toArrow()
