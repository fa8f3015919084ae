"""Salted joins that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.sources.scratch import materialize

ROWS_PER_SALT_BUCKET = 50_000

# Salt only the most frequent keys to bound the broadcast size. Any other key is joined unsalted
# and accounts for less than 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 10_000


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    id_cols: Sequence[str],
    rows_per_share: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join with a ``lookup`` of one row per key, where ``count_col`` is the key's row count in ``df``.

    Each key gets salt buckets in proportion to its row count, assigned by a hash of ``id_cols``. This
    distributes hot keys across tasks without replicating the others. Spark still broadcasts a small lookup.
    """
    num_buckets = F.greatest(F.ceil(F.col(count_col) / rows_per_share), F.lit(1))
    hot_keys = F.broadcast(
        _select_hot_keys(lookup.select(*join_keys, num_buckets.alias("_shares")))
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        _with_salt(df, hot_keys, join_keys, id_cols)
        .join(replicated, [*join_keys, "_salt"])
        .drop("_salt")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    id_cols: Sequence[str],
    rows_per_share: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join like :func:`salted_lookup_join`, but allow multiple rows per key in ``right``.

    No precomputed row counts are needed, but ``left`` is read twice.
    """
    buckets_per_key = left.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / rows_per_share).alias("_shares")
    )
    # Materialize so that both sides of the join see the same hot keys.
    hot_keys = F.broadcast(materialize(_select_hot_keys(buckets_per_key)))
    salts = F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1)
    replicated = (
        right.join(hot_keys, list(join_keys), "left")
        .withColumn("_salt", F.explode(salts))
        .drop("_shares")
    )
    return (
        _with_salt(left, hot_keys, join_keys, id_cols)
        .join(replicated, [*join_keys, "_salt"])
        .drop("_salt")
    )


def _select_hot_keys(buckets_per_key: DataFrame) -> DataFrame:
    return (
        buckets_per_key.filter("_shares > 1")
        .orderBy(F.desc("_shares"))
        .limit(_MAX_SALTED_KEYS)
    )


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, join_keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    salt = F.pmod(F.xxhash64(*id_cols), F.coalesce("_shares", F.lit(1)))
    return (
        df.join(hot_keys, list(join_keys), "left")
        .withColumn("_salt", salt)
        .drop("_shares")
    )
