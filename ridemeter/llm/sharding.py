"""Placing rows in shards through a permutation-filled lookup table.

This is Maglev hashing (Eisenbud et al., 2016). Shards get equal numbers of slots, give or take
one, and adding or removing a shard moves few rows beyond those that have to move. The table
depends on the shard ids alone; rows meet it in a broadcast join, with built-in functions only.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.llm.columns import unique_column_name

TABLE_SIZE = 65_537

# Bounds the broadcast.
MAX_TABLE_SIZE = 1 << 21


def build_lookup_table(
    shard_ids: Iterable[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """The shard of every slot. Shards take turns, each claiming the free slot that it prefers most."""
    shards = sorted(set(shard_ids))
    if not 2 <= table_size <= MAX_TABLE_SIZE or any(
        table_size % n == 0 for n in range(2, isqrt(table_size) + 1)
    ):
        raise ValueError(
            f"table_size must be a prime up to {MAX_TABLE_SIZE}, but is {table_size}"
        )
    if not 1 <= len(shards) <= table_size:
        raise ValueError(
            f"there must be 1 to {table_size} shards, but there are {len(shards)}"
        )
    table = [None] * table_size
    turns = cycle([(shard, _preferences(shard, table_size)) for shard in shards])
    for shard, preferences in islice(turns, table_size):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def assign_shards(
    rows: DataFrame,
    shard_ids: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add each row's ``slot``, from a hash of its ``key``, and the ``shard_id`` that owns it, without a shuffle.

    Rows with equal keys share a shard, and so do all rows with a null key. No other column is
    read, and all pass through, except earlier ``slot`` and ``shard_id`` columns. An empty table
    stays empty. Choose ``table_size`` at least a hundred times the number of shards, and keep it
    when the shards change.
    """
    owners = F.from_json(
        F.lit(json.dumps(build_lookup_table(shard_ids, table_size))), "array<int>"
    )
    slot = unique_column_name(rows, "slot")
    shard = unique_column_name(rows, "shard")
    table = rows.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(owners).alias(slot, shard)
    )
    placed = rows.withColumn(
        slot, F.pmod(F.xxhash64(key), table_size).cast("int")
    ).join(F.broadcast(table), slot)
    return placed.withColumns({"slot": F.col(slot), "shard_id": F.col(shard)}).drop(
        slot, shard
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write a new dataset with a Parquet folder for each ``shard_id``. A large shard is split over several tasks."""
    placed.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(path)


def _preferences(shard: int, table_size: int) -> Iterator[int]:
    """All slots in the shard's own order. The size is prime, so every stride visits each slot once."""
    digest = hashlib.sha256(f"shard {shard}".encode()).digest()
    first = int.from_bytes(digest[:8]) % table_size
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((first + step * stride) % table_size for step in range(table_size))
