"""Merge-on-read tables that support upserts by appending changes to partitioned Parquet.

Every row has a ``stored_at`` timestamp and a ``deleted`` tombstone flag, and readers take the
latest row per key. Updates therefore write only the changes and are idempotent, so they can be
retried in part or in full after a failure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemeter.sources.files import Location, create_empty_df
from ridemeter.sources.layout import PartitionLayout
from ridemeter.sources.scratch import materialized

STORED_AT = "stored_at"
DELETED = "deleted"

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class KeyedTable:
    """A table at ``path`` with one row per ``key`` in each partition of ``layout``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        layout: PartitionLayout,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._layout = layout
        self._key = list(dict.fromkeys([*key, layout.period]))
        self._values = [name for name in self._schema.names if name not in self._key]

    def is_unwritten(self) -> bool:
        """Return whether no rows have ever been written."""
        return not self._periods()

    def read(
        self, keys_df: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current snapshot. Later writes don't affect it, and key filters are pushed down to the scan.

        ``keys_df`` holds the values to match for a subset of the key columns. If these determine the
        partition, other partitions are not listed. ``where`` filters writes before deduplication.
        """
        writes_df = self._writes(keys_df)
        if where is not None:
            writes_df = writes_df.filter(where)
        # Each key has few versions, so map-side aggregation would sort entire files for no benefit.
        versions_by_key = writes_df.repartition(*self._key).groupBy(*self._key)
        latest_df = versions_by_key.agg(
            F.max_by(F.struct(DELETED, *self._values), STORED_AT).alias("last")
        )
        return (
            latest_df.filter(~F.col("last")[DELETED])
            .select(*self._key, "last.*")
            .select(*self._schema.names)
        )

    def upsert(self, df: DataFrame, instead_of: DataFrame | None = None) -> None:
        """Upsert ``df``, which must have one row per key.

        ``instead_of`` holds the existing rows being replaced. Unchanged rows are not rewritten,
        and those whose key is missing from ``df`` are deleted.
        """
        if instead_of is None:
            changes_df = df.to(self._schema).withColumn(DELETED, F.lit(False))
        else:
            changes_df = (
                self._keyed(df, "new")
                .join(self._keyed(instead_of, "old"), "key", "full")
                .filter("new is distinct from old")
                .select("key.*", "new.*", F.col("new").isNull().alias(DELETED))
            )
        self._layout.append(
            changes_df.withColumn(STORED_AT, F.current_timestamp()), self._root.path
        )

    def merge(self, df: DataFrame, scope: Sequence[str] | None = None) -> None:
        """Replace all rows matching ``df`` on the ``scope`` columns (the key by default), writing only changes."""
        if self.is_unwritten():
            self.upsert(df)
            return
        with materialized(self._layout.with_period(df)) as source_df:
            self.upsert(
                source_df, instead_of=self.read(source_df.select(*(scope or self._key)))
            )

    def _periods(self) -> set[str]:
        return set(self._root.names_after(f"{self._layout.period}="))

    def _writes(self, keys_df: DataFrame | None) -> DataFrame:
        layout = self._layout
        existing_partitions = self._periods()
        schema = StructType(
            [field for field in self._schema if field.name != layout.period]
        )
        schema.add(DELETED, "boolean").add(STORED_AT, "timestamp").add(
            layout.period, layout.period_type
        )
        paths = [self._root.path] if existing_partitions else []
        if (
            existing_partitions
            and keys_df is not None
            and {layout.period, layout.time} & set(keys_df.columns)
        ):
            partition_value = F.coalesce(
                F.col(layout.period).cast("string"), F.lit(_NULL_PARTITION)
            )
            requested_partitions = (
                layout.with_period(keys_df).select(partition_value).distinct().collect()
            )
            paths = [
                f"{self._root.path}/{layout.period}={value}"
                for (value,) in requested_partitions
                if value in existing_partitions
            ]
        if not paths:
            return create_empty_df(self._spark, schema)
        writes_df = (
            self._spark.read.schema(schema)
            .option("basePath", self._root.path)
            .parquet(*paths)
        )
        if keys_df is None:
            return writes_df
        lookup_keys_df = keys_df.distinct().toDF(
            *[f"wanted_{name}" for name in keys_df.columns]
        )
        return writes_df.join(
            lookup_keys_df,
            [F.expr(f"{name} <=> wanted_{name}") for name in keys_df.columns],
            "left_semi",
        )

    def _keyed(self, df: DataFrame, value_alias: str) -> DataFrame:
        key_struct = F.struct(*self._key)
        value_struct = F.struct(*self._values)
        return self._layout.with_period(df.to(self._schema)).select(
            key_struct.alias("key"), value_struct.alias(value_alias)
        )
