"""Output partitioning and sort order, designed for partition pruning and data skipping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.times import HOUR, interval_index, utc_date

EVENT_DATE = "event_date"

_BUCKETS_PER_PERIOD = 16


@dataclass(frozen=True)
class PartitionLayout:
    """A Parquet layout partitioned by the UTC date or hour of the ``time`` column and sorted by ``order``."""

    time: str
    order: Sequence[str]
    hourly: bool = False

    @property
    def period(self) -> str:
        """The name of the partition column."""
        return "event_hour" if self.hourly else EVENT_DATE

    @property
    def period_type(self) -> str:
        """The type of the partition column."""
        return "long" if self.hourly else "date"

    def with_period(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is missing."""
        if self.period in df.columns:
            return df
        return df.withColumn(
            self.period,
            interval_index(self.time, HOUR) if self.hourly else utc_date(self.time),
        )

    def append(self, df: DataFrame, path: str) -> None:
        """Append ``df`` to ``path``, shuffling each output partition to a few tasks to avoid many small files."""
        salted_df = self.with_period(df).withColumn(
            "_share", F.pmod(F.hash(*self.order), _BUCKETS_PER_PERIOD)
        )
        # Rebalancing also coalesces small buckets and splits large ones, but stateful streams can't use it.
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            repartitioned_df = salted_df.hint("rebalance", self.period, "_share")
        else:
            repartitioned_df = salted_df.repartition(self.period, "_share")
        sorted_df = repartitioned_df.drop("_share").sortWithinPartitions(
            self.period, *self.order
        )
        sorted_df.write.parquet(path, mode="append", partitionBy=self.period)
