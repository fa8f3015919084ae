"""Read path for lookups: minute-window writes, filtered before any shuffle or decoding."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemeter.functions.times import MINUTE, add_seconds, utc_date
from ridemeter.metrics.windows import METRICS, WINDOW_KEY
from ridemeter.operators.ordering import last_per_key
from ridemeter.serving.store import filter_window_writes, with_decoded_value
from ridemeter.sources.feeds import SCHEMAS
from ridemeter.sources.files import create_empty_df
from ridemeter.sources.keyed import STORED_AT
from ridemeter.sources.layout import EVENT_DATE
from ridemeter.sources.runs import resolve_current_dir
from ridemeter.sources.scratch import materialize_small

# Number of writes to decode first when finding the latest entry. A full scan follows only if they yield no entry.
INITIAL_SCAN_SIZE = 32


@dataclass(frozen=True)
class StoredWindows:
    """A view over ``writes`` with ``region_id``, ``window_start``, and a JSON ``store_value`` or typed metrics.

    An *entry* is a window whose latest write is valid. If the files are partitioned by date,
    ``newest_date`` identifies the latest partition.
    """

    writes: DataFrame
    newest_date: str | None = None

    @classmethod
    def of_log(cls, writes_df: DataFrame) -> "StoredWindows":
        """Create a view of the windows in a raw write log."""
        return cls(filter_window_writes(writes_df))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredWindows":
        """Load windows from a write log, a store, or any typed table of minute metrics written by a job."""
        current_dir = resolve_current_dir(spark, path)
        if current_dir.is_empty_folder():
            return cls.of_log(create_empty_df(spark, SCHEMAS["store_writes"]))
        df = spark.read.parquet(current_dir.path)
        if "region_id" not in df.columns:
            return cls.of_log(df)
        partition_dates = [
            name
            for name in current_dir.names_after(f"{EVENT_DATE}=")
            if name[0].isdigit()
        ]
        return cls(
            df.filter("region_id is not null"), max(partition_dates, default=None)
        )

    @property
    def is_encoded(self) -> bool:
        """Whether the values are JSON-encoded."""
        return "store_value" in self.writes.columns

    def of_region(self, region_id: int | None) -> "StoredWindows":
        """Filter to one region, or keep all regions if ``region_id`` is ``None``."""
        if region_id is None:
            return self
        filtered = self._where(F.col("region_id") == region_id)
        return (
            filtered._where(F.col("store_key").startswith(f"region:{region_id}:"))
            if self.is_encoded
            else filtered
        )

    def between(self, start: int, end: int) -> "StoredWindows":
        """Filter to windows starting in ``[start, end)``, given in epoch seconds."""
        lower_bound, upper_bound = (
            F.timestamp_seconds(F.lit(seconds)) for seconds in (start, end - 1)
        )
        filtered = self._where(F.col("window_start").between(lower_bound, upper_bound))
        is_partitioned = EVENT_DATE in self.writes.columns
        return (
            filtered._where(
                F.col(EVENT_DATE).between(utc_date(lower_bound), utc_date(upper_bound))
            )
            if is_partitioned
            else filtered
        )

    def written_by(self, as_of: datetime) -> "StoredWindows":
        """Filter to writes made at or before ``as_of``."""
        return self._where(
            F.col("written_at" if "written_at" in self.writes.columns else STORED_AT)
            <= as_of
        )

    def on_newest_date(self) -> "StoredWindows":
        """Filter to the latest date partition, if the data is partitioned."""
        return (
            self._where(F.col(EVENT_DATE) >= self.newest_date)
            if self.newest_date
            else self
        )

    def entries(self) -> DataFrame:
        """Return ``region_id``, ``window_start`` and the metrics of every entry."""
        return _to_entries(
            self._decoded(last_per_key(self._narrow(), WINDOW_KEY, self._write_order()))
        )

    def newest_writes(self, region_ids: range) -> DataFrame:
        """Return the latest write and decoded ``value`` of each region's latest window, or nulls if it has none."""
        placeholders_df = self.writes.sparkSession.range(
            region_ids.start, region_ids.stop, numPartitions=1
        ).toDF("region_id")
        region_writes_df = self._narrow().filter(
            F.col("region_id").between(region_ids[0], region_ids[-1])
        )
        candidates_df = region_writes_df.unionByName(
            placeholders_df, allowMissingColumns=True
        )
        return self._decoded(
            last_per_key(
                candidates_df, ["region_id"], ["window_start", *self._write_order()]
            )
        )

    def newest_entries(self) -> DataFrame:
        """Return the latest entry for each region, regardless of age."""
        row_number = F.row_number().over(
            Window.partitionBy("region_id").orderBy(*self._newest_first())
        )
        recent_df = (
            self._narrow()
            .withColumn("place", row_number)
            .filter(F.col("place") <= INITIAL_SCAN_SIZE)
        )
        counted_df = recent_df.withColumn(
            "looked_at", F.max("place").over(Window.partitionBy("region_id"))
        )
        decoded_df = self._decoded(
            last_per_key(counted_df, WINDOW_KEY, self._write_order())
        )
        candidates_df = decoded_df.select(
            *WINDOW_KEY,
            "looked_at",
            "value",
            F.col("value").isNotNull().alias("readable"),
        )
        latest_df = materialize_small(
            last_per_key(candidates_df, ["region_id"], ["readable", "window_start"])
        )
        unresolved_df = latest_df.filter(
            ~F.col("readable") & (F.col("looked_at") == INITIAL_SCAN_SIZE)
        )
        if unresolved_df.isEmpty():
            return _to_entries(latest_df)
        fallback_df = replace(
            self, writes=self.writes.join(unresolved_df, "region_id", "left_semi")
        ).entries()
        return _to_entries(latest_df).unionByName(
            last_per_key(fallback_df, ["region_id"], ["window_start"])
        )

    def newest_start(self) -> int | None:
        """Return the window start of the latest entry across all regions, in epoch seconds."""
        recent_df = (
            self.on_newest_date()
            .writes.orderBy(*self._newest_first())
            .limit(INITIAL_SCAN_SIZE)
        )
        for candidates in (replace(self, writes=recent_df), self):
            if (
                start := candidates.entries()
                .agg(F.unix_seconds(F.max("window_start")))
                .collect()[0][0]
            ) is not None:
                return start
        return None

    def _where(self, condition: Column) -> "StoredWindows":
        return replace(self, writes=self.writes.filter(condition))

    def _write_order(self) -> list[str]:
        return [
            name
            for name in (STORED_AT, "written_at", "write_id")
            if name in self.writes.columns
        ]

    def _newest_first(self) -> list[Column]:
        return [F.desc(name) for name in ("window_start", *self._write_order())]

    def _narrow(self) -> DataFrame:
        return self.writes.select(
            *WINDOW_KEY,
            *self._write_order(),
            *(["store_value"] if self.is_encoded else METRICS),
        )

    def _decoded(self, writes_df: DataFrame) -> DataFrame:
        """Add the ``value`` struct. Typed writes without metrics represent deleted or invalid values."""
        if self.is_encoded:
            return with_decoded_value(writes_df)
        value = F.struct(
            "window_start",
            add_seconds("window_start", MINUTE).alias("window_end"),
            *METRICS,
        )
        return writes_df.withColumn(
            "value", F.when(F.col("trip_count").isNotNull(), value)
        )


def _to_entries(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("value is not null").select(
        *WINDOW_KEY, *[f"value.{name}" for name in METRICS]
    )
