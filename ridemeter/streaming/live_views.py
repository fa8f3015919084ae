"""Materialized views over the trip streams. No watermark is applied, so late trips update stored rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.functions.times import HOUR, floor_time
from ridemeter.functions.trips import MEASURES, region_key
from ridemeter.ingest.validation import filter_valid_trips
from ridemeter.metrics import windows
from ridemeter.serving.store import open_window_table
from ridemeter.sources.keyed import KeyedTable
from ridemeter.sources.layout import PartitionLayout
from ridemeter.sources.runs import RunStore
from ridemeter.streaming.runtime import BatchId, StreamJob


class SlidingTrendsJob(StreamJob):
    """Compute trip count, revenue and average fare per region over five-minute windows sliding every minute."""

    output_mode = "update"
    _SCHEMA = (
        "region_id bigint, window_start timestamp, window_end timestamp, "
        "trip_count bigint, revenue double, avg_fare double"
    )

    def __init__(self, spark: SparkSession, output_path: str, state_dir: str):
        super().__init__(open_window_table(spark, output_path, self._SCHEMA), state_dir)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid_trips(stream)
            .groupBy("region_id", F.window("event_time", "5 minutes", "1 minute"))
            .agg(F.count("*").alias("trip_count"), F.sum("fare").alias("revenue"))
            .selectExpr(
                "region_id",
                "window.start as window_start",
                "window.end as window_end",
                "trip_count",
                "revenue",
                "revenue / trip_count as avg_fare",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.output.upsert(batch_df)


class UploadTotalsJob(StreamJob):
    """Compute hourly metrics per region from bulk uploads.

    The state holds sums and a duration histogram for each hour. Each batch's partial aggregates are
    merged into it, which keeps percentiles exact without rereading earlier uploads.
    """

    output_mode = "update"
    _KEY = ("region_id", "hour_start")

    def __init__(self, spark: SparkSession, output_path: str, state_dir: str):
        schema = f"region_id bigint, hour_start timestamp, upload_count bigint, {windows.METRICS_SCHEMA}"
        super().__init__(
            KeyedTable(
                spark,
                output_path,
                schema,
                self._KEY,
                PartitionLayout("hour_start", self._KEY),
            ),
            state_dir,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        def add_group_key(trip: Column) -> Column:
            key = F.struct(
                region_key(trip["region_id"]), floor_time(trip["event_time"], HOUR)
            )
            fields = [
                trip[name].alias(name)
                for name in ("region_id", "event_time", *MEASURES)
            ]
            return F.struct(key.alias("key"), *fields)

        # Flag the first trip per key in the sorted array, so an upload counts once per region and hour.
        def flag_first_per_key(trip: Column, index: Column) -> Column:
            return trip.withField(
                "counts_upload",
                ~trip["key"].eqNullSafe(F.get("trips", index - 1)["key"]),
            )

        uploads = stream.select(
            F.sort_array(F.transform("events", add_group_key)).alias("trips")
        )
        trips = windows.prepare_trips(
            uploads.select(F.inline(F.transform("trips", flag_first_per_key)))
        )
        hourly_groups = trips.groupBy(
            "region_id", floor_time("event_time", HOUR).alias("hour_start")
        )
        return windows.aggregate_metrics(
            hourly_groups, F.count_if("counts_upload").alias("upload_count")
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.output.upsert(batch_df)


class RegionLatestJob(StreamJob):
    """Maintain one row per region for its latest minute, open or closed. State holds only that minute's partials."""

    def __init__(self, spark: SparkSession, output_path: str, state_dir: str):
        super().__init__(RunStore(spark, output_path, windows.WINDOW_SCHEMA), state_dir)
        self._partials = RunStore(
            spark, f"{state_dir}/newest_partials", windows.PARTIALS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return windows.aggregate_partials(windows.prepare_trips(stream))

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        prev_partials = self._partials.read(batch_id.number - 1)
        partials = prev_partials.unionByName(batch_df.select(*prev_partials.columns))
        # Safe to broadcast: there are at most 101 region keys.
        latest_windows = F.broadcast(
            partials.groupBy("region_id").agg(
                F.max("window_start").alias("window_start")
            )
        )
        latest_partials = windows.merge_partials(
            partials.join(latest_windows, list(windows.WINDOW_KEY))
        )
        self._partials.write_numbered(latest_partials, batch_id.number)
        with self.output.next_run() as run_dir:
            windows.finalize_window_metrics(
                self._partials.read(batch_id.number)
            ).write.parquet(run_dir.path, mode="append")
