"""Per-minute metrics with a watermark that advances per record instead of per micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.functions.trips import LOG_POSITION, MEASURES
from ridemeter.metrics import windows
from ridemeter.metrics.lateness import ALLOWED_LATENESS, is_dropped, with_high_watermark
from ridemeter.metrics.windows import WINDOW_KEY
from ridemeter.operators.evaluation import run_concurrently
from ridemeter.serving.store import open_window_table
from ridemeter.sources.keyed import KeyedTable
from ridemeter.sources.layout import PartitionLayout
from ridemeter.sources.runs import RunStore
from ridemeter.sources.scratch import materialized
from ridemeter.streaming.runtime import BatchId, StreamJob

_PROGRESS_SCHEMA = (
    "log_partition bigint, newest_event timestamp, trips bigint, dropped_trips bigint"
)


class DropLateJob(StreamJob):
    """Drop late trips deterministically, regardless of micro-batch boundaries.

    Each log partition has its own watermark, so a lagging or new partition may update any window at
    any time. Windows are therefore written as soon as they have trips and upserted when more arrive.
    Partial aggregates from every batch are stored in hourly partitions, and each batch reads back
    only those for the windows it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        state_dir: str,
        allowed_lateness: int = ALLOWED_LATENESS,
    ):
        super().__init__(
            open_window_table(spark, output_path, windows.WINDOW_SCHEMA), state_dir
        )
        self._allowance = allowed_lateness
        self._progress = RunStore(spark, f"{state_dir}/progress", _PROGRESS_SCHEMA)
        self._partials = KeyedTable(
            spark,
            f"{state_dir}/partials",
            f"{windows.PARTIALS_SCHEMA}, batch bigint",
            [*WINDOW_KEY, "duration", "batch"],
            PartitionLayout("window_start", ["window_start"], hourly=True),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return windows.prepare_trips(stream).select(
            *LOG_POSITION, "region_id", "event_time", *MEASURES
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        prev_progress = self._progress.read(batch_id.number - 1)
        with materialized(self._judge(batch_df, prev_progress)) as flagged_partials:
            on_time = flagged_partials.filter("not dropped")
            prev_partials = self._partials.read(
                on_time.select(*WINDOW_KEY), where=F.col("batch") < batch_id.number
            ).drop("batch")
            metrics = windows.finalize_window_metrics(
                prev_partials.unionByName(on_time.select(*prev_partials.columns))
            )
            new_partials = windows.merge_partials(on_time).withColumn(
                "batch", F.lit(batch_id.number).cast("long")
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.output.upsert(metrics),
                lambda: self._partials.upsert(new_partials),
                lambda: self._progress.write_numbered(
                    self._advance(prev_progress, flagged_partials), batch_id.number
                ),
            )

    def progress(self) -> DataFrame:
        """Return the maximum event time and the total and dropped trip counts per log partition."""
        return self._progress.read()

    def _judge(self, trips: DataFrame, progress: DataFrame) -> DataFrame:
        """Flag late trips as ``dropped`` and compute partial aggregates by log partition and that flag."""
        watermarked = with_high_watermark(
            trips,
            start=progress.selectExpr("log_partition", "newest_event as high_mark"),
        )
        partials = windows.aggregate_partials(
            watermarked.withColumn("dropped", is_dropped(self._allowance))
        )
        max_event_time = F.max("event_time").alias("newest_event")
        return windows.merge_partials(
            partials, ["log_partition", "dropped"], [max_event_time]
        )

    @staticmethod
    def _advance(progress: DataFrame, flagged_partials: DataFrame) -> DataFrame:
        increments = flagged_partials.withColumn(
            "dropped_trips", F.when(F.col("dropped"), F.col("trips")).otherwise(0)
        )
        return (
            progress.unionByName(increments.select(*progress.columns))
            .groupBy("log_partition")
            .agg(
                F.max("newest_event").alias("newest_event"),
                F.sum("trips").alias("trips"),
                F.sum("dropped_trips").alias("dropped_trips"),
            )
        )
