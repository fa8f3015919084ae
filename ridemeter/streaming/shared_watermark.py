"""Per-minute metrics with a global, topic-wide watermark that idle log partitions don't stall."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemeter.functions.times import MINUTE, add_seconds
from ridemeter.functions.trips import MEASURES
from ridemeter.metrics import windows
from ridemeter.metrics.lateness import (
    ALLOWED_LATENESS,
    IDLE_SECONDS,
    arrival_tick,
    compute_global_watermarks,
)
from ridemeter.metrics.windows import WINDOW_KEY
from ridemeter.operators.evaluation import scalar_aggregate, run_concurrently
from ridemeter.serving.store import open_window_table
from ridemeter.sources.runs import RunStore
from ridemeter.sources.scratch import materialized
from ridemeter.streaming.runtime import BatchId, StreamJob

_SCHEMA = f"region_id bigint, window_start timestamp, window_end timestamp, closed_at timestamp, {windows.METRICS_SCHEMA}"
_ARRIVALS_SCHEMA = f"{windows.PARTIALS_SCHEMA}, log_partition bigint, tick timestamp, event_time timestamp, logged_at timestamp"


class SharedWatermarkJob(StreamJob):
    """Write each one-minute window once, with ``closed_at`` set to the tick when the watermark passed it.

    The watermark comes from :func:`compute_global_watermarks`, so log partitions may go idle, resume
    or be added at any time. A tick is an arrival-time interval that completes when a later one starts.
    Trips are expected in arrival order; a trip whose tick is complete is assigned to the current tick.

    Each batch is reduced to *arrivals*: partial aggregates by log partition and tick, each with its
    maximum ``event_time`` and ``logged_at``. Arrivals for open windows and the current tick are kept
    as state for the next batch, along with sentinel rows that hold no trips and track progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        state_dir: str,
        allowed_lateness: int = ALLOWED_LATENESS,
        idle_timeout: int = IDLE_SECONDS,
    ):
        super().__init__(open_window_table(spark, output_path, _SCHEMA), state_dir)
        self._allowance = allowed_lateness
        self._idle = idle_timeout
        self._carried = RunStore(spark, f"{state_dir}/open_windows", _ARRIVALS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return windows.prepare_trips(stream).select(
            "log_partition", "logged_at", "region_id", "event_time", *MEASURES
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        prev_state = self._carried.read(batch_id.number - 1)
        tick = F.greatest(arrival_tick(), scalar_aggregate(prev_state, F.max("tick")))
        new_partials = windows.aggregate_partials(batch_df).withColumn("tick", tick)
        with (
            materialized(self._merge(prev_state.unionByName(new_partials))) as arrivals,
            materialized(self._timetable(arrivals)) as timeline,
        ):
            current_tick, watermark = self._position(timeline)
            partials = self._with_closing_tick(arrivals, timeline)
            is_closed = F.coalesce(F.col("closed_at") < current_tick, F.lit(False))
            next_state = self._carry(partials, is_closed, current_tick, watermark)
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.output.upsert(self._metrics(partials.filter(is_closed))),
                lambda: self._carried.write_numbered(next_state, batch_id.number),
            )

    def finish(self) -> None:
        """Flush windows closed by the current tick at end of input. Call again after processing any further input."""
        arrivals = self._carried.read()
        closed_windows = self._metrics(
            self._with_closing_tick(arrivals, self._timetable(arrivals))
        )
        self.output.upsert(
            closed_windows,
            instead_of=self.output.read(arrivals.select(*WINDOW_KEY).dropna()),
        )

    def _timetable(self, arrivals: DataFrame) -> DataFrame:
        """Return a row per ``tick`` with its ``watermark`` and a row per ``window_start`` with its ``closed_at``."""
        window_starts = arrivals.select("window_start").dropna().distinct()
        window_ends = window_starts.withColumn(
            "watermark", add_seconds("window_start", MINUTE)
        )
        watermarks = compute_global_watermarks(arrivals, self._allowance, self._idle)
        # This unpartitioned window processes only two rows per minute, regardless of trip volume.
        closing_tick = F.min("tick").over(Window.orderBy(F.desc("watermark")))
        return watermarks.unionByName(window_ends, allowMissingColumns=True).withColumn(
            "closed_at", closing_tick
        )

    @staticmethod
    def _position(timeline: DataFrame) -> tuple[Column, Column]:
        """Return the current tick and the previous tick's watermark as literals, each null if missing."""
        ticks = timeline.filter("tick is not null").orderBy(F.desc("tick"))
        latest = (
            ticks.select(F.unix_micros("tick"), F.unix_micros("watermark")).take(2)
            + [(None, None)] * 2
        )
        return tuple(
            F.timestamp_micros(F.lit(micros).cast("long"))
            for micros in (latest[0][0], latest[1][1])
        )

    @staticmethod
    def _with_closing_tick(arrivals: DataFrame, timeline: DataFrame) -> DataFrame:
        return arrivals.join(
            timeline.select("window_start", "closed_at"), "window_start", "left"
        )

    @staticmethod
    def _metrics(partials: DataFrame) -> DataFrame:
        on_time_metrics = windows.summarize_partials(
            partials.filter("tick <= closed_at"), [*WINDOW_KEY, "closed_at"]
        )
        return on_time_metrics.withColumn(
            "window_end", add_seconds("window_start", MINUTE)
        )

    def _carry(
        self,
        partials: DataFrame,
        is_closed: Column,
        current_tick: Column,
        watermark: Column,
    ) -> DataFrame:
        """Compact all past ticks into one, whose only active row is a sentinel that preserves the watermark."""
        prev_tick = add_seconds(current_tick, -MINUTE)
        is_current = F.col("tick") == current_tick
        compacted = partials.withColumns(
            {
                "tick": F.when(is_current, current_tick).otherwise(prev_tick),
                "logged_at": F.when(is_current, F.col("logged_at")),
                **{
                    name: F.when(~is_closed, F.col(name))
                    for name in (*WINDOW_KEY, "trips", *MEASURES)
                },
            }
        )
        sentinel = partials.sparkSession.range(1, numPartitions=1).select(
            prev_tick.alias("tick"),
            prev_tick.alias("logged_at"),
            add_seconds(watermark, self._allowance).alias("event_time"),
        )
        return self._merge(
            compacted.unionByName(sentinel.dropna(), allowMissingColumns=True)
        )

    @staticmethod
    def _merge(arrivals: DataFrame) -> DataFrame:
        max_timestamps = [
            F.max(name).alias(name) for name in ("event_time", "logged_at")
        ]
        return windows.merge_partials(
            arrivals, ["log_partition", "tick"], max_timestamps
        )
