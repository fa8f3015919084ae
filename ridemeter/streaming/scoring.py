"""Score streaming windows for anomalies against each region's learned baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.functions.times import DAY, add_seconds
from ridemeter.ingest.validation import filter_valid_trips
from ridemeter.metrics.lateness import ALLOWED_LATENESS
from ridemeter.metrics.windows import WINDOW_KEY
from ridemeter.models import window_patterns
from ridemeter.operators.evaluation import scalar_aggregate
from ridemeter.operators.ordering import last_per_key
from ridemeter.serving.store import open_window_table
from ridemeter.sources.runs import RunStore
from ridemeter.sources.scratch import materialized
from ridemeter.streaming.runtime import BatchId, StreamJob

_SCHEMA = (
    "region_id bigint, window_start timestamp, window_end timestamp, trip_count bigint, avg_fare double, "
    "avg_duration double, expected_trips double, score double, is_anomaly boolean, is_open boolean, "
    "in_training_period boolean"
)


class AnomalyScoringJob(StreamJob):
    """Score each window on every update, along with empty windows for the regions in the model.

    The latest window is marked ``is_open`` and can be flagged for high volume, but not low volume.
    It is rescored for both once a later window starts. If all regions stop sending trips, their empty
    windows are filled in when trips resume, unless the gap exceeds ``max_outage`` seconds. The saved
    model is reloaded for every batch, so a new one takes effect without a restart.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        state_dir: str,
        model: str,
        max_outage: int = 7 * DAY,
    ):
        super().__init__(open_window_table(spark, output_path, _SCHEMA), state_dir)
        self._model = RunStore(spark, model)
        self._longest_outage = max_outage
        self._open = RunStore(
            spark, f"{state_dir}/open_windows", window_patterns.SUMMARY_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        trips = filter_valid_trips(stream).withWatermark(
            "event_time", f"{ALLOWED_LATENESS} seconds"
        )
        return window_patterns.summarize_windows(trips)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        model = self._model.read()
        prev_open = self._open.read(batch_id.number - 1)
        window_start = F.col("window_start")
        with materialized(batch_df) as updates:
            if updates.isEmpty():
                self._open.write_numbered(prev_open, batch_id.number)
                return
            summaries = last_per_key(
                prev_open.unionByName(updates), WINDOW_KEY, ["trip_count"]
            )
            is_open = window_start == scalar_aggregate(summaries, F.max(window_start))
            # Empty windows up to the previously open window have already been written.
            is_correction = F.coalesce(
                window_start < scalar_aggregate(prev_open, F.max(window_start)),
                F.lit(False),
            )
            gap_filled = window_patterns.with_empty_windows(
                summaries.filter(~is_correction), model, self._longest_outage
            )
            windows_to_score = gap_filled.unionByName(
                summaries.filter(is_correction)
            ).withColumns(
                {
                    "window_end": add_seconds(
                        window_start, window_patterns.WINDOW_SECONDS
                    ),
                    "is_open": is_open,
                }
            )
            self.output.upsert(window_patterns.score_windows(windows_to_score, model))
            self._open.write_numbered(summaries.filter(is_open), batch_id.number)
