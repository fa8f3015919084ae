"""Streaming monitoring jobs: topic inactivity alerts, target-down alerts, and message totals.

These jobs expect input in event-time order. Each persists one small state row per key and prepends
it to the next micro-batch, which is then processed with the regular distributed operators.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.functions.logic import any_of
from ridemeter.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    interval_index,
    seconds_between,
)
from ridemeter.monitoring import catalog, series
from ridemeter.monitoring.rules import TARGET_DOWN_RULES, AlertRule
from ridemeter.monitoring.series import SERIES, TARGET
from ridemeter.operators.evaluation import run_concurrently
from ridemeter.operators.ordering import last_per_key, with_preceding_aggregates
from ridemeter.sources.keyed import KeyedTable
from ridemeter.sources.layout import PartitionLayout
from ridemeter.sources.runs import RunStore
from ridemeter.sources.scratch import materialized
from ridemeter.streaming.runtime import AppendOnlyTable, BatchId, StreamJob


class SilenceAlertJob(StreamJob):
    """Records each gap between messages longer than ``seconds``, for the whole topic and per key."""

    def __init__(
        self,
        spark: SparkSession,
        target_path: str,
        state_path: str,
        seconds: int = 5 * MINUTE,
    ):
        self._seconds = seconds
        schema = "scope string, silent_from timestamp, silent_until timestamp, silent_seconds double"
        super().__init__(AppendOnlyTable(spark, target_path, schema), state_path)
        self._last_heard = RunStore(
            spark, f"{state_path}/last_heard", "scope string, last timestamp"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("message_key", "logged_at")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        # A gap over the threshold cannot fit in a threshold-sized bucket, so only each bucket's min and max times matter.
        scopes = F.array(F.lit("all"), F.concat(F.lit("key:"), "message_key"))
        spans_df = (
            batch_df.select(F.explode(scopes).alias("scope"), "logged_at")
            .filter("scope is not null")
            .groupBy("scope", interval_index("logged_at", self._seconds))
            .agg(F.min("logged_at").alias("first"), F.max("logged_at").alias("last"))
            .select("scope", "first", "last")
            .unionByName(
                self._last_heard.read(batch_id.number - 1), allowMissingColumns=True
            )
        )
        with materialized(spans_df) as spans_df:
            aggregates = {"silent_from": (F.max, F.col("last"))}
            gaps_df = (
                with_preceding_aggregates(
                    spans_df,
                    ["scope"],
                    ["first"],
                    interval_index("first", DAY),
                    aggregates,
                )
                .filter(add_seconds("silent_from", self._seconds) < F.col("first"))
                .select("scope", "silent_from", F.col("first").alias("silent_until"))
                .withColumn(
                    "silent_seconds", seconds_between("silent_from", "silent_until")
                )
            )
            last_seen_df = spans_df.groupBy("scope").agg(F.max("last").alias("last"))
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.output.append(gaps_df, batch_id),
                lambda: self._last_heard.write_numbered(last_seen_df, batch_id.number),
            )


class TargetDownJob(StreamJob):
    """Fires an alert when a target's samples stay at zero for its rule's hold time, and resolves it on recovery.

    The state for an ongoing outage holds at most three samples: the first, the one that fired the
    alert, and the latest. The latest may still be superseded by a greater value with the same timestamp.
    """

    _KEY = ("alert_name", "cluster_name", "instance", "down_at")
    _SCHEMA = (
        "alert_name string, cluster_name string, instance string, "
        "down_at timestamp, firing_at timestamp, resolved_at timestamp"
    )
    _CARRIED = (
        "cluster_name string, job string, instance string, newest_at timestamp, newest_value double, "
        "down_at timestamp, firing_at timestamp, resolved_at timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        target_path: str,
        state_path: str,
        rules: Sequence[AlertRule] = TARGET_DOWN_RULES,
    ):
        self._rules = rules
        super().__init__(
            KeyedTable(
                spark,
                target_path,
                self._SCHEMA,
                self._KEY,
                PartitionLayout("down_at", self._KEY),
            ),
            state_path,
        )
        self._carried = RunStore(spark, f"{state_path}/targets", self._CARRIED)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            any_of(rule.signal.selector.matches() for rule in self._rules)
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        state_df = self._carried.read(batch_id.number - 1)
        sampled_at = F.col("sampled_at")
        restored_samples_df = state_df.withColumn(
            "sampled_at",
            F.explode(F.array_compact(F.array("down_at", "firing_at", "newest_at"))),
        ).withColumn(
            "sample_value",
            F.when(sampled_at == F.col("newest_at"), F.col("newest_value")).otherwise(
                0.0
            ),
        )
        new_samples_df = batch_df.join(state_df, list(TARGET), "left").filter(
            "newest_at is null or sampled_at >= newest_at"
        )
        samples_df = series.readings(
            new_samples_df.unionByName(restored_samples_df, allowMissingColumns=True),
            TARGET,
        )
        with materialized(series.with_previous_value(samples_df, TARGET)) as lagged_df:
            with materialized(self._stretches(lagged_df)) as periods_df:
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: self.output.upsert(
                        self._as_alerts(periods_df),
                        instead_of=self._as_alerts(state_df),
                    ),
                    lambda: self._carried.write_numbered(
                        last_per_key(periods_df, TARGET, ["newest_at"]), batch_id.number
                    ),
                )

    def _stretches(self, lagged_df: DataFrame) -> DataFrame:
        """Aggregate to one row per outage, including its recovery sample, and one per target for all other samples."""
        sampled_at = F.col("sampled_at")
        is_down = F.col("value") == 0
        was_down = F.col("previous_value").eqNullSafe(0.0)
        outage_start = F.when(is_down & ~was_down, sampled_at)
        is_firing = is_down & (
            sampled_at >= add_seconds("down_at", self._of_rule("hold_seconds"))
        )
        return (
            with_preceding_aggregates(
                lagged_df,
                TARGET,
                ["sampled_at"],
                interval_index(sampled_at, HOUR),
                {"down_at": (F.max, outage_start)},
            )
            .withColumn(
                "down_at", F.when(was_down, F.col("down_at")).otherwise(outage_start)
            )
            .groupBy(*TARGET, "down_at")
            .agg(
                F.max(sampled_at).alias("newest_at"),
                F.max_by("value", sampled_at).alias("newest_value"),
                F.min(F.when(is_firing, sampled_at)).alias("firing_at"),
                F.min(F.when(was_down & ~is_down, sampled_at)).alias("resolved_at"),
            )
        )

    def _as_alerts(self, periods_df: DataFrame) -> DataFrame:
        alerts_df = periods_df.filter("firing_at is not null").withColumn(
            "alert_name", self._of_rule("name")
        )
        return alerts_df.select(*self._KEY, "firing_at", "resolved_at")

    def _of_rule(self, attribute: str) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("job") == r.signal.selector.job, getattr(r, attribute))
                for r in self._rules
            ]
        )


class MessageTotalsJob(StreamJob):
    """Counts messages per cluster and minute from a broker counter that may reset.

    A series' latest reading may be superseded by a greater value with the same timestamp, in which case
    its increase is corrected. Totals store their batch number so that a replay can ignore its own writes.
    """

    _KEY = ("cluster_name", "minute_start")
    _CARRIED = (
        "metric_name string, cluster_name string, job string, instance string, "
        "label_set array<struct<key string, value string>>, sampled_at timestamp, value double, previous_value double"
    )

    def __init__(
        self,
        spark: SparkSession,
        target_path: str,
        state_path: str,
        counter: series.Selector = catalog.TRIP_MESSAGES_IN,
    ):
        self._counter = counter
        schema = "cluster_name string, minute_start timestamp, event_count double, batch bigint"
        super().__init__(
            KeyedTable(
                spark,
                target_path,
                schema,
                self._KEY,
                PartitionLayout("minute_start", self._KEY),
            ),
            state_path,
        )
        self._carried = RunStore(spark, f"{state_path}/last_readings", self._CARRIED)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(self._counter.matches())

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        state_df = self._carried.read(batch_id.number - 1)
        previous_readings_df = state_df.select(
            *SERIES, F.struct("sampled_at", "value", "previous_value").alias("anchor")
        )
        readings_df = (
            series.readings(batch_df)
            .unionByName(state_df.drop("previous_value"))
            .join(previous_readings_df, list(SERIES), "left")
            .filter("anchor is null or sampled_at >= anchor.sampled_at")
            .groupBy(*SERIES, "sampled_at", "anchor")
            .agg(F.max("value").alias("value"))
            .transform(series.with_previous_value)
            .withColumn(
                "previous_value", F.coalesce("previous_value", "anchor.previous_value")
            )
            .select(
                *state_df.columns,
                F.expr(
                    "if(sampled_at = anchor.sampled_at, anchor.value, null) as counted"
                ),
            )
        )
        with materialized(readings_df) as readings_df:
            deltas_df = self._changes(readings_df)
            existing_df = self.output.read(
                deltas_df.select(*self._KEY), where=F.col("batch") < batch_id.number
            ).drop("batch")
            totals_df = (
                existing_df.unionByName(deltas_df)
                .groupBy(*self._KEY)
                .agg(F.sum("event_count").alias("event_count"))
            )
            latest_readings_df = last_per_key(
                readings_df.drop("counted"), SERIES, ["sampled_at"]
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.output.upsert(
                    totals_df.withColumn("batch", F.lit(batch_id.number))
                ),
                lambda: self._carried.write_numbered(
                    latest_readings_df, batch_id.number
                ),
            )

    def result(self) -> DataFrame:
        """Return the stored per-minute counts with a ``running_total`` per cluster."""
        event_count = F.col("event_count")
        day_bucket = interval_index("minute_start", DAY)
        totals_df = self.output.read()
        cumulative_df = with_preceding_aggregates(
            totals_df,
            ["cluster_name"],
            ["minute_start"],
            day_bucket,
            {"before": (F.sum, event_count)},
        )
        return cumulative_df.select(
            *self._KEY,
            event_count,
            (F.coalesce("before", F.lit(0.0)) + event_count).alias("running_total"),
        )

    @staticmethod
    def _changes(lagged_df: DataFrame) -> DataFrame:
        """Return each reading's delta to its minute's total, excluding any increase already ``counted``."""
        increase, counted_increase = (
            series.rise(F.col("previous_value"), F.col(name))
            for name in ("value", "counted")
        )
        return lagged_df.filter(
            "previous_value is not null and value is distinct from counted"
        ).select(
            "cluster_name",
            floor_time("sampled_at", MINUTE).alias("minute_start"),
            (increase - F.coalesce(counted_increase, F.lit(0.0))).alias("event_count"),
        )
