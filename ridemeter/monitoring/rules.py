"""Alert rules and their history of pending, firing and resolved times."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.logic import any_of
from ridemeter.functions.numbers import COMPARISON_DECIMALS
from ridemeter.functions.times import HOUR, add_seconds, interval_index
from ridemeter.monitoring import catalog
from ridemeter.monitoring.series import TICK_SECONDS, Selector
from ridemeter.monitoring.signals import (
    Signal,
    error_share,
    evaluate,
    gauge,
    quantile,
    rate,
)

ALERT_KEY = ("alert_name", "cluster_name", "instance", "pending_at")


@dataclass(frozen=True)
class AlertRule:
    """Fires for an instance once ``compare(signal, threshold)`` has been true for ``hold_seconds``."""

    name: str
    signal: Signal
    compare: Callable[[Column, float], Column]
    threshold: float
    hold_seconds: int
    service: str
    severity: str = "warning"


def _build_target_down_rule(
    name: str, job: str, hold_seconds: int, service: str
) -> AlertRule:
    return AlertRule(
        name,
        gauge(Selector(catalog.UP, job)),
        operator.eq,
        0,
        hold_seconds,
        service,
        "critical",
    )


TARGET_DOWN_RULES = (
    _build_target_down_rule("APIDown", catalog.API_JOB, 30, "api"),
    _build_target_down_rule("KafkaDown", catalog.BROKER_JOB, 30, "kafka"),
    _build_target_down_rule(
        "FlinkJobManagerDown", catalog.JOB_MANAGER_JOB, 60, "flink"
    ),
    _build_target_down_rule(
        "FlinkTaskManagerDown", catalog.TASK_MANAGER_JOB, 60, "flink"
    ),
)
DEFAULT_RULES = (
    *TARGET_DOWN_RULES,
    AlertRule(
        "HighConsumerLag",
        gauge(catalog.TRIP_TOPIC_LAG),
        operator.gt,
        1000,
        120,
        "kafka",
    ),
    AlertRule(
        "LowThroughput",
        rate(catalog.TRIP_MESSAGES_TOTAL),
        operator.lt,
        1,
        300,
        "pipeline",
    ),
    AlertRule(
        "APIHighLatency",
        quantile(catalog.API_DURATIONS, "p95"),
        operator.gt,
        1,
        180,
        "api",
    ),
    AlertRule(
        "HighErrorRate", error_share(catalog.API_REQUESTS), operator.gt, 0.1, 120, "api"
    ),
)


def override_default_rules(
    thresholds: Mapping[str, float], hold_durations: Mapping[str, int]
) -> list[AlertRule]:
    """Return the default rules with thresholds and hold durations overridden by rule name."""
    if unknown := {*thresholds, *hold_durations} - {
        rule.name for rule in DEFAULT_RULES
    }:
        raise ValueError(f"unknown alert rules: {', '.join(sorted(unknown))}")
    return [
        replace(
            rule,
            threshold=thresholds.get(rule.name, rule.threshold),
            hold_seconds=hold_durations.get(rule.name, rule.hold_seconds),
        )
        for rule in DEFAULT_RULES
    ]


def compute_alert_history(
    samples: DataFrame, rules: Sequence[AlertRule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row per run of consecutive ticks that met a rule's condition long enough to fire."""

    def get_rule_attribute(attribute: str) -> Column:
        return F.get(F.lit([getattr(rule, attribute) for rule in rules]), "signal_no")

    value = F.round("value", COMPARISON_DECIMALS)
    condition_met = any_of(
        (F.col("signal_no") == i) & rule.compare(value, rule.threshold)
        for i, rule in enumerate(rules)
    )
    keys = ["signal_no", "cluster_name", "instance"]
    ticks = (
        evaluate(samples, [rule.signal for rule in rules])
        .filter(condition_met)
        .select(*keys, F.col("tick").alias("first"), F.col("tick").alias("last"))
        .distinct()
    )
    # Merge runs within each hour first, so a months-long alert's ticks are never all sorted in one task.
    runs = _merge_adjacent_runs(
        _merge_adjacent_runs(
            ticks.withColumn("hour", interval_index("first", HOUR)), ["hour", *keys]
        ),
        keys,
    )
    firing_at = add_seconds("first", get_rule_attribute("hold_seconds"))
    return runs.filter(firing_at <= F.col("last")).select(
        get_rule_attribute("name").alias("alert_name"),
        "cluster_name",
        "instance",
        F.col("first").alias("pending_at"),
        firing_at.alias("firing_at"),
        add_seconds("last", TICK_SECONDS).alias("resolved_at"),
        get_rule_attribute("severity").alias("severity"),
    )


def to_alert_posts(
    history: DataFrame, as_of: Column, rules: Sequence[AlertRule] = DEFAULT_RULES
) -> DataFrame:
    """Convert an alert history to the router's input schema, using the state known at ``as_of``."""
    service = F.coalesce(
        *[F.when(F.col("alert_name") == rule.name, rule.service) for rule in rules]
    )
    received_at = F.col("received_at")
    return (
        history.withColumn("received_at", as_of)
        .filter(F.col("firing_at") <= received_at)
        .select(
            "alert_name",
            "cluster_name",
            service.alias("service"),
            "severity",
            "instance",
            F.col("firing_at").alias("starts_at"),
            F.when(F.col("resolved_at") <= received_at, F.col("resolved_at")).alias(
                "ends_at"
            ),
            received_at,
        )
    )


def _merge_adjacent_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent runs of ticks, each spanning ``first`` to ``last``. Input runs must not overlap."""
    window = Window.partitionBy(*keys).orderBy("first")
    is_adjacent = add_seconds(F.lag("last").over(window), TICK_SECONDS).eqNullSafe(
        F.col("first")
    )
    return (
        runs.withColumn("starts_anew", ~is_adjacent)
        .withColumn("run", F.count_if("starts_anew").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
