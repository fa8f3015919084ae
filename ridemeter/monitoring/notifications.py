"""Group posted alerts and simulate the notifications that an alert router would send.

A closed group opens when one of its alerts starts. It is checked after the group wait and then at
every group interval, and closes when a check finds no firing alerts. Every check time can therefore
be derived from the latest open time, and only the open times depend on earlier state.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.numbers import sum_or_zero
from ridemeter.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, seconds_between
from ridemeter.operators.evaluation import scalar_aggregate
from ridemeter.operators.ordering import with_preceding_aggregates
from ridemeter.sources.scratch import materialize

GROUP_KEY = ("alert_name", "cluster_name", "service")
GAPS_PER_PAGE = 4_096

_MAX_TIME_SENTINEL = 2**62


@dataclass(frozen=True)
class RoutingConfig:
    """Intervals, in seconds, for checking a group and repeating an unchanged group's notification."""

    group_wait: int = 30
    group_interval: int = 5 * MINUTE
    repeat_interval: int = 4 * HOUR

    def __post_init__(self) -> None:
        if self.group_wait < 0 or self.group_interval <= 0 or self.repeat_interval <= 0:
            raise ValueError(
                f"intervals must be positive and the wait not negative: {self}"
            )

    @property
    def checks_per_repeat(self) -> int:
        return -(-self.repeat_interval // self.group_interval)

    def check_time(self, opened_at: Column, check_index: Column) -> Column:
        """Return the time of the check at a zero-based index. Times are epoch microseconds."""
        return (
            opened_at
            + (self.group_wait + check_index * self.group_interval) * MICROS_PER_SECOND
        )

    def first_check_from(self, opened_at: Column, time: Column) -> Column:
        """Return the index of the first check at or after ``time``."""
        interval_micros = self.group_interval * MICROS_PER_SECOND
        elapsed_micros = F.greatest(
            time - opened_at - self.group_wait * MICROS_PER_SECOND, F.lit(0)
        )
        return F.call_function(
            "div", elapsed_micros + (interval_micros - 1), F.lit(interval_micros)
        )


DEFAULT_ROUTING = RoutingConfig()


def merge_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts to one row per alert, with its latest end time and ``post_count``.

    Null labels are replaced with empty strings.
    """
    normalized = posts.fillna("", [*GROUP_KEY, "instance"])
    return normalized.groupBy(*GROUP_KEY, "instance", "starts_at").agg(
        F.max("ends_at").alias("ends_at"), F.count("*").alias("post_count")
    )


def summarize_alert_groups(posts: DataFrame) -> DataFrame:
    """Summarize each group's posts, alerts, open alerts, instances and total firing time."""
    duration = F.greatest(seconds_between("starts_at", "ends_at"), F.lit(0.0))
    per_instance = (
        merge_posts(posts)
        .groupBy(*GROUP_KEY, "instance")
        .agg(
            F.sum("post_count").alias("post_count"),
            F.count("*").alias("alert_count"),
            F.count_if(F.col("ends_at").isNull()).alias("open_count"),
            F.min("starts_at").alias("first_start"),
            F.max("starts_at").alias("last_start"),
            F.sum(duration).alias("firing_seconds"),
        )
    )
    return per_instance.groupBy(*GROUP_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in ("post_count", "alert_count", "open_count")
        ],
        F.array_join(F.sort_array(F.collect_list("instance")), ",").alias("instances"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        sum_or_zero("firing_seconds").alias("firing_seconds"),
    )


def compute_notifications(
    posts: DataFrame,
    routing: RoutingConfig = DEFAULT_ROUTING,
    page_size: int = GAPS_PER_PAGE,
) -> DataFrame:
    """Return the notifications due up to the last post, each with a ``reason``: new, resolved or repeat."""
    spans = (
        merge_posts(posts)
        .select(
            *GROUP_KEY,
            F.unix_micros("starts_at").alias("start"),
            F.coalesce(F.unix_micros("ends_at"), F.lit(_MAX_TIME_SENTINEL)).alias(
                "end"
            ),
        )
        .filter(F.col("end") > F.col("start"))
    )
    # An open event has a null end, so it sorts before the alert that triggered it.
    open_events = _find_group_open_times(spans, routing, page_size).withColumn(
        "start", F.col("opened")
    )
    opened_at = F.col("opened")
    alerts = _with_preceding_span_aggregates(
        spans.unionByName(open_events, allowMissingColumns=True),
        opened=(F.max, opened_at),
    )

    start_check, end_check = (
        routing.first_check_from(opened_at, F.col(bound)) for bound in ("start", "end")
    )
    deltas = [
        F.struct(check.alias("check"), F.lit(delta).alias("step"))
        for check, delta in ((start_check, 1), (end_check, -1))
    ]
    check_window = Window.partitionBy("opened", *GROUP_KEY).orderBy("check")
    changes = (
        alerts.filter(F.col("end").isNotNull() & (start_check < end_check))
        .select(*GROUP_KEY, "opened", F.inline(F.array(*deltas)))
        .groupBy(*GROUP_KEY, "opened", "check")
        .agg(F.sum("step").alias("step"), F.bool_or(F.col("step") > 0).alias("has_new"))
        .withColumns(
            {
                "firing_count": F.sum("step").over(check_window),
                "next_change": F.lead("check").over(check_window),
            }
        )
    )

    check = F.col("check")
    last_received_at = F.unix_micros(scalar_aggregate(posts, F.max("received_at")))
    repeat_until = F.when(
        F.col("firing_count") > 0, F.least("next_change", "too_late") - 1
    ).otherwise(check)
    reason = (
        F.when(F.col("notified") > check, "repeat")
        .when(F.col("has_new"), "new")
        .otherwise("resolved")
    )
    return (
        changes.withColumn(
            "too_late", routing.first_check_from(opened_at, last_received_at + 1)
        )
        .filter(check < F.col("too_late"))
        .withColumn(
            "notified",
            F.explode(
                F.sequence(check, repeat_until, F.lit(routing.checks_per_repeat))
            ),
        )
        .select(
            *GROUP_KEY,
            F.timestamp_micros(routing.check_time(opened_at, F.col("notified"))).alias(
                "notified_at"
            ),
            reason.alias("reason"),
            "firing_count",
        )
    )


def _with_preceding_span_aggregates(spans: DataFrame, **aggregates: tuple) -> DataFrame:
    hour = F.floor(F.col("start") / (HOUR * MICROS_PER_SECOND))
    return with_preceding_aggregates(
        spans, GROUP_KEY, ["start", "end"], hour, aggregates
    )


def _find_group_open_times(
    spans: DataFrame, routing: RoutingConfig, page_size: int
) -> DataFrame:
    """Return each group's open times in the ``opened`` column.

    A group can only close in a gap between its alerts. A gap longer than the time between checks
    always closes it and starts a new *storm*: a session of alerts independent of earlier state.
    Shorter gaps within a storm close the group only if they contain a check, so they must be
    evaluated sequentially. Each iteration processes one page of gaps for all storms in parallel;
    few storms need a second page.
    """
    storm_key = [*GROUP_KEY, "storm"]
    start = F.col("start")
    previous_end = F.col("quiet_from")
    gaps = _with_preceding_span_aggregates(
        spans, quiet_from=(F.max, F.col("end"))
    ).filter(previous_end.isNull() | (previous_end < start))
    max_wait_micros = (
        max(routing.group_wait, routing.group_interval) * MICROS_PER_SECOND
    )
    storm_start = F.when(
        previous_end.isNull() | (start - previous_end >= max_wait_micros), start
    )
    pages = materialize(
        _with_preceding_span_aggregates(
            gaps, storm=(F.max, storm_start), gaps_before=(F.sum, F.lit(1))
        )
        .withColumn("storm", F.coalesce(storm_start, "storm"))
        .groupBy(
            *storm_key,
            F.floor(F.coalesce("gaps_before", F.lit(0)) / page_size).alias("page"),
        )
        .agg(F.sort_array(F.collect_list(F.struct(start, previous_end))).alias("gaps"))
        .withColumn(
            "page", F.row_number().over(Window.partitionBy(*storm_key).orderBy("page"))
        )
    )

    def append_if_reopened(open_times: Column, gap: Column) -> Column:
        opened_at = F.element_at(open_times, -1)
        next_check = routing.check_time(
            opened_at, routing.first_check_from(opened_at, gap["quiet_from"])
        )
        return F.when(
            next_check < gap["start"], F.array_append(open_times, gap["start"])
        ).otherwise(open_times)

    def process_page(page: DataFrame, opened_at: Column) -> DataFrame:
        return page.select(
            *storm_key,
            F.aggregate("gaps", F.array(opened_at), append_if_reopened).alias("times"),
        )

    page_results = [process_page(pages.filter("page = 1"), F.col("storm"))]
    for page_number in range(2, (pages.agg(F.max("page")).first()[0] or 1) + 1):
        page = pages.filter(F.col("page") == page_number).join(
            page_results[-1], storm_key
        )
        page_results.append(materialize(process_page(page, F.element_at("times", -1))))
    return reduce(DataFrame.unionByName, page_results).select(
        *GROUP_KEY, F.explode("times").alias("opened")
    )
