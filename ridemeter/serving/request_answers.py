"""Point-in-time responses to timeline and ranking requests, using the store's state at request time.

The *history* has one typed row per window write, with null metrics if the value could not be decoded.
A request log is processed in three steps: find each request's candidate windows, look up each
window's latest write as of the request time, then roll up and order the results. No step joins a
request to more than the windows it could return.
"""

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.numbers import COMPARISON_DECIMALS
from ridemeter.functions.text import format_failed_checks, is_full_match
from ridemeter.functions.times import DAY, HOUR, MINUTE, interval_index
from ridemeter.metrics.windows import METRICS, WINDOW_KEY, WINDOW_SIZES
from ridemeter.operators.evaluation import scalar_aggregate
from ridemeter.operators.joins import salted_join
from ridemeter.operators.ordering import last_per_key, with_preceding_aggregates
from ridemeter.serving import lookups
from ridemeter.serving.lookups import (
    ROLLUP_METRICS,
    RANKING_METRICS,
    STORED_WINDOW_SIZE,
)
from ridemeter.serving.request_log import (
    TIMELINE_PATH,
    TOP_REGIONS_PATH,
    extract_query_parameter,
    extract_request_path,
)
from ridemeter.serving.store import filter_window_writes, with_decoded_value
from ridemeter.serving.stored_windows import StoredWindows
from ridemeter.sources.scratch import materialize

SERVED_WINDOWS = {size: WINDOW_SIZES[size] for size in (STORED_WINDOW_SIZE, "5m", "1h")}
DEFAULT_LIMIT = 10
DEFAULT_HOURS = 1

_REQUEST_COLUMNS = ("request_id", "seconds", "metric", "limit")
_RESPONSE_COLUMNS = ("position", *WINDOW_KEY, *ROLLUP_METRICS)
# Each request can fan out to thousands of rows, so keep salt buckets small to limit skew on hot join keys.
_REQUESTS_PER_SALT_BUCKET = 1_000


def decode_write_history(writes: DataFrame) -> DataFrame:
    """Decode a write log into one typed row per window write."""
    decoded = with_decoded_value(filter_window_writes(writes))
    return decoded.select(
        *WINDOW_KEY, "written_at", "write_id", *[f"value.{name}" for name in METRICS]
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse and deduplicate timeline and ranking requests, listing invalid parameter names in ``refused``.

    Timeline requests have a ``region_id`` and ``hours``; ranking requests have a ``metric`` and a ``limit``.
    """
    is_ranking = extract_request_path() == TOP_REGIONS_PATH
    raw_params = requests.filter(
        is_ranking
        | is_full_match(extract_request_path(), rf"{TIMELINE_PATH}\d{{1,10}}")
    ).select(
        "request_id",
        "requested_at",
        F.substring_index(extract_request_path(), "/", -1)
        .try_cast("long")
        .alias("region_id"),
        extract_query_parameter("window", STORED_WINDOW_SIZE).alias("window"),
        F.when(~is_ranking, extract_query_parameter("hours", str(DEFAULT_HOURS))).alias(
            "hours"
        ),
        F.when(is_ranking, extract_query_parameter("metric", RANKING_METRICS[0])).alias(
            "metric"
        ),
        F.when(is_ranking, extract_query_parameter("limit", str(DEFAULT_LIMIT))).alias(
            "limit"
        ),
    )
    int_pattern = r"\d{1,4}"
    patterns = {
        "hours": int_pattern,
        "limit": int_pattern,
        "metric": "|".join(RANKING_METRICS),
        "window": "|".join(SERVED_WINDOWS),
    }
    checks = {
        name: F.col(name).isNull() | is_full_match(F.col(name), pattern)
        for name, pattern in patterns.items()
    }
    parsed_columns = {
        "refused": format_failed_checks(checks),
        "seconds": F.coalesce(
            *[
                F.when(F.col("window") == size, seconds)
                for size, seconds in SERVED_WINDOWS.items()
            ]
        ),
        "hours": F.col("hours").try_cast("int"),
        "limit": F.col("limit").try_cast("int"),
    }
    return raw_params.withColumns(parsed_columns).drop("window").distinct()


def build_responses(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the response windows for valid parsed requests, keyed by ``request_id`` and ``position``.

    Both inputs should already be materialized.
    """
    rollups = materialize(_build_rollup_windows(history))
    timelines = requests.filter("metric is null")
    rankings = requests.filter("metric is not null").drop("region_id")
    probes = materialize(
        _build_timeline_lookups(timelines, rollups).unionByName(
            _build_ranking_lookups(rankings, rollups)
        )
    )
    visible_writes = _join_writes_as_of(probes, history).filter(
        "trip_count is not null"
    )
    windows = lookups.roll_up_windows(
        visible_writes, F.col("seconds"), _REQUEST_COLUMNS
    ).repartition("request_id")
    # Rankings keep only the latest window per region; timelines keep every window.
    with_dedup_key = windows.withColumn(
        "kept_apart", F.when(F.col("metric").isNull(), F.col("window_start"))
    )
    deduplicated = last_per_key(
        with_dedup_key, ["request_id", "region_id", "kept_apart"], ["window_start"]
    )
    return _assign_positions(deduplicated).select("request_id", *_RESPONSE_COLUMNS)


def build_single_response(
    history: StoredWindows,
    region_id: int | None = None,
    window: str = STORED_WINDOW_SIZE,
    hours: int = DEFAULT_HOURS,
    metric: str = RANKING_METRICS[0],
    limit: int = DEFAULT_LIMIT,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the timeline for ``region_id``, reading only the data it needs, or the ranking if no region is given."""
    lookups.validate_ranking_metrics([metric])
    if window not in SERVED_WINDOWS or hours < 0 or limit < 0:
        raise ValueError(
            f"window must be one of {', '.join(SERVED_WINDOWS)}, and hours and limit at least 0"
        )
    seconds = SERVED_WINDOWS[window]
    as_of = as_of or datetime.now(UTC)
    snapshot = history.written_by(as_of)
    if region_id is None:
        windows = lookups.get_latest_rollups(snapshot, seconds).withColumns(
            {"metric": F.lit(metric), "limit": F.lit(limit)}
        )
    else:
        range_end = math.ceil(as_of.timestamp() / seconds) * seconds
        entries = (
            snapshot.of_region(region_id)
            .between(range_end - hours * HOUR, range_end)
            .entries()
        )
        windows = lookups.roll_up_windows(entries, seconds).withColumns(
            {"metric": F.lit(None), "limit": F.lit(None)}
        )
    return _assign_positions(windows.withColumn("request_id", F.lit(0))).select(
        *_RESPONSE_COLUMNS
    )


def _build_write_struct() -> Column:
    return F.struct("written_at", "write_id", *ROLLUP_METRICS)


def _build_rollup_windows(history: DataFrame) -> DataFrame:
    """Group stored windows into tumbling rollup windows of each served size.

    ``members`` holds at most one stored window per second of the rollup. A rollup has no entry
    before ``since`` and always has a readable entry from ``settled`` onward.
    """
    last_write = F.max(_build_write_struct())
    always_readable_from = (
        F.when(F.count("trip_count") == F.count("*"), F.min("written_at"))
        .when(last_write["trip_count"].isNotNull(), last_write["written_at"])
        .alias("settled")
    )
    return (
        history.groupBy(*WINDOW_KEY)
        .agg(
            F.min("written_at").alias("first_written"),
            always_readable_from,
            last_write.alias("last"),
        )
        .withColumn("seconds", F.explode(F.lit(list(SERVED_WINDOWS.values()))))
        .groupBy(
            "seconds",
            "region_id",
            interval_index("window_start", F.col("seconds")).alias("span"),
        )
        .agg(
            F.min("first_written").alias("since"),
            F.min("settled").alias("settled"),
            F.collect_list(F.struct("window_start", "first_written", "last")).alias(
                "members"
            ),
        )
    )


def _build_timeline_lookups(requests: DataFrame, rollups: DataFrame) -> DataFrame:
    """Join each request to the stored windows in its time range, using hourly buckets for the range join."""
    seconds = F.col("seconds")
    window_start = F.unix_seconds("window_start")
    range_end = (
        interval_index(F.timestamp_micros(F.unix_micros("requested_at") - 1), seconds)
        + 1
    ) * seconds
    range_start = range_end - F.col("hours") * HOUR
    request_buckets = requests.withColumn(
        "span",
        F.explode(F.sequence(F.floor(range_start / HOUR), F.floor(range_end / HOUR))),
    )
    hourly_rollups = rollups.filter(seconds == HOUR).select(
        "region_id", "span", "members"
    )
    joined = salted_join(
        request_buckets,
        hourly_rollups,
        ["region_id", "span"],
        ["request_id"],
        _REQUESTS_PER_SALT_BUCKET,
    )
    return _explode_members(
        joined, (window_start >= range_start) & (window_start < range_end)
    )


def _build_ranking_lookups(requests: DataFrame, rollups: DataFrame) -> DataFrame:
    """Join each request to the members of every rollup that could be its region's latest at request time.

    A rollup stops being a candidate at the earliest ``settled`` time of any later rollup. The range
    join uses time buckets of the rollup's size, generated only for days that have requests.
    """
    seconds, day = F.col("seconds"), F.col("day")
    candidates = with_preceding_aggregates(
        rollups.withColumn("age", -F.col("span")),
        keys=["seconds", "region_id"],
        order=["age"],
        block=F.floor(F.col("age") * seconds / DAY),
        aggregates={"until": (F.min, F.col("settled"))},
    ).filter("until is null or since < until")

    def to_bucket(timestamp_col: str) -> Column:
        return interval_index(timestamp_col, seconds)

    first_day = interval_index("since", DAY)
    last_day = interval_index("until", DAY)
    request_days = F.filter(
        "busy_days", lambda d: (d >= first_day) & F.coalesce(d <= last_day, F.lit(True))
    )
    buckets_per_day = F.floor(DAY / seconds)
    buckets = F.sequence(
        F.greatest(to_bucket("since"), day * buckets_per_day),
        F.least(to_bucket("until"), (day + 1) * buckets_per_day - 1),
    )
    rollup_buckets = (
        candidates.withColumn(
            "busy_days",
            scalar_aggregate(
                requests, F.collect_set(interval_index("requested_at", DAY))
            ),
        )
        .withColumn(
            "day",
            F.explode(
                F.when(first_day == last_day, F.array(first_day)).otherwise(
                    request_days
                )
            ),
        )
        .select(
            "seconds", F.explode(buckets).alias("slot"), "region_id", "until", "members"
        )
    )
    request_buckets = requests.withColumn("slot", to_bucket("requested_at"))
    joined = salted_join(
        request_buckets,
        rollup_buckets,
        ["seconds", "slot"],
        ["request_id"],
        _REQUESTS_PER_SALT_BUCKET,
    )
    return _explode_members(
        joined.filter("until is null or requested_at < until"), F.lit(True)
    )


def _explode_members(joined: DataFrame, predicate: Column) -> DataFrame:
    members = joined.select("*", F.inline("members")).filter(
        predicate & (F.col("first_written") <= F.col("requested_at"))
    )
    return members.select(
        *_REQUEST_COLUMNS, *WINDOW_KEY, F.col("requested_at").alias("at"), "last"
    )


def _join_writes_as_of(probes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the metrics for each probe (a request-window pair) as of its request time.

    Most probes come after the window's last write and use it directly; only the rest need an as-of join.
    """
    is_last_write_visible = F.col("last.written_at") <= F.col("at")
    early_probes = probes.filter(~is_last_write_visible).drop("last")
    matching_history = history.join(
        early_probes.select(*WINDOW_KEY).distinct(), list(WINDOW_KEY), "left_semi"
    )
    writes = matching_history.select(
        *WINDOW_KEY,
        F.col("written_at").alias("at"),
        _build_write_struct().alias("write"),
    )
    # Writes have a null request_id, so they sort before probes with the same timestamp.
    as_of_matches = with_preceding_aggregates(
        early_probes.unionByName(writes, allowMissingColumns=True),
        keys=WINDOW_KEY,
        order=["at", "request_id"],
        block=interval_index("at", 10 * MINUTE),
        aggregates={"last": (F.max, F.col("write"))},
    ).filter("request_id is not null")
    visible_writes = probes.filter(is_last_write_visible).unionByName(
        as_of_matches.select(*probes.columns)
    )
    return visible_writes.select(
        *_REQUEST_COLUMNS, *WINDOW_KEY, *[f"last.{name}" for name in ROLLUP_METRICS]
    )


def _assign_positions(windows: DataFrame) -> DataFrame:
    """Number timeline rows chronologically and ranking rows by descending metric, applying each ranking's limit."""
    metric_value = F.coalesce(
        *[F.when(F.col("metric") == name, F.col(name)) for name in RANKING_METRICS]
    )
    window_spec = Window.partitionBy("request_id").orderBy(
        F.round(metric_value, COMPARISON_DECIMALS).desc(), *WINDOW_KEY
    )
    return windows.withColumn("position", F.row_number().over(window_spec)).filter(
        "`limit` is null or position <= `limit`"
    )
