"""CLI commands. Each takes data locations and settings, and runs one job or lookup.

A *topic* is a directory or ``kafka://host:port/name``. Other inputs are Parquet files or directories
with a feed's schema, or tables written by these jobs. Lookups read a store, its write log, or any
typed table of per-minute metrics.
"""

import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridemeter.ingest import replay
from ridemeter.ingest.dead_letters import format_previews
from ridemeter.jobs import (
    csv_publishing,
    end_to_end,
    monitoring,
    redrive,
    request_serving,
    store_upkeep,
    training,
    trip_archive,
    trips,
)
from ridemeter.monitoring.notifications import DEFAULT_ROUTING, RoutingConfig
from ridemeter.plans.catalog import named_plans
from ridemeter.serving import lookups, request_answers
from ridemeter.serving.lookups import STORED_WINDOW_SIZE
from ridemeter.serving.store import TTL_SECONDS, MetricsStore
from ridemeter.serving.stored_windows import StoredWindows
from ridemeter.sources.csv_files import read_csv_lines
from ridemeter.sources.feeds import read_feed, stream_feed
from ridemeter.sources.runs import RunStore
from ridemeter.sources.topics import open_topic
from ridemeter.streaming import (
    deduplication,
    exact_lateness,
    live_views,
    scoring,
    shared_watermark,
    watchers,
)
from ridemeter.streaming.runtime import await_all
from ridemeter.streaming.trip_metrics import run_trip_metrics

COMMANDS: list[Callable] = []

# View name -> (job class, input feed), for streaming jobs that need only a target and a state directory.
_LIVE_VIEWS = {
    "first-copies": (deduplication.TripDeduplicationJob, "trip_events"),
    "region-latest": (live_views.RegionLatestJob, "trip_events"),
    "sliding-trends": (live_views.SlidingTrendsJob, "trip_events"),
    "upload-totals": (live_views.UploadTotalsJob, "trip_batches"),
    "silences": (watchers.SilenceAlertJob, "trip_messages"),
    "targets-down": (watchers.TargetDownJob, "metric_samples"),
    "message-totals": (watchers.MessageTotalsJob, "metric_samples"),
}


def command(function: Callable) -> Callable:
    """Register a function as a CLI command."""
    COMMANDS.append(function)
    return function


@command
def sample_trips(
    spark: SparkSession, target: str, rows: int = 300, seed: int = 42
) -> dict:
    """Write a reproducible set of synthetic trips as CSV for load testing."""
    return trips.write_sample_trips(spark, rows, seed, target)


@command
def export_trips(spark: SparkSession, events: str, target: str) -> None:
    """Export valid typed trips as CSV, overwriting TARGET."""
    trips.export_trips(read_feed(spark, "trip_events", events), target)


@command
def publish_trips(spark: SparkSession, events: str, topic: str) -> None:
    """Publish the valid typed trips as JSON messages keyed by region."""
    trips.publish_trips(
        read_feed(spark, "trip_events", events), open_topic(spark, topic)
    )


@command
def replay_csv(
    spark: SparkSession, source: str, topic: str, reports: str, limit: int | None = None
) -> dict:
    """Publish CSV files in event-time order. LIMIT keeps only each file's earliest events."""
    return csv_publishing.replay_csv(
        read_csv_lines(spark, source), open_topic(spark, topic), reports, limit
    ).figures()


@command
def bulk_publish(
    spark: SparkSession, source: str, topic: str, reports: str, limit: int | None = None
) -> dict:
    """Publish CSV files in bulk. LIMIT keeps only each file's first lines."""
    lines = read_csv_lines(spark, source)
    return csv_publishing.bulk_publish_csv(
        lines, open_topic(spark, topic), reports, limit
    ).figures()


@command
def schedule_replay(
    spark: SparkSession, events: str, target: str, speed: float = 1.0
) -> None:
    """Write a schedule for replaying typed trips at SPEED times the original rate."""
    _write_run(
        replay.build_replay_schedule(read_feed(spark, "trip_events", events), speed),
        target,
    )


@command
def archive_trips(
    spark: SparkSession,
    target: str,
    rejects: str,
    events: str | None = None,
    topic: str | None = None,
    csv: str | None = None,
    submissions: str | None = None,
    batches: str | None = None,
) -> None:
    """Load any of the five trip feeds into the long-term archive of valid, deduplicated trips."""
    typed_paths = {"events": events, "submissions": submissions, "batches": batches}
    feeds = {
        source: read_feed(spark, trip_archive.SOURCES[source], path)
        for source, path in typed_paths.items()
        if path
    }
    if topic:
        feeds["messages"] = open_topic(spark, topic).read()
    if csv:
        feeds["csv"] = read_csv_lines(spark, csv)
    trip_archive.archive_trips(feeds, target, rejects)


@command
def stream_metrics(
    spark: SparkSession,
    topic: str,
    store: str,
    dead_letters: str,
    state: str,
    every: int | None = None,
) -> None:
    """Run the main streaming job until the topic is drained, or indefinitely at a trigger interval of EVERY seconds."""
    run_trip_metrics(spark, topic, store, dead_letters, state, every)


@command
def stream_view(
    spark: SparkSession,
    view: str,
    source: str,
    target: str,
    state: str,
    every: int | None = None,
) -> None:
    """Maintain a live table by streaming from a directory of Parquet files.

    VIEW is first-copies, region-latest, sliding-trends, upload-totals, silences, targets-down or message-totals.
    """
    job_cls, feed = _resolve_choice(_LIVE_VIEWS, view)
    await_all(
        job_cls(spark, target, state).start(stream_feed(spark, feed, source), every)
    )


@command
def stream_drop_late(
    spark: SparkSession, events: str, target: str, state: str, every: int | None = None
) -> DataFrame:
    """Stream per-minute metrics with a per-record watermark, and count the dropped late trips."""
    job = exact_lateness.DropLateJob(spark, target, state)
    await_all(job.start(stream_feed(spark, "trip_events", events), every))
    return job.progress()


@command
def stream_closed_windows(
    spark: SparkSession, events: str, store: str, state: str, every: int | None = None
) -> None:
    """Stream per-minute metrics with a topic-wide watermark that idle log partitions don't stall."""
    job = shared_watermark.SharedWatermarkJob(spark, store, state)
    await_all(job.start(stream_feed(spark, "trip_events", events), every))
    job.finish()


@command
def stream_scores(
    spark: SparkSession,
    events: str,
    model: str,
    target: str,
    state: str,
    every: int | None = None,
) -> None:
    """Score streaming windows for anomalies with a model saved by train-patterns."""
    job = scoring.AnomalyScoringJob(spark, target, state, model)
    await_all(job.start(stream_feed(spark, "trip_events", events), every))


@command
def csv_to_serving(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from CSV files to each region's latest metrics."""
    return end_to_end.run_csv_to_serving(read_csv_lines(spark, source), work_dir)


@command
def show_dead_letters(spark: SparkSession, dead_letters: str) -> DataFrame:
    """Print a one-line preview of each dead letter."""
    return format_previews(open_topic(spark, dead_letters, "envelope").read())


@command
def redrive_letters(
    spark: SparkSession, dead_letters: str, topic: str, state: str
) -> None:
    """Redrive trips that were rejected only for unknown fields, republishing each once."""
    redrive.redrive_dead_letters(
        open_topic(spark, dead_letters, "envelope").read(),
        open_topic(spark, topic),
        state,
    )


@command
def rebuild_metrics(spark: SparkSession, topic: str, target: str, rejects: str) -> None:
    """Rebuild the metrics history from the full message log, including late trips."""
    store_upkeep.rebuild_history(open_topic(spark, topic).read(), target, rejects)


@command
def merge_metrics(spark: SparkSession, events: str, store: str) -> DataFrame:
    """Upsert the per-minute metrics of typed trips into the store, and count the outcomes."""
    merged = store_upkeep.merge_window_metrics(
        read_feed(spark, "trip_events", events), MetricsStore(spark, store)
    )
    return merged.groupBy("outcome").count()


@command
def compact_store(spark: SparkSession, store: str, target: str, set_aside: str) -> None:
    """Compact a store or its write log into a typed table of windows."""
    store_upkeep.compact_writes(
        read_feed(spark, "store_writes", store), target, set_aside
    )


@command
def expire_store(
    spark: SparkSession,
    store: str,
    ttl: int = TTL_SECONDS,
    as_of: datetime | None = None,
) -> dict:
    """Delete windows whose TTL (in seconds) has expired."""
    return {
        "expired": store_upkeep.expire_windows(MetricsStore(spark, store), ttl, as_of)
        .filter("expired")
        .count()
    }


@command
def lookup(
    spark: SparkSession,
    store: str,
    region: int | None = None,
    window: str = STORED_WINDOW_SIZE,
) -> DataFrame:
    """Print the latest metrics for one region or all regions."""
    return lookups.get_latest_metrics(StoredWindows.open(spark, store), region, window)


@command
def top_regions(
    spark: SparkSession,
    store: str,
    metric: str = "trip_count",
    limit: int = 10,
    window: str = STORED_WINDOW_SIZE,
) -> DataFrame:
    """Print the top regions by trip_count, avg_fare or total_distance."""
    return lookups.get_top_regions(
        StoredWindows.open(spark, store), [metric], limit, window
    ).orderBy("region_rank")


@command
def timeline(
    spark: SparkSession,
    store: str,
    region: int | None = None,
    hours: int = 1,
    as_of: datetime | None = None,
    window: str = STORED_WINDOW_SIZE,
) -> DataFrame:
    """Print per-window metrics for the last HOURS hours."""
    windows = lookups.get_timeline(
        StoredWindows.open(spark, store), region, hours, as_of, window
    )
    return windows.orderBy("region_id", "window_start")


@command
def previous_window(
    spark: SparkSession,
    store: str,
    region: int | None = None,
    window: str = "5m",
    offset: int = 1,
    as_of: datetime | None = None,
) -> DataFrame:
    """Print metrics for the rollup window OFFSET windows before the current one, for one region or all regions."""
    return lookups.get_rollup_window(
        StoredWindows.open(spark, store), window, offset, as_of, region
    ).orderBy("region_id")


@command
def serve_requests(
    spark: SparkSession,
    requests: str,
    writes: str,
    history: str,
    answers: str,
    refusals: str,
) -> None:
    """Build a history table from a write log, and serve logged timeline and ranking requests from it."""
    feeds = read_feed(spark, "api_requests", requests), read_feed(
        spark, "store_writes", writes
    )
    _write_run(request_serving.serve_requests(*feeds, history, refusals), answers)


@command
def request(
    spark: SparkSession,
    history: str,
    region: int | None = None,
    window: str = STORED_WINDOW_SIZE,
    hours: int = request_answers.DEFAULT_HOURS,
    metric: str = "trip_count",
    limit: int = request_answers.DEFAULT_LIMIT,
    as_of: datetime | None = None,
) -> DataFrame:
    """Print a region's timeline, or the ranking if no region is given, from the store's state at AS_OF."""
    windows = StoredWindows.open(spark, history)
    return request_answers.build_single_response(
        windows, region, window, hours, metric, limit, as_of
    ).orderBy("position")


@command
def alert_rules(
    spark: SparkSession,
    samples: str,
    target: str,
    threshold: Sequence[str] = (),
    hold: Sequence[str] = (),
) -> None:
    """Write the alert history. Override thresholds and hold durations (in seconds) with RULE=VALUE."""
    feed = read_feed(spark, "metric_samples", samples)
    monitoring.record_alerts(
        feed,
        target,
        _parse_key_value_pairs(threshold, float),
        _parse_key_value_pairs(hold, int),
    )


@command
def alert_notifications(
    spark: SparkSession,
    posts: str,
    target: str,
    group_wait: int = DEFAULT_ROUTING.group_wait,
    group_interval: int = DEFAULT_ROUTING.group_interval,
    repeat_interval: int = DEFAULT_ROUTING.repeat_interval,
) -> None:
    """Write a log of grouped notifications for posted alerts without sending them."""
    routing = RoutingConfig(group_wait, group_interval, repeat_interval)
    monitoring.log_notifications(
        read_feed(spark, "alert_posts", posts), target, routing
    )


@command
def dashboards(
    spark: SparkSession, samples: str, target: str, new_samples: str | None = None
) -> None:
    """Build all dashboard panels, or refresh them incrementally for NEW_SAMPLES, a subset of SAMPLES."""
    history = read_feed(spark, "metric_samples", samples)
    if new_samples is None:
        monitoring.build_dashboards(history, target)
    else:
        monitoring.refresh_dashboards(
            history, read_feed(spark, "metric_samples", new_samples), target
        )


@command
def archive_samples(spark: SparkSession, samples: str, target: str) -> None:
    """Add five-minute rollups of monitoring samples to a history table."""
    monitoring.archive_samples(read_feed(spark, "metric_samples", samples), target)


@command
def train_tariffs(spark: SparkSession, events: str, model: str) -> DataFrame:
    """Fit and save a tariff model for each region."""
    return training.train_tariffs(
        read_feed(spark, "trip_events", events), model
    ).orderBy("region_id")


@command
def train_patterns(spark: SparkSession, events: str, model: str) -> None:
    """Fit and save a baseline model of each region's volume, fare and duration."""
    training.train_window_patterns(read_feed(spark, "trip_events", events), model)


@command
def train_durations(spark: SparkSession, events: str, model: str, target: str) -> dict:
    """Fit and save the duration model, and evaluate it on the last day."""
    return training.train_durations(
        read_feed(spark, "trip_events", events), model, target
    ).figures()


@command
def backtest_demand(spark: SparkSession, events: str, target: str) -> dict:
    """Forecast the last day's hourly volumes from the preceding days, and report the error."""
    return training.backtest_demand(
        read_feed(spark, "trip_events", events), target
    ).figures()


@command
def query(
    spark: SparkSession, name: str, data_dir: str, target: str | None = None
) -> DataFrame | None:
    """Run a named query over a directory of feeds, and print the result or write it to a table."""
    result = _resolve_choice(named_plans(), name)(spark, data_dir)
    return result if target is None else _write_run(result, target)


@command
def list_queries(spark: SparkSession) -> dict:
    """Print the name and description of each query."""
    return {name: inspect.getdoc(plan) for name, plan in named_plans().items()}


def _write_run(rows: DataFrame, target: str) -> None:
    RunStore(rows.sparkSession, target).write(rows)


def _parse_key_value_pairs(pairs: Sequence[str], converter: Callable) -> dict:
    return {
        key: converter(value)
        for key, _, value in (pair.partition("=") for pair in pairs)
    }


def _resolve_choice(choices: dict, name: str):
    if name not in choices:
        raise ValueError(f"unknown name {name!r}; choose from {', '.join(choices)}")
    return choices[name]
