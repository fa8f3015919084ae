"""Streaming job runners. Each processes a stored feed to completion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.functions.times import MINUTE, floor_time, interval_index
from ridemeter.functions.trips import ARRIVAL_ORDER, LOG_POSITION, MEASURES, TRIP_FIELDS
from ridemeter.ingest.dead_letters import parse_envelopes
from ridemeter.ingest.validation import filter_valid_trips
from ridemeter.jobs import end_to_end, training
from ridemeter.metrics.windows import METRICS
from ridemeter.models.window_patterns import WINDOW_SECONDS
from ridemeter.sources.feeds import get_feed_path, load, stream_feed
from ridemeter.sources.scratch import create_scratch_dir
from ridemeter.sources.topics import open_topic
from ridemeter.streaming import live_views, watchers
from ridemeter.streaming.backfill import (
    backfill,
    assign_deliveries_by_hash,
    assign_deliveries_by_offset,
    assign_deliveries_by_time,
)
from ridemeter.streaming.deduplication import TripDeduplicationJob
from ridemeter.streaming.exact_lateness import DropLateJob
from ridemeter.streaming.runtime import await_all
from ridemeter.streaming.scoring import AnomalyScoringJob
from ridemeter.streaming.shared_watermark import SharedWatermarkJob
from ridemeter.streaming.trip_metrics import (
    run_trip_metrics,
    start_dead_letter_query,
    stream_backlog,
)


def trip_metrics_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip metrics job over all messages and return each region's closed one-minute windows."""
    work_dir = create_scratch_dir(spark, "trip-metrics")
    source = get_feed_path(data_dir, "trip_messages")
    return run_trip_metrics(
        spark,
        source,
        f"{work_dir}/store",
        f"{work_dir}/dead_letters",
        f"{work_dir}/state",
    ).read_windows()


def dead_letter_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip metrics job's dead-letter query and return the parsed envelopes."""
    target_dir, state_dir = _create_job_dirs(spark, "dead-letters")
    dead_letter_topic = open_topic(spark, target_dir, "envelope")
    messages = stream_backlog(
        open_topic(spark, get_feed_path(data_dir, "trip_messages"))
    )
    await_all(start_dead_letter_query(messages, dead_letter_topic, state_dir))
    return parse_envelopes(dead_letter_topic.read())


def trip_metrics_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery by restarting the trip metrics job in its busiest minute, and return the stored windows."""
    messages = load(spark, data_dir, "trip_messages")
    minute_counts = messages.groupBy(
        interval_index("logged_at", MINUTE).alias("minute")
    ).count()
    peak = minute_counts.orderBy(F.desc("count"), "minute").first()
    before_stop = F.col("logged_at") < F.timestamp_seconds(
        F.lit(peak["minute"] * MINUTE + MINUTE // 2 if peak else 0)
    )
    work_dir = create_scratch_dir(spark, "restart-drill")

    def publish_and_run(backlog: DataFrame) -> DataFrame:
        open_topic(spark, f"{work_dir}/topic").publish(backlog)
        store = run_trip_metrics(
            spark,
            f"{work_dir}/topic",
            f"{work_dir}/store",
            f"{work_dir}/dead_letters",
            f"{work_dir}/state",
        )
        return store.read_windows()

    first_run = publish_and_run(messages.filter(before_stop)).select(
        "store_key", F.lit(1).alias("closed_in_run")
    )
    result = (
        publish_and_run(messages.filter(~before_stop))
        .join(first_run, "store_key", "left")
        .fillna(2, ["closed_in_run"])
    )
    return result.select(
        "region_id", "window_start", "window_end", "closed_in_run", *METRICS
    )


def csv_to_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline end to end, from CSV files to the store, and return each region's latest metrics."""
    return end_to_end.run_csv_to_serving(
        load(spark, data_dir, "trip_csv_lines"), create_scratch_dir(spark, "end-to-end")
    )


def stream_metrics_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute metrics, excluding late trips dropped by a per-record watermark."""
    trips = load(spark, data_dir, "trip_events").select(
        *LOG_POSITION, "region_id", "event_time", *MEASURES
    )
    job = DropLateJob(spark, *_create_job_dirs(spark, "drop-late"))
    backfill(job, assign_deliveries_by_offset(trips))
    return job.result()


def stream_idle_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed one-minute windows and their close times, using a global watermark that ignores idle log partitions."""
    trips = load(spark, data_dir, "trip_events").select(
        *ARRIVAL_ORDER, "region_id", "event_time", *MEASURES
    )
    job = SharedWatermarkJob(spark, *_create_job_dirs(spark, "shared-watermark"))
    backfill(job, assign_deliveries_by_time(trips, "logged_at"))
    job.finish()
    return job.result()


def stream_merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge uploads into hourly region metrics with exact percentiles."""
    job = live_views.UploadTotalsJob(spark, *_create_job_dirs(spark, "upload-totals"))
    backfill(job, assign_deliveries_by_hash(load(spark, data_dir, "trip_batches")))
    return job.result()


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream, keeping the first record for each trip ID."""
    job = TripDeduplicationJob(spark, *_create_job_dirs(spark, "first-copies"))
    backfill(
        job,
        assign_deliveries_by_time(
            load(spark, data_dir, "trip_events").select(*ARRIVAL_ORDER, *TRIP_FIELDS),
            "logged_at",
        ),
    )
    return job.result()


def stream_region_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of each region's latest one-minute window."""
    trips = load(spark, data_dir, "trip_events").select(
        "logged_at", "region_id", "event_time", *MEASURES
    )
    job = live_views.RegionLatestJob(spark, *_create_job_dirs(spark, "region-latest"))
    backfill(job, assign_deliveries_by_time(trips, "logged_at"))
    return job.result()


def stream_sliding_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, revenue and average fare per region over five-minute windows sliding every minute."""
    job = live_views.SlidingTrendsJob(spark, *_create_job_dirs(spark, "trends"))
    await_all(
        job.start(
            stream_feed(spark, "trip_events", get_feed_path(data_dir, "trip_events"))
        )
    )
    return job.result()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than five minutes between messages, for the whole topic and per key."""
    job = watchers.SilenceAlertJob(spark, *_create_job_dirs(spark, "silences"))
    backfill(
        job,
        assign_deliveries_by_time(
            job.prepare(load(spark, data_dir, "trip_messages")), "logged_at"
        ),
    )
    return job.result()


def stream_target_down_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire and resolve target-down alerts from the stream of health samples."""
    job = watchers.TargetDownJob(spark, *_create_job_dirs(spark, "targets-down"))
    backfill(
        job,
        assign_deliveries_by_time(
            job.prepare(load(spark, data_dir, "metric_samples")), "sampled_at"
        ),
    )
    return job.result()


def stream_events_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages published to the trip topic per cluster and minute, with a running total."""
    job = watchers.MessageTotalsJob(spark, *_create_job_dirs(spark, "message-totals"))
    backfill(
        job,
        assign_deliveries_by_time(
            job.prepare(load(spark, data_dir, "metric_samples")), "sampled_at"
        ),
    )
    return job.result()


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each region's 15-minute windows, including empty ones, with a model trained on all but the last day."""
    trips = load(spark, data_dir, "trip_events")
    model_dir = create_scratch_dir(spark, "window-patterns")
    cutoff = floor_time(
        training.get_holdout_cutoff(filter_valid_trips(trips)), WINDOW_SECONDS
    )
    training.train_window_patterns(
        trips.filter(F.col("event_time") < cutoff), model_dir
    )
    job = AnomalyScoringJob(spark, *_create_job_dirs(spark, "scores"), model_dir)
    await_all(
        job.start(
            stream_feed(spark, "trip_events", get_feed_path(data_dir, "trip_events"))
        )
    )
    return job.result()


def _create_job_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    """Create a scratch directory and return the target and state paths under it."""
    work_dir = create_scratch_dir(spark, label)
    return f"{work_dir}/target", f"{work_dir}/state"
