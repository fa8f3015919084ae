"""Tests for streaming jobs across micro-batches, restarts and crashes."""

import json
import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from ridemeter.ingest.dead_letters import parse_envelopes
from ridemeter.jobs import training
from ridemeter.sources.feeds import stream_feed
from ridemeter.sources.runs import RunStore
from ridemeter.sources.topics import open_topic
from ridemeter.streaming import live_views, watchers
from ridemeter.streaming.deduplication import TripDeduplicationJob
from ridemeter.streaming.exact_lateness import DropLateJob
from ridemeter.streaming.runtime import await_all
from ridemeter.streaming.scoring import AnomalyScoringJob
from ridemeter.streaming.shared_watermark import SharedWatermarkJob
from ridemeter.streaming.trip_metrics import run_trip_metrics
from tests.support import (
    START,
    timestamp_at,
    list_data_files,
    make_df,
    sample,
    make_trip,
    values,
)

BROKER_COUNTER = "kafka_server_BrokerTopicMetrics_Count"


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that runs one input batch through a new job instance.

    With ``crash``, the job fails twice before succeeding: first before saving its state for the next
    batch, then after all of its writes but before Spark commits the batch.
    """

    def simulate_crash(*_):
        raise OSError("crash on purpose")

    def run_batch(job_class, feed, rows, crash=False, **job_kwargs):
        def run_job():
            job = job_class(
                spark, f"{tmp_path}/target", f"{tmp_path}/state", **job_kwargs
            )
            await_all(job.start(stream_feed(spark, feed, f"{tmp_path}/inbox")))
            return job

        make_df(spark, feed, rows).write.mode("append").parquet(f"{tmp_path}/inbox")
        original_apply = job_class.apply
        for fail_state_write in (True, False) if crash else ():
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="crash on purpose"
            ):
                patch.setattr(
                    job_class,
                    "apply",
                    lambda *args: simulate_crash(original_apply(*args)),
                )
                if fail_state_write:
                    patch.setattr(RunStore, "write_numbered", simulate_crash)
                run_job()
        return run_job()

    return run_batch


def make_logged_trip(offset, event_second, partition=0, **overrides):
    return (
        make_trip(
            log_partition=partition,
            log_offset=offset,
            logged_at=timestamp_at(offset),
            event_time=timestamp_at(event_second),
        )
        | overrides
    )


def test_trip_metrics_job_preserves_open_windows_and_dead_letters_across_restarts(
    spark, tmp_path
):
    paths = [f"{tmp_path}/{name}" for name in ("topic", "store", "letters", "state")]

    def make_payload(event_second, region_id=1):
        return json.dumps(
            make_trip(
                region_id=region_id, event_time=timestamp_at(event_second).isoformat()
            )
        )

    def publish_and_run(*payloads):
        if payloads:
            open_topic(spark, paths[0]).publish(
                make_df(spark, "payload string", [(payload,) for payload in payloads])
            )
        return values(
            run_trip_metrics(spark, *paths).read_windows(),
            "region_id",
            "window_start",
            "trip_count",
        )

    before_1970 = -60 * 366 * 86_400
    closed_windows = [(1, timestamp_at(before_1970), 1), (1, START, 1)]
    assert (
        publish_and_run(
            make_payload(360),
            make_payload(10),
            make_payload(70),
            make_payload(before_1970),
            "first junk",
        )
        == closed_windows
    )
    closed_windows += [(1, timestamp_at(60), 2)]
    assert (
        publish_and_run(
            make_payload(20),
            make_payload(20, region_id=2),
            make_payload(80),
            make_payload(420),
            "second junk",
        )
        == closed_windows
    )
    assert publish_and_run() == closed_windows
    dead_letters_df = parse_envelopes(open_topic(spark, paths[2], "envelope").read())
    assert values(dead_letters_df, "original_message") == [
        ("first junk",),
        ("second junk",),
    ]


def test_watermarks_are_per_partition_and_new_partitions_update_existing_windows(
    deliver,
):
    job = deliver(
        DropLateJob, "trip_events", [make_logged_trip(0, 5), make_logged_trip(1, 360)]
    )
    assert values(job.result(), "window_start", "trip_count") == [
        (START, 1),
        (timestamp_at(360), 1),
    ]
    second_batch = [
        make_logged_trip(2, 6),
        make_logged_trip(3, 61),
        make_logged_trip(0, 7, partition=1, duration=60),
        make_logged_trip(1, 400, partition=1),
    ]
    job = deliver(DropLateJob, "trip_events", second_batch, crash=True)
    assert values(job.result(), "window_start", "trip_count", "p50_duration") == [
        (START, 2, 60),
        (timestamp_at(60), 1, 600),
        (timestamp_at(360), 2, 600),
    ]
    assert values(job.progress()) == [
        (0, timestamp_at(360), 4, 1),
        (1, timestamp_at(400), 2, 0),
    ]


def test_idle_partition_does_not_block_output_and_batch_updates_only_affected_windows(
    spark, deliver, tmp_path
):
    ten_hours_of_trips = [
        make_logged_trip(minute, 60 * minute) for minute in range(600)
    ]
    assert (
        deliver(
            DropLateJob,
            "trip_events",
            [make_logged_trip(0, 0, partition=1), *ten_hours_of_trips],
        )
        .result()
        .count()
        == 600
    )
    # Corrupt the partial aggregates for all but the last hour to verify that the next batch does not read them.
    for partition_dir in sorted((tmp_path / "state" / "partials").glob("event_hour=*"))[
        :-1
    ]:
        for file in list_data_files(partition_dir):
            file.write_bytes(b"corrupted")
    job = deliver(DropLateJob, "trip_events", [make_logged_trip(600, 60 * 599)])
    assert values(job.result().filter("trip_count = 2"), "window_start") == [
        (START,),
        (timestamp_at(60 * 599),),
    ]
    assert spark.read.parquet(f"{tmp_path}/target").count() == 601


def test_shared_watermark_handles_idle_resumed_and_new_partitions(deliver):
    def make_arrival(arrival_second, event_second, partition):
        return make_logged_trip(arrival_second, event_second, partition)

    def get_closed_windows(job):
        return values(job.result(), "window_start", "closed_at", "trip_count")

    # Lagging partition 1 is active at the first watermark tick, so no window closes; by the second it is idle.
    first_batch = [
        make_arrival(50, 10, 1),
        make_arrival(55, 360, 0),
        make_arrival(110, 361, 0),
    ]
    assert (
        get_closed_windows(deliver(SharedWatermarkJob, "trip_events", first_batch))
        == []
    )
    job = deliver(
        SharedWatermarkJob,
        "trip_events",
        [make_arrival(119, 20, 0), make_arrival(120, 30, 1)],
        crash=True,
    )
    assert get_closed_windows(job) == [(START, timestamp_at(120), 2)]

    job = deliver(
        SharedWatermarkJob,
        "trip_events",
        [make_arrival(130, 70, 1), make_arrival(140, 420, 0)],
    )
    job.finish()
    assert get_closed_windows(job) == [
        (START, timestamp_at(120), 2),
        (timestamp_at(60), timestamp_at(180), 1),
    ]
    # More input arrives after finish(), and the new partition lowers the watermark for the last tick.
    job = deliver(SharedWatermarkJob, "trip_events", [make_arrival(175, 80, 2)])
    job.finish()
    assert get_closed_windows(job) == [(START, timestamp_at(120), 2)]


def test_low_volume_anomaly_is_flagged_only_after_a_later_window_starts(
    spark, deliver, tmp_path
):
    rng = random.Random(2)
    model_path = f"{tmp_path}/model"
    training_trips = [
        make_logged_trip(0, rng.uniform(-86_400, 0), region_id=1 + n % 2)
        for n in range(8_000)
    ]
    training.train_window_patterns(
        make_df(spark, "trip_events", training_trips), model_path
    )
    columns = ("window_start", "region_id", "trip_count", "is_open", "is_anomaly")

    job = deliver(
        AnomalyScoringJob, "trip_events", [make_logged_trip(0, 1)], model=model_path
    )
    assert values(job.result(), *columns) == [
        (START, 1, 1, True, False),
        (START, 2, 0, True, False),
    ]
    second_batch = [
        *[make_logged_trip(n, n) for n in range(2, 42)],
        make_logged_trip(42, 1_800),
    ]
    job = deliver(
        AnomalyScoringJob, "trip_events", second_batch, crash=True, model=model_path
    )
    assert values(job.result(), *columns) == [
        (START, 1, 41, False, False),
        (START, 2, 0, False, True),
        (timestamp_at(900), 1, 0, False, True),
        (timestamp_at(900), 2, 0, False, True),
        (timestamp_at(1_800), 1, 1, True, False),
        (timestamp_at(1_800), 2, 0, True, False),
    ]


def test_deduplication_keeps_first_occurrence(deliver):
    first_batch = [
        make_logged_trip(1, 0, trip_id="a"),
        make_logged_trip(2, 0, trip_id="a"),
        make_logged_trip(3, 0, trip_id=None),
        make_logged_trip(4, 0, trip_id=""),
    ]
    deliver(TripDeduplicationJob, "trip_events", first_batch)
    second_batch = [
        make_logged_trip(offset, 0, trip_id=trip_id)
        for offset, trip_id in ((9**6, "a"), (6, "A"), (7, "A"), (8, ""))
    ]
    job = deliver(TripDeduplicationJob, "trip_events", second_batch, crash=True)
    assert values(job.result(), "trip_id", "log_offset") == [
        ("", 4),
        ("A", 6),
        ("a", 1),
    ]


def test_late_trip_does_not_overwrite_newer_window(deliver):
    deliver(
        live_views.RegionLatestJob,
        "trip_events",
        [make_logged_trip(0, 70, duration=100), make_logged_trip(1, 5, region_id=2)],
    )
    second_batch = [
        make_logged_trip(2, 5),
        make_logged_trip(3, 61, duration=200),
        make_logged_trip(4, 130, region_id=2),
    ]
    job = deliver(live_views.RegionLatestJob, "trip_events", second_batch, crash=True)
    assert values(
        job.result(),
        "region_id",
        "window_start",
        "trip_count",
        "p50_duration",
        "p95_duration",
    ) == [
        (1, timestamp_at(60), 2, 100.0, 200.0),
        (2, timestamp_at(120), 1, 600.0, 600.0),
    ]


def test_late_trip_updates_stored_trends(deliver):
    deliver(
        live_views.SlidingTrendsJob,
        "trip_events",
        [make_logged_trip(0, 0), make_logged_trip(1, 86_400)],
    )
    second_batch = [
        make_logged_trip(2, 240, fare=30.0),
        make_logged_trip(3, 0, fare=-1.0),
    ]
    job = deliver(live_views.SlidingTrendsJob, "trip_events", second_batch, crash=True)
    assert [row[1] for row in values(job.result(), "window_start", "avg_fare")] == [
        10
    ] * 4 + [20] + [30] * 4 + [10] * 5


def test_uploads_merge_with_exact_percentiles(deliver):
    trips = [
        make_trip(duration=100),
        make_trip(region_id=2),
        None,
        make_trip(region_id=-1, duration=300),
        make_trip(event_time=None),
    ]
    upload = ("same", trips)
    deliver(
        live_views.UploadTotalsJob,
        "trip_batches",
        [upload, ("empty", []), (None, None)],
    )
    job = deliver(
        live_views.UploadTotalsJob,
        "trip_batches",
        [upload, ("more", [make_trip(duration=200)])],
        crash=True,
    )
    hourly_totals = values(
        job.result(), "region_id", "upload_count", "trip_count", "p50_duration"
    )
    assert hourly_totals == [(1, 3, 5, 200), (2, 2, 2, 600)]


def test_message_gaps_are_detected_across_batches(deliver):
    def make_messages(*pairs):
        return [
            {"logged_at": timestamp_at(second), "message_key": key}
            for second, key in pairs
        ]

    deliver(
        watchers.SilenceAlertJob, "trip_messages", make_messages((0, "1"), (300, None))
    )
    job = deliver(
        watchers.SilenceAlertJob,
        "trip_messages",
        make_messages((300, "2"), (600, "2"), (900.5, "1")),
        crash=True,
    )
    assert values(job.result()) == [
        ("all", timestamp_at(600), timestamp_at(900.5), 300.5),
        ("key:1", START, timestamp_at(900.5), 900.5),
    ]


def test_target_down_alerts_fire_resolve_and_are_retracted_across_batches(deliver):
    def make_up_samples(**targets):
        return [
            sample("up", second, state, instance=instance)
            for instance, samples in targets.items()
            for second, state in samples
        ]

    columns = ("instance", "down_at", "firing_at", "resolved_at")
    first_batch = make_up_samples(
        pending=[(0, 1), (10, 0), (20, 0)],
        firing=[(0, 0), (30, 0), (40, 0)],
        tied=[(0, 0), (40, 0)],
    )
    job = deliver(watchers.TargetDownJob, "metric_samples", first_batch)
    assert values(job.result(), *columns) == [
        ("firing", START, timestamp_at(30), None),
        ("tied", START, timestamp_at(40), None),
    ]
    second_batch = make_up_samples(
        pending=[(45, 0)], firing=[(50, 0), (60, 1), (70, 0)], tied=[(40, 1)]
    )
    job = deliver(watchers.TargetDownJob, "metric_samples", second_batch, crash=True)
    assert values(job.result(), *columns) == [
        ("firing", START, timestamp_at(30), timestamp_at(60)),
        ("pending", timestamp_at(10), timestamp_at(45), None),
    ]


def test_counter_increases_are_counted_exactly_once_across_batches(deliver):
    def make_counter_samples(*pairs):
        return [
            sample(
                BROKER_COUNTER,
                *pair,
                labels={"topic": "events", "name": "MessagesInPerSec"},
            )
            for pair in pairs
        ]

    deliver(
        watchers.MessageTotalsJob,
        "metric_samples",
        make_counter_samples((0, 100), (10, 105), (50, 110)),
    )
    second_batch = make_counter_samples((10, 105), (50, 112), (70, 3), (86_400, 3))
    job = deliver(watchers.MessageTotalsJob, "metric_samples", second_batch, crash=True)
    assert values(job.result(), "minute_start", "event_count", "running_total") == [
        (START, 12, 12),
        (timestamp_at(60), 3, 15),
        (timestamp_at(86_400), 0, 15),
    ]


def test_long_running_job_picks_up_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = TripDeduplicationJob(spark, f"{tmp_path}/target", f"{tmp_path}/state")
    query = job.start(stream_feed(spark, "trip_events", f"{tmp_path}/inbox"), every=1)
    try:
        make_df(spark, "trip_events", [make_logged_trip(0, 0)]).write.mode(
            "append"
        ).parquet(f"{tmp_path}/inbox")
        deadline = time.monotonic() + 120
        while job.result().isEmpty() and time.monotonic() < deadline:
            query.processAllAvailable()
        assert query.isActive and job.result().count() == 1
    finally:
        query.stop()
