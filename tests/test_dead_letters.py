"""Tests for dead-letter handling and redrive. The rejected payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from ridemeter.ingest import dead_letters
from ridemeter.ingest.messages import parse_messages
from ridemeter.jobs.redrive import redrive_dead_letters
from ridemeter.sources.topics import open_topic
from tests.support import (
    START,
    list_data_files,
    make_df,
    add_log_columns,
    collect_records,
    values,
)


def make_payload_with_tip(trip_id, **overrides):
    return json.dumps(
        {
            "trip_id": trip_id,
            "region_id": 3,
            "event_time": "2026-03-09T08:00:00Z",
            "tip": 1,
        }
        | overrides
    )


def make_dead_letters_df(spark, messages, invalid_envelopes=()):
    envelopes = [
        *invalid_envelopes,
        *[json.dumps({"originalMessage": message}) for message in messages],
    ]
    return make_df(
        spark,
        "dead_letters",
        add_log_columns({"envelope": envelope} for envelope in envelopes),
    )


def test_envelope_round_trips_any_payload(spark):
    payloads = [None, "", 'a"b\\\n\x00\N{LINE SEPARATOR}🚧', "junk " * 20_000]
    rejected_df = make_df(
        spark,
        "trip_messages",
        add_log_columns({"payload": payload} for payload in payloads),
    )
    dead_letters_df = dead_letters.build_dead_letters(rejected_df, F.lit(START))
    parsed_rows = collect_records(
        dead_letters.parse_envelopes(dead_letters_df), "log_offset"
    )
    assert [(row["original_message"], row["failed_at"]) for row in parsed_rows] == [
        (payload, START) for payload in payloads
    ]
    assert [json.loads(row["envelope"]) for row in parsed_rows] == [
        {
            "originalMessage": payload,
            "errorType": "JSON_PARSING_ERROR",
            "timestamp": "2026-03-09T08:00:00Z",
            "processingComponent": "TripMetricsJob",
            "errorReason": "Failed to parse JSON to TripEvent",
        }
        for payload in payloads
    ]


def test_diagnosis_distinguishes_broken_envelopes_from_invalid_messages(spark):
    invalid_envelopes = [
        '{"originalMessage": "a\nb"}',
        '{"originalMessage": 5}',
        '{"fallback": true}',
    ]
    diagnosed_df = dead_letters.diagnose_failures(
        make_dead_letters_df(
            spark, [None, "ping", make_payload_with_tip("a")], invalid_envelopes
        )
    )
    assert [row["cause"] for row in collect_records(diagnosed_df, "log_offset")] == [
        "broken_envelope",
        "broken_envelope",
        "blank",
        "blank",
        "malformed",
        "unknown_field",
    ]


def test_redrive_publishes_each_message_once_even_after_a_crash(
    spark, tmp_path, monkeypatch
):
    topic = open_topic(spark, f"{tmp_path}/topic")
    state_dir = f"{tmp_path}/state"
    messages = [
        make_payload_with_tip("a"),
        make_payload_with_tip("a"),
        make_payload_with_tip("untimed", event_time="soon"),
    ]

    def failing_write(*_):
        raise OSError("on purpose")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("ridemeter.jobs.redrive.write_once", failing_write)
        redrive_dead_letters(make_dead_letters_df(spark, messages), topic, state_dir)
    redrive_dead_letters(make_dead_letters_df(spark, messages), topic, state_dir)
    files_before_rerun = list_data_files(tmp_path)
    redrive_dead_letters(make_dead_letters_df(spark, messages), topic, state_dir)
    assert list_data_files(tmp_path) == files_before_rerun
    recovered_df = redrive_dead_letters(
        make_dead_letters_df(spark, [*messages, make_payload_with_tip("b")]),
        topic,
        state_dir,
    )

    assert values(recovered_df, "trip_id", "letter_count") == [("a", 2), ("b", 1)]
    assert values(parse_messages(topic.read()), "trip_id", "message_key") == [
        ("a", "3"),
        ("b", "3"),
    ]
    assert values(
        spark.read.parquet(f"{state_dir}/unrecoverable"), "log_offset", "cause"
    ) == [(2, "bad_time")]
