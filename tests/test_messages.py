"""Tests for stream parsing, strict decoding and submission validation. All invalid payloads are synthetic."""

import json
import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from ridemeter.functions.trips import TRIP_FIELDS, TRIP_SCHEMA
from ridemeter.ingest.messages import (
    parse_accepted_trips,
    decode_strictly,
    encode_trips,
    parse_messages,
    get_rejected_messages,
)
from ridemeter.ingest.submissions import check_submissions
from tests.support import (
    START,
    timestamp_at,
    make_df,
    collect_records,
    make_trip,
    values,
)

UUID_ID = "trip_0a1b2c3d-0000-4000-8000-123456789abc"
ABSENT = object()


def make_payload(**overrides) -> str:
    """Build a JSON payload from valid defaults, overriding fields with raw JSON text."""
    fields = {
        "trip_id": f'"{UUID_ID}"',
        "region_id": "5",
        "event_time": '"2026-03-09T08:00:00Z"',
        "fare": "12.5",
        "duration": "600",
        "distance": "4.2",
    } | overrides
    return (
        "{"
        + ", ".join(
            f'"{name}": {raw_value}'
            for name, raw_value in fields.items()
            if raw_value is not ABSENT
        )
        + "}"
    )


def judge(spark, validator, payloads) -> dict:
    result_df = validator(
        make_df(spark, "payload string", [(payload,) for payload in payloads])
    )
    return {row["payload"]: row for row in collect_records(result_df)}


def test_stream_parser_assigns_first_matching_status(spark):
    expected = {
        None: "blank",
        " \t\r\n": "blank",
        "\N{NO-BREAK SPACE}": "malformed",
        "health_check_ping": "malformed",
        make_payload()[:-1]: "malformed",
        make_payload(fare="NaN"): "malformed",
        make_payload(tip="1", fare='"x"'): "unknown_field",
        make_payload(Fare="1"): "unknown_field",
        make_payload(fare='"unpaid"', trip_id="null"): "bad_type",
        make_payload(fare='"NaN"'): "bad_type",
        make_payload(fare='"1d"'): "bad_type",
        make_payload(duration="true"): "bad_type",
        make_payload(duration='"90.4"'): "bad_type",
        make_payload(region_id="2147483648"): "bad_type",
        make_payload(trip_id="[1]"): "bad_type",
        make_payload(region_id=ABSENT, event_time="null"): "missing_key",
        "{}": "missing_key",
        make_payload(event_time=ABSENT): "bad_time",
        make_payload(event_time="1773043200"): "bad_time",
        make_payload(event_time='"2026-02-30T08:00:00Z"'): "bad_time",
        make_payload(event_time='"2026-03-09T24:00:00Z"'): "bad_time",
        make_payload(event_time='"2026-03-09 08:00:00"'): "bad_time",
        make_payload(event_time='"2026-03-09T08:00:00+01:00"'): "bad_time",
        make_payload(event_time='"2026-03-09T08:00:00Z\\n"'): "bad_time",
        make_payload(fare="null", duration=ABSENT, region_id="-2147483648"): "ok",
        make_payload(trip_id='"[1]"'): "ok",
    }
    parsed = judge(spark, parse_messages, expected)
    assert {payload: row["status"] for payload, row in parsed.items()} == expected
    assert all(
        row[field] is None
        for row in parsed.values()
        if row["status"] != "ok"
        for field in TRIP_FIELDS
    )


def test_stream_parser_coerces_values(spark):
    expected = {
        make_payload(trip_id="1.50"): ("trip_id", "1.50"),
        make_payload(trip_id='" a "'): ("trip_id", " a "),
        make_payload(trip_id='""'): ("trip_id", ""),
        make_payload(region_id='"7"'): ("region_id", 7),
        make_payload(duration="-90.9"): ("duration", -90),
        make_payload(fare='"3.25"'): ("fare", 3.25),
        make_payload(fare='"x", "fare": 2'): ("fare", 2.0),
        make_payload(event_time='"2026-03-09T08:00:00+00:00Z"'): ("event_time", START),
        make_payload(event_time='"2026-03-09T08:00:00.5+00:00"'): (
            "event_time",
            timestamp_at(0.5),
        ),
        make_payload(event_time='"2026-03-09T08:00:00.123456999999"'): (
            "event_time",
            timestamp_at(0.123456),
        ),
    }
    parsed = judge(spark, parse_messages, expected)
    assert {
        payload: (field, parsed[payload][field])
        for payload, (field, _) in expected.items()
    } == expected


def test_fallback_time_applies_only_to_trips_with_invalid_event_time(spark):
    messages_df = make_df(
        spark,
        "payload string",
        [(make_payload(event_time='"soon"'),), (make_payload(),), ("junk",)],
    )
    parsed_df = parse_messages(messages_df, fallback_time=F.lit(timestamp_at(99)))
    assert values(parsed_df, "status", "event_time") == [
        ("malformed", None),
        ("ok", START),
        ("ok", timestamp_at(99)),
    ]


def test_every_message_is_either_accepted_or_rejected(spark):
    rng = random.Random(10)
    valid_payload = make_payload()
    payloads = {
        None,
        make_payload(region_id="2147483648"),
        make_payload(fare="9" * 400),
    }
    payloads |= {
        make_payload(event_time=f'"2026-{month:02d}-{day:02d}T08:00:00"')
        for month in range(14)
        for day in range(33)
    }
    for index in range(len(valid_payload)):
        payloads |= {
            valid_payload[:index]
            + rng.choice('0169"\\-.e ,:')
            + valid_payload[index + rng.randint(0, 1) :]
            for _ in range(20)
        }
    messages_df = make_df(spark, "payload string", [(payload,) for payload in payloads])
    combined_df = (
        parse_accepted_trips(messages_df)
        .select("payload")
        .union(get_rejected_messages(messages_df).select("payload"))
    )
    assert values(combined_df) == values(messages_df)


def test_strict_decoder_enforces_timestamp_formats_and_ranges(spark):
    expected = {
        make_payload(tip="1"): True,
        make_payload(duration="90.0", fare='"1000"', distance="0.1"): True,
        make_payload(event_time='"2026-03-09 08:00:00"'): True,
        make_payload(event_time='"2026-03-09T08:00:00.123456Z"'): True,
        make_payload(event_time='"2026-03-09T08:00:00.1234567Z"'): False,
        make_payload(event_time='"2026-03-09T08:00:00"'): False,
        make_payload(event_time='"2026-03-09T08:00:00+00:00Z"'): False,
        make_payload(duration="90.4"): False,
        make_payload(duration="1e400"): False,
        make_payload(fare="-5"): False,
        make_payload(fare="null"): False,
        make_payload(trip_id="5"): False,
        make_payload(trip_id='"\\t\\u00a0"'): False,
        make_payload(trip_id=f'"{"x" * 50} "'): False,
        None: False,
    }
    assert {
        payload: row["is_valid"]
        for payload, row in judge(spark, decode_strictly, expected).items()
    } == expected


def test_extended_schema_reports_every_violation(spark):
    expected = {
        make_payload(): "",
        make_payload(
            region_id="5.000", duration="6e2", fare="1250e-2", distance="0.30"
        ): "",
        make_payload(fare="-0.000", event_time='"2026-03-09T08:00:00.1-23:59"'): "",
        make_payload(
            pickup_location='{"lat": 999, "lat": -90, "lon": 180, "floor": "2"}',
            driver_id='"driver_07"',
        ): "",
        "[]": "json",
        None: "json",
        make_payload(tip="null", fare="1.005"): "extra_key,fare",
        make_payload(
            distance="0.10000000000000000001", duration="601e-1"
        ): "distance,duration",
        make_payload(
            region_id='"5"', trip_id=f'"{UUID_ID.upper()}"'
        ): "region_id,trip_id",
        make_payload(
            event_time='"2026-03-09T08:00:00"', vehicle_type="null"
        ): "event_time,vehicle_type",
        make_payload(
            event_time='"2026-02-29T08:00:00Z"', fare=ABSENT
        ): "event_time,fare",
        make_payload(
            pickup_location='{"lat": "1", "lon": 2}',
            dropoff_location='[{"lat": 1, "lon": 2}]',
        ): ("dropoff_location,pickup_location"),
        make_payload(
            driver_id='"driver_1\\n"', payment_method='"Cash"'
        ): "driver_id,payment_method",
    }
    assert {
        payload: row["violations"]
        for payload, row in judge(spark, check_submissions, expected).items()
    } == expected


def test_trip_encoding_round_trips(spark):
    # The last timestamp falls in a daylight saving time gap in the session time zone.
    trips = [
        make_trip(
            trip_id='a,"b"\\ é車🚕',
            region_id=5,
            event_time=timestamp_at(0.000120),
            fare=0.0001,
        ),
        make_trip(fare=0.1 + 0.2, distance=200.0),
        make_trip(trip_id="gap", event_time=datetime(2026, 3, 8, 2, 30, tzinfo=UTC)),
    ]
    messages_df = encode_trips(make_df(spark, TRIP_SCHEMA, trips)).select(
        "message_key", "payload"
    )
    assert sorted(
        (key, json.loads(payload)["event_time"]) for key, payload in values(messages_df)
    ) == [
        ("1", "2026-03-08T02:30:00Z"),
        ("1", "2026-03-09T08:00:00Z"),
        ("5", "2026-03-09T08:00:00.000120Z"),
    ]
    for decode in (parse_messages, decode_strictly):
        assert values(decode(messages_df), *TRIP_FIELDS) == sorted(
            tuple(row.values()) for row in trips
        )
