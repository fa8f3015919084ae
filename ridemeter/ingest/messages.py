"""Encode trips as JSON messages, and decode them using the stream's or the producer's validation rules.

The stream is lenient about ranges and time zones but rejects unknown fields. The producer's model
does the opposite. Both validate the same tokens, so each payload is parsed only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.logic import any_of
from ridemeter.functions.numbers import (
    DECIMAL_PATTERN,
    finite,
    is_integral,
    truncate_to_int,
)
from ridemeter.functions.strict_json import (
    PLAIN_TEXT,
    JsonReader,
    is_null,
    is_number,
    scalar_text,
    string_value,
)
from ridemeter.functions.text import is_full_match, strip
from ridemeter.functions.times import (
    LENIENT_TIME_FAST_PATH_PATTERN,
    format_iso_timestamp,
    parse_lenient_time,
    parse_strict_time,
)
from ridemeter.functions.trips import RANGES, TRIP_FIELDS, TRIP_SCHEMA, is_valid_trip
from ridemeter.operators.evaluation import with_pushdown_barrier

OK = "ok"
HEALTH_PING = "health_check_ping"

TRIP_LAYOUT = {
    "trip_id": str,
    "region_id": int,
    "event_time": str,
    "fare": float,
    "duration": int,
    "distance": float,
}

_READER = JsonReader("_tokens", TRIP_LAYOUT)
_ASCII_WHITE_SPACE = "\t\n\v\f\r "
_INTEGER = r"[+-]?\d+"


def encode_trips(trips: DataFrame) -> DataFrame:
    """Add ``message_key`` (the region ID as a string) and ``payload`` (the trip fields as JSON)."""
    fields = [
        format_iso_timestamp(name).alias(name) if name == "event_time" else name
        for name in TRIP_FIELDS
    ]
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return trips.withColumns(
        {"message_key": F.col("region_id").cast("string"), "payload": payload}
    )


def decode_trusted_messages(messages: DataFrame) -> DataFrame:
    """Add the six trip fields from payloads produced by :func:`encode_trips`, which need no validation."""
    trip = F.from_json("payload", TRIP_SCHEMA.replace("timestamp", "string"))
    fields = {name: trip[name] for name in TRIP_FIELDS}
    return messages.withColumns(
        fields | {"event_time": trip["event_time"].cast("timestamp")}
    )


def parse_messages(
    messages: DataFrame,
    payload: str = "payload",
    *,
    allow_unknown_fields: bool = False,
    fallback_time: Column | None = None,
) -> DataFrame:
    """Add ``status`` and the six trip fields, which are null unless the status is ``ok``.

    A rejected message gets the first applicable status: ``blank``, ``malformed``, ``unknown_field``,
    ``bad_type``, ``missing_key`` or ``bad_time``. If ``fallback_time`` is given (e.g. the arrival
    time), a trip with a missing or invalid event time uses it instead of being rejected.
    """
    has_unknown_field = (
        F.lit(False) if allow_unknown_fields else _READER.has_other_keys()
    )
    validated = with_stream_status(
        _READER.read(messages, payload),
        _READER,
        payload,
        has_unknown_field,
        fallback_time,
    )
    fields = [
        F.when(F.col("status") == OK, _value(name)).alias(name) for name in TRIP_FIELDS
    ]
    return validated.select(*messages.columns, "status", *fields)


def parse_accepted_trips(
    messages: DataFrame, fallback_time: Column | None = None
) -> DataFrame:
    """Return the messages that the stream accepts, with their parsed trip fields."""
    return (
        parse_messages(messages, fallback_time=fallback_time)
        .filter(F.col("status") == OK)
        .drop("status")
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return rejected messages with their ``status``. A regex prefilter avoids parsing clearly valid ones."""
    small_int = r"-?(?:0|[1-9]\d{0,8}+)"
    type_patterns = {
        str: f'"{PLAIN_TEXT}"',
        int: small_int,
        float: rf"{small_int}(?:\.\d++)?+",
    }
    field_patterns = {
        name: type_patterns[dtype] for name, dtype in TRIP_LAYOUT.items()
    } | {"event_time": f'"{LENIENT_TIME_FAST_PATH_PATTERN}"'}
    members_pattern = ", ?+".join(
        f'"{name}": ?+{pattern}' for name, pattern in field_patterns.items()
    )
    candidates = messages.filter(
        ~is_full_match(F.col("payload"), rf"\{{{members_pattern}\}}").eqNullSafe(True)
    )
    return parse_messages(candidates).filter(F.col("status") != OK).drop(*TRIP_FIELDS)


def decode_strictly(messages: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``event_time_text`` and the six trip fields, which are null unless valid."""
    typed_fields = {name: _value(name) for name in TRIP_FIELDS} | {
        "trip_id": strip(_value("trip_id")),
        "region_id": _value("region_id").cast("long"),
        "duration": _value("duration").cast("int"),
    }
    return with_model_verdict(_READER.read(messages, "payload"), _READER).select(
        *messages.columns,
        F.col("model_ok").alias("is_valid"),
        string_value(_READER.token("event_time")).alias("event_time_text"),
        *[
            F.when(F.col("model_ok"), value).alias(name)
            for name, value in typed_fields.items()
        ],
    )


def with_stream_status(
    rows: DataFrame,
    reader: JsonReader,
    payload: str,
    has_unknown_field: Column,
    fallback_time: Column | None = None,
) -> DataFrame:
    """Apply the stream's rules to the tokens from ``reader``, adding ``status`` and intermediate value columns."""
    event_time = parse_lenient_time(_value("event_time"))
    parsed_rows = (
        _with_tokens(rows, reader)
        .withColumns(
            {
                "_trip_id": scalar_text(_token_column("trip_id")),
                "_event_time": string_value(_token_column("event_time")),
                **{
                    f"_{n}": _parse_number(
                        _token_column(n),
                        _INTEGER if TRIP_LAYOUT[n] is int else DECIMAL_PATTERN,
                    )
                    for n in RANGES
                },
            }
        )
        .withColumns(
            {
                "_region_id": truncate_to_int(_value("region_id")).cast("long"),
                "_event_time": (
                    event_time
                    if fallback_time is None
                    else F.coalesce(event_time, fallback_time)
                ),
                "_fare": finite(_value("fare")),
                "_duration": truncate_to_int(_value("duration")),
                "_distance": finite(_value("distance")),
            }
        )
    )
    is_blank = F.coalesce(F.ltrim(payload, F.lit(_ASCII_WHITE_SPACE)), F.lit("")) == ""
    status = (
        F.when(~reader.is_object(), F.when(is_blank, "blank").otherwise("malformed"))
        .when(has_unknown_field, "unknown_field")
        .when(
            any_of(
                _value(name).isNull() & ~is_null(_token_column(name))
                for name in ("trip_id", *RANGES)
            ),
            "bad_type",
        )
        .when(_value("trip_id").isNull() | _value("region_id").isNull(), "missing_key")
        .when(_value("event_time").isNull(), "bad_time")
        .otherwise(OK)
    )
    return with_pushdown_barrier(parsed_rows, "status", status)


def with_model_verdict(rows: DataFrame, reader: JsonReader) -> DataFrame:
    """Apply the producer's rules to the tokens from ``reader``, adding ``model_ok`` and intermediate value columns."""
    parsed_rows = (
        _with_tokens(rows, reader)
        .withColumns(
            {
                **{
                    f"_{name}": string_value(_token_column(name))
                    for name in ("trip_id", "event_time")
                },
                **{
                    f"_{name}": _parse_number(_token_column(name), DECIMAL_PATTERN)
                    for name in RANGES
                },
            }
        )
        .withColumn("_event_time", parse_strict_time(_value("event_time")))
    )
    is_valid = (
        is_valid_trip(_value)
        & is_integral(_value("region_id"))
        & is_integral(_value("duration"))
    )
    return with_pushdown_barrier(
        parsed_rows, "model_ok", F.coalesce(is_valid, F.lit(False))
    )


def _with_tokens(rows: DataFrame, reader: JsonReader) -> DataFrame:
    return rows.withColumns(
        {f"_{name}_token": reader.token(name) for name in TRIP_FIELDS}
    )


def _token_column(name: str) -> Column:
    return F.col(f"_{name}_token")


def _value(name: str) -> Column:
    return F.col(f"_{name}")


def _parse_number(token: Column, quoted_pattern: str) -> Column:
    """Parse an unquoted number, or a quoted one matching ``quoted_pattern``, as a double."""
    is_quoted_number = is_full_match(token, f'"{quoted_pattern}')
    return (
        F.when(is_number(token), token)
        .when(is_quoted_number, string_value(token))
        .cast("double")
    )
