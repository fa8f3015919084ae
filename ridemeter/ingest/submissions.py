"""Validate trips against the extended JSON schema and compare it with the two message decoders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.logic import any_of, let
from ridemeter.functions.strict_json import (
    JsonReader,
    is_absent,
    number_value,
    string_value,
)
from ridemeter.functions.text import format_failed_checks, is_full_match
from ridemeter.functions.times import is_rfc3339, parse_iso_time
from ridemeter.ingest.messages import (
    OK,
    TRIP_LAYOUT,
    with_model_verdict,
    with_stream_status,
)
from ridemeter.operators.evaluation import with_pushdown_barrier

# Extended schema definition. Numeric rules are (minimum, maximum, max decimal places).
OPTIONAL_FIELDS = {
    "pickup_location": {"lat": float, "lon": float},
    "dropoff_location": {"lat": float, "lon": float},
    "driver_id": str,
    "vehicle_type": str,
    "payment_method": str,
}
TRIP_ID_PATTERN = "trip_[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
DRIVER_ID_PATTERN = "driver_[0-9]+"
NUMBER_RULES = {
    "region_id": (1, 100, 0),
    "fare": (0, 1000, 2),
    "duration": (60, 86_400, 0),
    "distance": (0.1, 500, 1),
}
VEHICLE_TYPES = ("economy", "premium", "luxury", "shared")
PAYMENT_METHODS = ("cash", "credit_card", "digital_wallet", "corporate")

_READER = JsonReader("_tokens", TRIP_LAYOUT, OPTIONAL_FIELDS)


def check_submissions(submissions: DataFrame) -> DataFrame:
    """Validate each ``payload``, adding ``violations`` (names of all failed schema checks) and ``is_valid``."""
    validated = _with_violations(_READER.read(submissions, "payload"))
    return validated.select(
        *submissions.columns,
        "violations",
        (F.col("violations") == "").alias("is_valid"),
    )


def decode_submissions(submissions: DataFrame) -> DataFrame:
    """Decode each ``payload``, adding its schema ``violations`` and the six trip fields (null if invalid)."""
    token = _READER.token
    fields = {
        "trip_id": string_value(token("trip_id")),
        "region_id": number_value(token("region_id")).try_cast("long"),
        "event_time": parse_iso_time(string_value(token("event_time"))),
        "fare": number_value(token("fare")),
        "duration": number_value(token("duration")).try_cast("int"),
        "distance": number_value(token("distance")),
    }
    validated = with_pushdown_barrier(
        _with_violations(_READER.read(submissions, "payload")),
        "violations",
        F.col("violations"),
    )
    typed_cols = [
        F.when(F.col("violations") == "", value).alias(name)
        for name, value in fields.items()
    ]
    return validated.select(*submissions.columns, "violations", *typed_cols)


def compare_validation_profiles(submissions: DataFrame) -> DataFrame:
    """Count submissions for each combination of stream, producer model and schema validation results."""
    unknown_to_stream = _READER.has_other_keys() | any_of(
        ~is_absent(_READER.token(name)) for name in OPTIONAL_FIELDS
    )
    validated = (
        _READER.read(submissions, "payload")
        .transform(with_stream_status, _READER, "payload", unknown_to_stream)
        .transform(with_model_verdict, _READER)
        .transform(_with_violations)
    )
    combinations = validated.groupBy(
        (F.col("status") == OK).alias("stream_ok"),
        "model_ok",
        (F.col("violations") == "").alias("schema_ok"),
    ).agg(
        F.count("*").alias("submission_count"),
        F.min("submission_id").alias("first_submission_id"),
    )
    # An unpartitioned window is safe here: there are at most eight combinations.
    share = F.col("submission_count") / F.sum("submission_count").over(
        Window.partitionBy()
    )
    return combinations.select(
        "stream_ok",
        "model_ok",
        "schema_ok",
        "submission_count",
        share.alias("share"),
        "first_submission_id",
    )


def _with_violations(rows: DataFrame) -> DataFrame:
    token = _READER.token
    optional_checks = {
        "pickup_location": _is_valid_location("pickup_location"),
        "dropoff_location": _is_valid_location("dropoff_location"),
        "driver_id": _is_matching_string("driver_id", DRIVER_ID_PATTERN),
        "vehicle_type": _is_matching_string("vehicle_type", "|".join(VEHICLE_TYPES)),
        "payment_method": _is_matching_string(
            "payment_method", "|".join(PAYMENT_METHODS)
        ),
    }
    checks = {
        "extra_key": ~_READER.has_other_keys(),
        "trip_id": _is_matching_string("trip_id", TRIP_ID_PATTERN),
        "event_time": is_rfc3339(string_value(token("event_time"))),
        **{
            name: _is_valid_number(token(name), *rule)
            for name, rule in NUMBER_RULES.items()
        },
        **{
            name: is_absent(token(name)) | check
            for name, check in optional_checks.items()
        },
    }
    failed_checks = format_failed_checks(dict(sorted(checks.items())))
    return rows.withColumn(
        "violations", F.when(_READER.is_object(), failed_checks).otherwise("json")
    )


def _is_matching_string(name: str, pattern: str) -> Column:
    return is_full_match(string_value(_READER.token(name)), pattern)


def _is_valid_location(name: str) -> Column:
    lat, lon = (
        number_value(_READER.token(f"{name}.{axis}")) for axis in ("lat", "lon")
    )
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def _is_valid_number(
    token: Column, min_value: float, max_value: float, max_scale: int
) -> Column:
    """Check range and scale. Scale comes from the JSON literal, since a double can't represent 0.1 exactly."""

    def has_valid_scale(literal: Column) -> Column:
        mantissa = F.substring_index(literal, "e", 1)
        exponent = F.when(
            literal != mantissa, F.substring_index(literal, "e", -1).cast("double")
        ).otherwise(0)
        digits = F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("-0"))
        return (digits == "") | (
            F.length(digits) - F.length(F.substring_index(mantissa, ".", 1)) - exponent
            <= max_scale
        )

    is_plain_decimal = is_full_match(token, rf"\d++\.?\d{{0,{max_scale}}}")
    return F.when(
        number_value(token).between(min_value, max_value),
        is_plain_decimal | let(F.lower(token), has_valid_scale),
    )
