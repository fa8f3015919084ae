"""Dead-letter queue (DLQ) handling: wrap rejected messages, diagnose failures and recover trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions import strict_json
from ridemeter.functions.times import (
    MINUTE,
    interval_index,
    format_iso_timestamp,
    utc_date,
)
from ridemeter.functions.trips import LOG_POSITION
from ridemeter.ingest.messages import parse_messages
from ridemeter.operators.evaluation import with_pushdown_barrier
from ridemeter.operators.ordering import with_trailing_sums

# Constant envelope values. Downstream consumers match on these exact strings.
ERROR_TYPE = "JSON_PARSING_ERROR"
PROCESSING_COMPONENT = "TripMetricsJob"
ERROR_REASON = "Failed to parse JSON to TripEvent"

BROKEN_ENVELOPE = "broken_envelope"
PREVIEW_LENGTH = 100

_ENVELOPE_KEYS = (
    "originalMessage",
    "errorType",
    "timestamp",
    "processingComponent",
    "errorReason",
)
_READER = strict_json.JsonReader("_envelope", dict.fromkeys(_ENVELOPE_KEYS, str))


def build_dead_letters(
    rejected_messages: DataFrame, failed_at: Column | None = None
) -> DataFrame:
    """Build one dead letter per rejected message, timestamped with ``failed_at`` or the processing time."""
    dead_letters = rejected_messages.select(
        *LOG_POSITION,
        "message_key",
        F.col("payload").alias("originalMessage"),
        (F.current_timestamp() if failed_at is None else failed_at).alias("logged_at"),
    )
    envelope = F.struct(
        "originalMessage",
        F.lit(ERROR_TYPE).alias("errorType"),
        format_iso_timestamp("logged_at").alias("timestamp"),
        F.lit(PROCESSING_COMPONENT).alias("processingComponent"),
        F.lit(ERROR_REASON).alias("errorReason"),
    )
    envelope_json = F.to_json(envelope, {"ignoreNullFields": "false"})
    return dead_letters.select(
        *LOG_POSITION, "logged_at", "message_key", envelope_json.alias("envelope")
    )


def parse_envelopes(dead_letters: DataFrame) -> DataFrame:
    """Parse well-formed envelopes into columns."""
    content = F.from_json(
        "envelope", ", ".join(f"{key} string" for key in _ENVELOPE_KEYS)
    )
    return with_pushdown_barrier(dead_letters, "content", content).select(
        *LOG_POSITION,
        F.col("content.originalMessage").alias("original_message"),
        F.col("content.errorType").alias("error_type"),
        F.col("content.processingComponent").alias("processing_component"),
        F.col("content.errorReason").alias("error_reason"),
        F.col("content.timestamp").try_cast("timestamp").alias("failed_at"),
        "envelope",
    )


def format_previews(dead_letters: DataFrame) -> DataFrame:
    """Format a one-line log entry for each dead letter."""
    preview = F.concat(
        F.lit("DLQ: "), F.substring("envelope", 1, PREVIEW_LENGTH), F.lit("...")
    )
    return dead_letters.select(*LOG_POSITION, preview.alias("preview"))


def diagnose_failures(
    dead_letters: DataFrame, *, allow_unknown_fields: bool = False
) -> DataFrame:
    """Reparse each dead letter's message, adding ``original_message``, ``cause`` and the trip fields."""
    message = _READER.token("originalMessage")
    is_valid_envelope = _READER.is_object() & (
        strict_json.is_null(message) | strict_json.is_string(message)
    )
    unwrapped = (
        _READER.read(dead_letters, "envelope")
        .withColumns(
            {
                "_intact": is_valid_envelope,
                "original_message": strict_json.string_value(message),
            }
        )
        .drop(_READER.column)
    )
    return (
        parse_messages(
            unwrapped, "original_message", allow_unknown_fields=allow_unknown_fields
        )
        .withColumn(
            "cause",
            F.when(F.col("_intact"), F.col("status")).otherwise(BROKEN_ENVELOPE),
        )
        .drop("_intact", "status")
    )


def count_causes_by_day(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters by UTC date and root cause. Redeliveries are counted but parsed only once."""
    deduplicated = dead_letters.groupBy(
        utc_date("logged_at").alias("log_date"), "envelope"
    ).agg(
        F.count("*").alias("copies"),
        F.min("logged_at").alias("first"),
        F.max("logged_at").alias("last"),
    )
    cause_counts = (
        diagnose_failures(deduplicated)
        .groupBy("log_date", "cause")
        .agg(
            F.sum("copies").alias("letter_count"),
            F.count("*").alias("distinct_letters"),
            F.min("first").alias("first_logged_at"),
            F.max("last").alias("last_logged_at"),
        )
    )
    day_share = F.col("letter_count") / F.sum("letter_count").over(
        Window.partitionBy("log_date")
    )
    return cause_counts.withColumn("day_share", day_share).select(
        "log_date",
        "cause",
        "letter_count",
        "distinct_letters",
        "day_share",
        "first_logged_at",
        "last_logged_at",
    )


def detect_spikes(
    dead_letters: DataFrame,
    interval_seconds: int = 5 * MINUTE,
    lookback: int = 12,
    factor: int = 3,
    min_count: int = 5,
) -> DataFrame:
    """Return intervals whose count exceeds ``factor`` times the mean of the previous ``lookback`` intervals."""
    counts = dead_letters.groupBy(
        interval_index("logged_at", interval_seconds).alias("interval_no")
    ).agg(F.count("*").alias("letter_count"))
    count = F.col("letter_count")
    trailing_sum = F.col("earlier")
    return (
        with_trailing_sums(
            counts, [], "interval_no", (-lookback, -1), {"earlier": count}
        )
        .filter((count >= min_count) & (count * lookback > trailing_sum * factor))
        .select(
            F.timestamp_seconds(F.col("interval_no") * interval_seconds).alias(
                "interval_start"
            ),
            "letter_count",
            (trailing_sum / lookback).alias("baseline"),
            F.try_divide(count, trailing_sum / lookback).alias("spike_ratio"),
        )
    )
