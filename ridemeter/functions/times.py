"""UTC timestamp arithmetic, formatting and parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FRACTION = r"(?:\.\d+)?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_UTC = r"(?:\+00:00)?Z?"
_NON_LEAP_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"

# Timestamps that :func:`parse_lenient_time` accepts and that need no further calendar validation.
LENIENT_TIME_FAST_PATH_PATTERN = (
    rf"(?!0000)\d{{4}}-(?:{_NON_LEAP_MONTH_DAY})T{_TIME_OF_DAY}{_FRACTION}{_UTC}"
)


def interval_index(timestamp: Column | str, seconds: Column | int) -> Column:
    """Return the index of the epoch-aligned interval of length ``seconds`` containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def floor_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of length ``seconds``."""
    return F.timestamp_seconds(interval_index(timestamp, seconds) * seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return F.date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.pmod(interval_index(timestamp, HOUR), 24).cast("int")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + F.unix_seconds(timestamp) * F.expr("INTERVAL '1' SECOND")).cast(
        "string"
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS[.ffffff]Z``, omitting the fraction when it is zero."""
    micros = F.pmod(F.unix_micros(timestamp), MICROS_PER_SECOND)
    suffix = F.when(micros == 0, "Z").otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"), F.lit("Z"))
    )
    return F.concat(
        F.replace(format_utc_timestamp(timestamp), F.lit(" "), F.lit("T")), suffix
    )


def parse_lenient_time(text: Column) -> Column:
    """Parse a ``T``-separated ISO timestamp as UTC, with an optional ``Z``, ``+00:00`` or ``+00:00Z`` suffix."""
    return _parse(
        text,
        f"{_DATE}T{_TIME_OF_DAY}{_FRACTION}{_UTC}",
        _ensure_z_suffix(F.substring_index(text, "+", 1)),
    )


def parse_strict_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, or an ISO timestamp with ``T``, up to six fractional digits and ``Z``."""
    return _parse(
        text,
        rf"{_DATE}(?:T{_TIME_OF_DAY}(?:\.\d{{1,6}})?Z| {_TIME_OF_DAY})",
        _ensure_z_suffix(text),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp separated by ``T`` or a space, with ``Z``, any offset, or no zone (UTC)."""
    zoned_text = F.when(F.substring(text, -6, 1).isin("+", "-"), text).otherwise(
        _ensure_z_suffix(text)
    )
    return _parse(
        text, rf"{_DATE}[T ]{_TIME_OF_DAY}{_FRACTION}(?:Z|{_OFFSET})?", zoned_text
    )


def is_rfc3339(text: Column) -> Column:
    """Return whether ``text`` is a valid RFC 3339 date-time with a ``T`` separator and a time zone."""
    is_valid_date = F.substring(text, 1, 10).try_cast("date").isNotNull()
    return (
        text.rlike(rf"^{_DATE}T{_TIME_OF_DAY}{_FRACTION}(?:Z|{_OFFSET})\z")
        & is_valid_date
    )


def _ensure_z_suffix(text: Column) -> Column:
    return F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))


def _parse(text: Column, pattern: str, zoned_text: Column) -> Column:
    """Check the format against ``pattern``, then cast, which validates the date and truncates to microseconds."""
    return F.when(text.rlike(rf"^{pattern}\z"), zoned_text.try_cast("timestamp"))
