"""The trip schema, the producer's validation rules and the region grouping key."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemeter.functions.logic import all_of
from ridemeter.functions.numbers import clamp
from ridemeter.functions.text import format_failed_checks, is_not_blank

TRIP_FIELDS = ("trip_id", "region_id", "event_time", "fare", "duration", "distance")
TRIP_SCHEMA = "trip_id string, region_id bigint, event_time timestamp, fare double, duration int, distance double"
MEASURES = ("fare", "duration", "distance")
LOG_POSITION = ("log_partition", "log_offset")
ARRIVAL_ORDER = ("logged_at", *LOG_POSITION)

# The producer's limits. Ranges are inclusive: fares in USD, durations in seconds, distances in km.
MAX_ID_LENGTH = 50
MAX_REGION = 100
RANGES = {
    "region_id": (1, MAX_REGION),
    "fare": (0.0, 1000.0),
    "duration": (60, 7200),
    "distance": (0.1, 200.0),
}

MISSING_REGION = -1

FieldGetter = Callable[[str], Column]


def build_field_checks(get_field: FieldGetter = F.col) -> dict[str, Column]:
    """Build the producer's check for each field, resolved via ``get_field``. A null result is a failure."""
    trip_id = get_field("trip_id")
    return {
        **{
            name: get_field(name).between(low, high)
            for name, (low, high) in RANGES.items()
        },
        "event_time": get_field("event_time").isNotNull(),
        "trip_id": (F.length(trip_id) <= MAX_ID_LENGTH) & is_not_blank(trip_id),
    }


def is_valid_trip(get_field: FieldGetter = F.col) -> Column:
    """Return true for a valid trip, else false or null. Uses a plain conjunction to allow predicate pushdown."""
    return all_of(build_field_checks(get_field).values())


def violations(get_field: FieldGetter = F.col) -> Column:
    """Return the comma-separated names of the fields that fail validation, in alphabetical order."""
    return format_failed_checks(dict(sorted(build_field_checks(get_field).items())))


def region_key(region_id: Column) -> Column:
    """Return the absolute region ID clamped to 1..100, or -1 for null, giving at most 101 distinct keys."""
    # Clamp first because abs() overflows on the minimum bigint.
    normalized = F.greatest(F.abs(clamp(region_id, -MAX_REGION, MAX_REGION)), F.lit(1))
    return F.when(region_id.isNull(), MISSING_REGION).otherwise(normalized).cast("long")
