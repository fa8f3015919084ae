"""Apply the producer's validation rules to typed trips and bulk uploads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.text import strip
from ridemeter.functions.trips import is_valid_trip, violations


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that pass every validation rule, unchanged."""
    return trips.filter(is_valid_trip())


def clean_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that pass every validation rule, with ``trip_id`` trimmed."""
    return filter_valid_trips(trips).withColumn("trip_id", strip("trip_id"))


def check_trips(trips: DataFrame) -> DataFrame:
    """Add ``clean_trip_id``, ``violations`` (names of all failed rules) and ``is_valid`` to every trip."""
    validated = trips.withColumns(
        {
            "clean_trip_id": F.nullif(strip("trip_id"), F.lit("")),
            "violations": violations(),
        }
    )
    return validated.withColumn("is_valid", F.col("violations") == "")


def find_upload_trips_in_region(uploads: DataFrame, region_id: int) -> DataFrame:
    """Return each upload's size and the ids of its trips in the given region, in array order."""
    events = F.coalesce("events", F.array())
    region_trips = F.filter(events, lambda trip: trip["region_id"] == region_id)
    matches = uploads.select(
        "batch_id",
        F.size(events).alias("batch_size"),
        region_trips["trip_id"].alias("trip_ids"),
    )
    return matches.select(
        "batch_id", "batch_size", F.size("trip_ids").alias("match_count"), "trip_ids"
    )


def explode_accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Explode uploads that contain only valid trips into one row per trip."""
    accepted = uploads.filter(F.forall("events", _is_valid_element))
    return (
        accepted.select(
            "batch_id",
            F.size("events").alias("batch_size"),
            F.posexplode("events").alias("place", "trip"),
        )
        .select(
            "batch_id", (F.col("place") + 1).alias("event_no"), "batch_size", "trip.*"
        )
        .withColumn("trip_id", strip("trip_id"))
    )


def explode_uploads(uploads: DataFrame) -> DataFrame:
    """Explode all uploads into one row per unmodified trip, with an upload-level ``is_accepted`` flag."""
    validated = uploads.select(
        "batch_id", "events", F.forall("events", _is_valid_element).alias("is_accepted")
    )
    trips = validated.select(
        "batch_id", "is_accepted", F.posexplode("events").alias("place", "trip")
    )
    return trips.select(
        "batch_id", (F.col("place") + 1).alias("event_no"), "is_accepted", "trip.*"
    )


def get_rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return each rejected upload with the position and violations of its first invalid trip."""
    first_invalid_position = F.array_position(
        F.transform("events", _is_valid_element), False
    ).cast("int")
    invalid_trip = F.get("events", F.col("first_invalid_event") - 1)
    return (
        uploads.withColumn("first_invalid_event", first_invalid_position)
        .filter(~F.col("first_invalid_event").eqNullSafe(0))
        .select(
            "batch_id",
            F.array_size("events").alias("batch_size"),
            "first_invalid_event",
            F.when(F.col("events").isNull(), "events")
            .otherwise(violations(invalid_trip.getField))
            .alias("violations"),
        )
    )


def _is_valid_element(trip: Column) -> Column:
    return F.coalesce(is_valid_trip(trip.getField), F.lit(False))
