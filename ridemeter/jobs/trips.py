"""Jobs that ingest and export typed trips via files and topics."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridemeter.analytics.profiles import profile_measures, compute_region_distribution
from ridemeter.functions.trips import LOG_POSITION, TRIP_FIELDS, is_valid_trip
from ridemeter.ingest.messages import decode_strictly, encode_trips
from ridemeter.ingest.sample_trips import generate_trips
from ridemeter.ingest.validation import (
    clean_trips,
    get_rejected_uploads,
    explode_accepted_uploads,
)
from ridemeter.sources.csv_files import read_trips_csv, write_trips_csv
from ridemeter.sources.runs import RunStore
from ridemeter.sources.topics import Topic

logger = logging.getLogger(__name__)


def export_trips(trips: DataFrame, target_path: str) -> DataFrame:
    """Overwrite the CSV export at ``target_path`` with the valid trips, then read it back and return it."""
    output_dir = write_trips_csv(clean_trips(trips), target_path)
    logger.info("exported trips to %s", output_dir)
    return read_trips_csv(trips.sparkSession, target_path)


def write_sample_trips(
    spark: SparkSession, count: int, seed: int, target_path: str
) -> dict:
    """Export ``count`` synthetic trips as CSV, and report their region distribution and summary statistics."""
    trips = generate_trips(spark, count, seed)
    validation_error = F.raise_error(
        F.concat(F.lit("generated an invalid trip: "), "trip_id")
    )
    validated = trips.withColumn(
        "trip_id", F.when(is_valid_trip(), F.col("trip_id")).otherwise(validation_error)
    )
    report = {
        "folder": write_trips_csv(validated, target_path),
        "regions": [
            row.asDict() for row in sorted(compute_region_distribution(trips).collect())
        ],
        "measures": [row.asDict() for row in profile_measures(trips).collect()],
    }
    logger.info("wrote sample trips: %s", report)
    return report


def publish_trips(trips: DataFrame, topic: Topic) -> DataFrame:
    """Publish valid trips as keyed messages and return the stored messages with their source log positions."""
    # Nest the source position because the topic assigns each message its own log position.
    source_position = F.struct(*LOG_POSITION).alias("origin")
    published = topic.publish(
        encode_trips(clean_trips(trips)).select(
            source_position, "message_key", "payload"
        )
    )
    return published.select("origin.*", "message_key", "payload")


def store_decoded_messages(messages: DataFrame, target_path: str) -> dict:
    """Write messages that pass producer model validation as typed trips, and return total and failed counts."""
    counts = Observation()
    decoded = decode_strictly(messages).observe(
        counts,
        F.count("*").alias("messages"),
        F.count_if(~F.col("is_valid")).alias("failed"),
    )
    RunStore(messages.sparkSession, target_path).write(
        decoded.filter("is_valid").select(*LOG_POSITION, *TRIP_FIELDS)
    )
    logger.info("decoded messages: %s", counts.get)
    return counts.get


def ingest_uploads(uploads: DataFrame, rejects_path: str) -> DataFrame:
    """Record rejected uploads in ``rejects_path`` and return the trips from accepted uploads."""
    RunStore(uploads.sparkSession, rejects_path).write(get_rejected_uploads(uploads))
    return explode_accepted_uploads(uploads)
