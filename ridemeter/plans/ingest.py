"""Ingestion queries: CSV files, validation, messages, bulk uploads and replays."""

from pyspark.sql import DataFrame, SparkSession

from ridemeter.functions.trips import LOG_POSITION, TRIP_FIELDS
from ridemeter.ingest import csv_lines, messages, replay, submissions, validation
from ridemeter.jobs import csv_publishing, trip_archive, trips
from ridemeter.operators.evaluation import ensure_parallelism
from ridemeter.sources.csv_files import read_trips_csv
from ridemeter.sources.feeds import load, load_for_parsing
from ridemeter.sources.runs import RunStore
from ridemeter.sources.scratch import materialize, create_scratch_dir
from ridemeter.sources.topics import open_topic

EVENT_LIMIT = 100
REPLAY_SPEED = 10
UPLOAD_REGION = 1
SAMPLE_SEED = 42

_RECEIPT_COLUMNS = ("file_name", "line_no", "send_order", "message_key", "payload")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV file's header for the six trip columns and count its data lines."""
    return csv_lines.parse_file_headers(load(spark, data_dir, "trip_csv_lines")).drop(
        "cell_count", "places"
    )


def csv_coerce_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each CSV data line to typed trip fields and list the fields that fail to parse."""
    return csv_publishing.coerce_csv(
        load(spark, data_dir, "trip_csv_lines"),
        create_scratch_dir(spark, "csv-rejects"),
    )


def csv_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sent, unparseable and invalid lines in each accepted CSV file."""
    lines = load(spark, data_dir, "trip_csv_lines")
    headers = materialize(csv_lines.parse_file_headers(lines))
    accepted_files = headers.filter("accepted").select("file_name")
    validated = csv_lines.validate_lines(
        csv_lines.filter_data_lines(ensure_parallelism(lines)), headers
    )
    return csv_lines.count_outcomes(validated, accepted_files)


def csv_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each CSV file in event-time order and return the published messages."""
    work_dir = create_scratch_dir(spark, "csv-replay")
    lines = load(spark, data_dir, "trip_csv_lines")
    report = csv_publishing.replay_csv(
        lines, open_topic(spark, f"{work_dir}/topic"), f"{work_dir}/reports"
    )
    return report.messages.select(*_RECEIPT_COLUMNS, *TRIP_FIELDS)


def csv_bulk_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bulk loader with a limit of 100 lines per file and return the published messages."""
    work_dir = create_scratch_dir(spark, "csv-bulk")
    lines = load(spark, data_dir, "trip_csv_lines")
    report = csv_publishing.bulk_publish_csv(
        lines,
        open_topic(spark, f"{work_dir}/topic"),
        f"{work_dir}/reports",
        EVENT_LIMIT,
    )
    return report.messages.select(*_RECEIPT_COLUMNS, "trip_id", "event_time")


def csv_export_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid trips to CSV and read them back."""
    return trips.export_trips(
        load(spark, data_dir, "trip_events"), create_scratch_dir(spark, "csv-export")
    )


def sample_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a load-test export with one synthetic trip per row of the typed feed."""
    output_dir = create_scratch_dir(spark, "sample-trips")
    trips.write_sample_trips(
        spark, load(spark, data_dir, "trip_events").count(), SAMPLE_SEED, output_dir
    )
    return read_trips_csv(spark, output_dir)


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each typed trip against the producer's rules and return its cleaned ID and violations."""
    validated = validation.check_trips(load(spark, data_dir, "trip_events"))
    return validated.select(*LOG_POSITION, "clean_trip_id", "violations", "is_valid")


def validate_trip_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submission against the extended schema and return its violations."""
    validated = submissions.check_submissions(
        load_for_parsing(spark, data_dir, "trip_submissions")
    )
    return validated.select("submission_id", "violations", "is_valid")


def validation_profile_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the stream parser, producer model and extended schema agree on payload validity."""
    return submissions.compare_validation_profiles(
        load_for_parsing(spark, data_dir, "trip_submissions")
    )


def batch_region_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bulk upload's size and its trips in region 1."""
    return validation.find_upload_trips_in_region(
        load(spark, data_dir, "trip_batches"), UPLOAD_REGION
    )


def batch_unpack_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the bulk uploads that contain only valid trips into one row per trip."""
    return trips.ingest_uploads(
        load(spark, data_dir, "trip_batches"),
        create_scratch_dir(spark, "refused-uploads"),
    )


def parse_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw message with the stream parser and return its trip fields or failure reason."""
    parsed = messages.parse_messages(load_for_parsing(spark, data_dir, "trip_messages"))
    return parsed.select(*LOG_POSITION, "status", *TRIP_FIELDS)


def decode_messages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into typed trips, keeping those that pass the producer's strict rules."""
    output_dir = create_scratch_dir(spark, "decoded-trips")
    trips.store_decoded_messages(
        load_for_parsing(spark, data_dir, "trip_messages"), output_dir
    )
    return RunStore(spark, output_dir).read()


def publish_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid trips and return each message with the fields decoded from its payload."""
    topic = open_topic(spark, create_scratch_dir(spark, "topic"))
    published = trips.publish_trips(load(spark, data_dir, "trip_events"), topic)
    return messages.decode_strictly(ensure_parallelism(published)).select(
        *published.columns, "event_time_text", *TRIP_FIELDS
    )


def replay_earliest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 earliest trips, which a replay with that event limit would send."""
    return replay.get_earliest_trips(load(spark, data_dir, "trip_events"), EVENT_LIMIT)


def replay_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's send time for a replay at 10x speed."""
    return replay.build_replay_schedule(
        load(spark, data_dir, "trip_events"), REPLAY_SPEED
    )


def trip_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all five trip feeds and return the deduplicated valid trips with their occurrence counts."""
    work_dir = create_scratch_dir(spark, "trip-archive")
    feeds = {
        source: load(spark, data_dir, feed)
        for source, feed in trip_archive.SOURCES.items()
    }
    history = trip_archive.archive_trips(
        feeds, f"{work_dir}/history", f"{work_dir}/rejects"
    )
    return history.select(
        "trip_id", "event_date", *TRIP_FIELDS[1:], "source", "copy_count"
    )
