"""Data quality queries for the trip topics and their dead-letter queue."""

from pyspark.sql import DataFrame, SparkSession

from ridemeter.ingest import dead_letters, feed_health
from ridemeter.jobs.redrive import redrive_dead_letters
from ridemeter.sources.feeds import load, load_for_parsing
from ridemeter.sources.scratch import create_scratch_dir
from ridemeter.sources.topics import open_topic


def parse_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hourly parse success rate and data quality issues in accepted trips."""
    return feed_health.summarize_parse_quality_by_hour(
        load_for_parsing(spark, data_dir, "trip_messages")
    )


def region_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per region key, broken down by how their region ID was normalized."""
    return feed_health.audit_region_keys(load(spark, data_dir, "trip_events"))


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips delivered more than once and how much the duplicates inflate revenue."""
    return feed_health.find_duplicate_trips(load(spark, data_dir, "trip_events"))


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly event-to-arrival latency against the three-second target."""
    return feed_health.compute_latency_by_hour(load(spark, data_dir, "trip_events"))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message skew across log partitions and find the most frequent key in each."""
    return feed_health.compute_partition_load(load(spark, data_dir, "trip_messages"))


def dead_letter_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a truncated log line for each dead letter."""
    return dead_letters.format_previews(load(spark, data_dir, "dead_letters"))


def dead_letter_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters by day and root cause."""
    return dead_letters.count_causes_by_day(load(spark, data_dir, "dead_letters"))


def dead_letter_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute intervals whose dead-letter count exceeds three times the preceding hour's average."""
    return dead_letters.detect_spikes(load(spark, data_dir, "dead_letters"))


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse dead letters, ignoring unknown fields, and publish each recovered trip once."""
    work_dir = create_scratch_dir(spark, "redrive")
    dlq_messages = load_for_parsing(spark, data_dir, "dead_letters")
    return redrive_dead_letters(
        dlq_messages, open_topic(spark, f"{work_dir}/topic"), f"{work_dir}/state"
    )
