"""Redrive dead-lettered trips that were rejected only because of unknown fields."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.trips import LOG_POSITION, TRIP_FIELDS
from ridemeter.ingest.dead_letters import diagnose_failures
from ridemeter.ingest.messages import OK, decode_trusted_messages, encode_trips
from ridemeter.sources.feeds import SCHEMAS
from ridemeter.sources.files import Location, read_parquet, write_once
from ridemeter.sources.keyed import KeyedTable
from ridemeter.sources.layout import PartitionLayout
from ridemeter.sources.scratch import materialized
from ridemeter.sources.topics import Topic

_LEDGER_SCHEMA = (
    "original_message string, letter_count bigint, message_key string, payload string"
)
_UNRECOVERABLE_SCHEMA = f"{SCHEMAS['dead_letters']}, cause string"


def redrive_dead_letters(
    dead_letters: DataFrame, topic: Topic, state_dir: str
) -> DataFrame:
    """Publish each recoverable message once and return all messages recovered so far.

    ``state_dir`` holds the ``recovered`` table, which prevents duplicate publishing on reruns,
    and the ``unrecoverable`` table of remaining dead letters and their failure causes.
    """
    spark = dead_letters.sparkSession
    ledger = Location(spark, f"{state_dir}/recovered")
    unrecoverable_table = KeyedTable(
        spark,
        f"{state_dir}/unrecoverable",
        _UNRECOVERABLE_SCHEMA,
        LOG_POSITION,
        PartitionLayout("logged_at", ["logged_at"]),
    )
    already_published = read_parquet(ledger, _LEDGER_SCHEMA)
    # The delivery id is stable until the next ledger write, so a retry completes a run that failed before it.
    run_number = len(ledger.names_after("redrive="))
    delivery_id = (
        f"redrive-{hashlib.sha256(state_dir.encode()).hexdigest()[:16]}-{run_number}"
    )

    with materialized(
        diagnose_failures(dead_letters, allow_unknown_fields=True)
    ) as diagnosed:
        is_recoverable = F.col("cause") == OK
        unrecoverable_table.merge(diagnosed.filter(~is_recoverable))
        unpublished = (
            diagnosed.filter(is_recoverable)
            .groupBy("original_message", *TRIP_FIELDS)
            .agg(F.count("*").alias("letter_count"))
            .join(already_published, "original_message", "left_anti")
        )
        published = topic.publish(
            encode_trips(unpublished).select(*already_published.columns),
            delivery=delivery_id,
        )
    write_once(
        published.select(*already_published.columns), ledger, f"redrive={run_number}"
    )
    recovered = decode_trusted_messages(read_parquet(ledger, _LEDGER_SCHEMA))
    return recovered.select(
        "original_message", "message_key", *TRIP_FIELDS, "letter_count"
    )
