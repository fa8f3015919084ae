"""Long-term archive of valid trips from all five feeds, deduplicated by trip id.

Each trip is stored as its earliest record, with an occurrence count per source. Merging keeps
the earlier record and the maximum of each count, so loads are idempotent and order-independent,
whether feeds are loaded together or separately.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.functions.text import strip
from ridemeter.functions.times import utc_date
from ridemeter.functions.trips import (
    LOG_POSITION,
    MEASURES,
    TRIP_FIELDS,
    TRIP_SCHEMA,
    violations,
)
from ridemeter.ingest import csv_lines, messages, submissions, validation
from ridemeter.operators.evaluation import ensure_parallelism, run_concurrently
from ridemeter.sources.keyed import KeyedTable
from ridemeter.sources.layout import PartitionLayout
from ridemeter.sources.runs import RunStore
from ridemeter.sources.scratch import materialize

# Maps each source name to its feed name.
SOURCES = {
    "batches": "trip_batches",
    "csv": "trip_csv_lines",
    "events": "trip_events",
    "messages": "trip_messages",
    "submissions": "trip_submissions",
}

_COPY_COUNT_COLUMNS = {source: f"{source}_copies" for source in SOURCES}
_SCHEMA = (
    f"{TRIP_SCHEMA}, event_date date, source string, arrived_at timestamp, copy_count bigint, "
    + ", ".join(f"{name} bigint" for name in _COPY_COUNT_COLUMNS.values())
)


def open_archive(spark: SparkSession, path: str) -> KeyedTable:
    """Open the archive at ``path``. Filtering on ``event_date`` enables partition pruning."""
    return KeyedTable(
        spark,
        path,
        _SCHEMA,
        ["trip_id"],
        PartitionLayout("event_time", ["region_id", "event_time"]),
    )


def archive_trips(
    feeds: Mapping[str, DataFrame], target_path: str, rejects_path: str
) -> DataFrame:
    """Load ``feeds``, keyed by source, into the archive at ``target_path`` and return the full archive.

    Each feed is decoded once. Records rejected by this load are written to ``rejects_path`` with
    their ``source``, position in that source (``origin``), rejection ``reason`` and raw ``record``.
    """
    if not feeds or not set(feeds) <= set(SOURCES):
        raise ValueError(
            f"expected one or more of the sources {', '.join(SOURCES)}, but got {list(feeds)}"
        )
    spark = next(iter(feeds.values())).sparkSession
    validated_feeds = run_concurrently(
        spark, *[partial(_judge, source, feed) for source, feed in feeds.items()]
    )
    records = reduce(DataFrame.unionByName, validated_feeds)
    archive = open_archive(spark, target_path)
    rejected = records.filter("reason != ''").select(
        "source", "origin", "reason", "record"
    )
    run_concurrently(
        spark,
        lambda: _load(records.filter("reason = ''"), archive),
        lambda: RunStore(spark, rejects_path).write(rejected),
    )
    return archive.read()


def _load(trips: DataFrame, archive: KeyedTable) -> None:
    updates = _deduplicate_by_arrival(
        trips,
        {
            name: F.count_if(F.col("source") == source)
            for source, name in _COPY_COUNT_COLUMNS.items()
        },
    )
    if archive.is_unwritten():
        archive.upsert(updates)
        return
    updates = materialize(updates)
    existing = materialize(archive.read(updates.select("trip_id")))
    merged = _deduplicate_by_arrival(
        updates.unionByName(existing),
        {name: F.max(name) for name in _COPY_COUNT_COLUMNS.values()},
    )
    archive.upsert(merged, instead_of=existing)


def _deduplicate_by_arrival(
    trips: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return the earliest record per trip id by arrival time (nulls last), with the ``count_exprs`` aggregates."""
    is_arrival_null = F.col("arrived_at").isNull().alias("undated")
    earliest_record = F.min(
        F.struct(
            is_arrival_null,
            "arrived_at",
            "source",
            "event_time",
            "region_id",
            *MEASURES,
        )
    )
    return (
        trips.groupBy("trip_id")
        .agg(
            earliest_record.alias("first"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
        .select("trip_id", "first.*", *count_exprs)
        .withColumns(
            {
                "event_date": utc_date("event_time"),
                "copy_count": sum(map(F.col, count_exprs)),
            }
        )
        .drop("undated")
    )


def _judge(source: str, feed: DataFrame) -> DataFrame:
    """Validate a feed and materialize it in the common schema. Only rejected records retain raw text and origin."""
    decoded = _DECODERS[source](feed)
    is_rejected = F.col("reason") != ""
    return materialize(
        decoded.select(
            F.lit(source).alias("source"),
            F.col("arrived_at").cast("timestamp"),
            strip("trip_id").alias("trip_id"),
            *TRIP_FIELDS[1:],
            "reason",
            F.when(is_rejected, F.col("origin")).alias("origin"),
            F.when(is_rejected, F.col("record")).alias("record"),
        )
    )


def _with_source_metadata(
    df: DataFrame,
    origin_cols: tuple[str, ...],
    arrived_at: Column,
    reason: Column,
    record: Column,
) -> DataFrame:
    return df.withColumns(
        {
            "origin": F.concat_ws(":", *origin_cols),
            "arrived_at": arrived_at,
            "reason": reason,
            "record": record,
        }
    )


def _trip_to_json() -> Column:
    return F.to_json(F.struct(*TRIP_FIELDS), {"timeZone": "UTC"})


def _decode_events(events: DataFrame) -> DataFrame:
    return _with_source_metadata(
        events, LOG_POSITION, F.col("logged_at"), violations(), _trip_to_json()
    )


def _decode_messages(feed: DataFrame) -> DataFrame:
    reason = F.when(F.col("status") == messages.OK, violations()).otherwise(
        F.col("status")
    )
    parsed = messages.parse_messages(ensure_parallelism(feed))
    return _with_source_metadata(
        parsed, LOG_POSITION, F.col("logged_at"), reason, F.col("payload")
    )


def _decode_submissions(feed: DataFrame) -> DataFrame:
    reason = F.when(F.col("violations") == "", violations()).otherwise(
        F.col("violations")
    )
    decoded = submissions.decode_submissions(ensure_parallelism(feed))
    return _with_source_metadata(
        decoded, ("submission_id",), F.col("received_at"), reason, F.col("payload")
    )


def _decode_uploads(uploads: DataFrame) -> DataFrame:
    reason = F.when(
        F.col("is_accepted") | (violations() != ""), violations()
    ).otherwise("refused_upload")
    return _with_source_metadata(
        validation.explode_uploads(uploads),
        ("batch_id", "event_no"),
        F.lit(None),
        reason,
        _trip_to_json(),
    )


def _decode_csv(lines: DataFrame) -> DataFrame:
    """Decode the data lines of accepted files, and add one record per rejected file listing its missing columns."""
    headers = materialize(csv_lines.parse_file_headers(lines))
    validated = csv_lines.validate_lines(
        csv_lines.filter_data_lines(ensure_parallelism(lines)), headers
    )
    rejected_files = headers.filter("not accepted").selectExpr(
        "file_name", "'missing_columns' as violations", "missing_columns as line_text"
    )
    records = validated.unionByName(rejected_files, allowMissingColumns=True)
    return _with_source_metadata(
        records,
        ("file_name", "line_no"),
        F.lit(None),
        F.col("violations"),
        F.col("line_text"),
    )


_DECODERS = {
    "batches": _decode_uploads,
    "csv": _decode_csv,
    "events": _decode_events,
    "messages": _decode_messages,
    "submissions": _decode_submissions,
}
