"""Publish trips from CSV files to the trip topic and track the outcome of every line."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridemeter.functions.numbers import sum_or_zero
from ridemeter.functions.trips import TRIP_FIELDS
from ridemeter.ingest import csv_lines
from ridemeter.ingest.messages import decode_trusted_messages, encode_trips
from ridemeter.operators.evaluation import ensure_parallelism, run_concurrently
from ridemeter.operators.ordering import top_n_per_key
from ridemeter.sources.runs import RunStore
from ridemeter.sources.scratch import materialize, materialized
from ridemeter.sources.topics import Topic

logger = logging.getLogger(__name__)

LINE_ORDER = ("file_name", "event_time", "line_no")


@dataclass(frozen=True)
class PublishReport:
    """Summary of a publishing run. ``messages`` holds the published rows with their per-file ``send_order``."""

    refused_files: int
    total_events: int
    sent_events: int
    failed_events: int
    success_pct: float | None
    events_per_second: float
    messages: DataFrame = field(repr=False)

    def figures(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "messages"}


def replay_csv(
    lines: DataFrame, topic: Topic, report_dir: str, limit: int | None = None
) -> PublishReport:
    """Publish the valid lines of each file in event-time order.

    If ``limit`` is set, only the earliest ``limit`` lines of each file are considered, valid or not.
    The ``files`` and ``rejected_lines`` tables are written under ``report_dir``.
    """

    def validate(data_lines: DataFrame, headers: DataFrame) -> DataFrame:
        validated = _validate_lines(data_lines, headers)
        if limit is None:
            return validated
        flagged = validated.withColumn("untimed", F.col("event_time").isNull())
        return top_n_per_key(
            flagged, ["file_name"], ["untimed", *LINE_ORDER[1:]], limit, "place"
        ).select(*validated.columns)

    return _validate_and_publish(lines, validate, topic, report_dir)


def bulk_publish_csv(
    lines: DataFrame, topic: Topic, report_dir: str, limit: int | None = None
) -> PublishReport:
    """Publish like :func:`replay_csv`, but apply ``limit`` by line number and skip parsing the remaining lines."""

    def validate(data_lines: DataFrame, headers: DataFrame) -> DataFrame:
        limited = (
            data_lines
            if limit is None
            else top_n_per_key(
                data_lines, ["file_name"], ["line_no"], limit, "place"
            ).drop("place")
        )
        return _validate_lines(limited, headers)

    return _validate_and_publish(lines, validate, topic, report_dir)


def coerce_csv(lines: DataFrame, rejects_path: str) -> DataFrame:
    """Parse every data line into typed columns, and write lines with unparseable fields to ``rejects_path``."""
    with materialized(csv_lines.parse_file_headers(lines)) as headers:
        validated = materialize(_validate_lines(_prepare_data_lines(lines), headers))
    unreadable = validated.filter(F.col("outcome") == csv_lines.UNREADABLE)
    RunStore(lines.sparkSession, rejects_path).write(
        unreadable.select("file_name", "line_no", "failed_fields", "line_text")
    )
    return validated.select("file_name", "line_no", *TRIP_FIELDS, "failed_fields")


def _validate_and_publish(
    lines: DataFrame,
    validate: Callable[[DataFrame, DataFrame], DataFrame],
    topic: Topic,
    report_dir: str,
) -> PublishReport:
    """Validate all lines once up front, then publish the valid ones and write the reports."""
    start_time = time.monotonic()
    with (
        materialized(csv_lines.parse_file_headers(lines)) as headers,
        materialized(validate(_prepare_data_lines(lines), headers)) as validated,
    ):
        is_sent = F.col("outcome") == csv_lines.SENT
        messages = encode_trips(validated.filter(is_sent)).select(
            *LINE_ORDER, "message_key", "payload"
        )
        rejected = validated.filter(~is_sent).select(
            "file_name", "line_no", "outcome", "violations", "line_text"
        )
        published, totals, _ = run_concurrently(
            lines.sparkSession,
            lambda: topic.publish(messages, LINE_ORDER),
            lambda: _write_file_report(headers, validated, f"{report_dir}/files"),
            lambda: RunStore(lines.sparkSession, f"{report_dir}/rejected_lines").write(
                rejected
            ),
        )
    throughput = totals["sent_events"] / (time.monotonic() - start_time)
    report = PublishReport(
        **totals,
        events_per_second=throughput,
        messages=decode_trusted_messages(published),
    )
    logger.info("%s; details are in %s", report, report_dir)
    return report


def _prepare_data_lines(lines: DataFrame) -> DataFrame:
    return csv_lines.filter_data_lines(ensure_parallelism(lines))


def _validate_lines(data_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Validate data lines, retaining the raw text only for those that fail."""
    raw_if_failed = F.when(F.col("outcome") != csv_lines.SENT, F.col("line_text"))
    return csv_lines.validate_lines(data_lines, headers).withColumn(
        "line_text", raw_if_failed
    )


def _write_file_report(
    headers: DataFrame, validated: DataFrame, target_path: str
) -> dict:
    """Write per-file outcome counts and return the overall totals."""
    totals = Observation()
    file_counts = csv_lines.count_outcomes(
        validated, headers.select("file_name", "accepted", "missing_columns")
    ).observe(
        totals,
        F.count_if(~F.col("accepted")).alias("refused_files"),
        *[
            sum_or_zero(name).alias(name)
            for name in ("total_events", "sent_events", "failed_events")
        ],
        F.try_divide(100 * F.sum("sent_events"), F.sum("total_events")).alias(
            "success_pct"
        ),
    )
    RunStore(validated.sparkSession, target_path).write(file_counts)
    return totals.get
