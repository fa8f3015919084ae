"""Parse numbered CSV lines into typed, validated trips, using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.logic import all_of
from ridemeter.functions.numbers import finite, parse_decimal, truncate_to_int
from ridemeter.functions.text import (
    split_csv_line,
    format_failed_checks,
    is_full_match,
    strip,
)
from ridemeter.functions.times import parse_iso_time
from ridemeter.functions.trips import RANGES, TRIP_FIELDS, violations
from ridemeter.operators.evaluation import with_pushdown_barrier
from ridemeter.operators.joins import salted_lookup_join

SENT = "sent"
UNREADABLE = "unreadable"
INVALID = "invalid"

_IS_DATA_LINE = "line_no > 1 and ltrim(line_text) != ''"
_FIELD_PARSERS = {
    "trip_id": lambda text: F.nullif(text, F.lit("")),
    "region_id": lambda number: truncate_to_int(number).cast("long"),
    "event_time": parse_iso_time,
    "fare": finite,
    "duration": truncate_to_int,
    "distance": finite,
}


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and lines that are empty or contain only spaces."""
    return lines.filter(_IS_DATA_LINE)


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``accepted`` flag, ``missing_columns``, ``data_lines`` count and column layout.

    The layout consists of the header's ``cell_count`` and ``places``, the column index of each trip field.
    """
    line_counts = lines.groupBy("file_name").agg(
        F.count_if(F.expr(_IS_DATA_LINE)).alias("data_lines")
    )
    headers = lines.filter("line_no = 1").select(
        "file_name", split_csv_line(F.col("line_text")).alias("names")
    )
    column_indexes = {
        field: F.array_position("names", field).cast("int") - 1 for field in TRIP_FIELDS
    }
    missing_columns = format_failed_checks(
        {field: index >= 0 for field, index in column_indexes.items()}
    )
    return line_counts.join(headers, "file_name", "left").select(
        "file_name",
        (missing_columns == "").alias("accepted"),
        missing_columns.alias("missing_columns"),
        "data_lines",
        F.array_size("names").alias("cell_count"),
        F.struct(
            *[index.alias(field) for field, index in column_indexes.items()]
        ).alias("places"),
    )


def validate_lines(data_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse and validate the data lines of the accepted files.

    A field is null if its cell is empty or unparseable, and is then listed in ``failed_fields``.
    ``violations`` also lists the fields that fail validation. ``outcome`` summarizes both.
    If ``headers`` is materialized and small, the lines are not shuffled.
    """
    cells = F.col("cells")
    cell_count_matches = F.size(cells) == F.col("cell_count")
    # Skip trimming for lines with only visible ASCII characters, which covers nearly all lines.
    trimmed_cells = F.when(
        is_full_match(F.col("line_text"), "[!-~]*+"), cells
    ).otherwise(F.transform(cells, strip))
    parsed_lines = (
        salted_lookup_join(
            data_lines,
            headers.filter("accepted"),
            ["file_name"],
            "data_lines",
            ["line_no"],
        )
        .withColumn("cells", split_csv_line(F.col("line_text")))
        .withColumn(
            "raw_trip_id", F.when(cell_count_matches, F.get(cells, "places.trip_id"))
        )
        .withColumn("cells", F.when(cell_count_matches, trimmed_cells))
        .withColumns({field: F.get(cells, f"places.{field}") for field in TRIP_FIELDS})
        .withColumns({field: parse_decimal(F.col(field)) for field in RANGES})
        .withColumns(
            {field: parse(F.col(field)) for field, parse in _FIELD_PARSERS.items()}
        )
    )
    parse_checks = {field: F.col(field).isNotNull() for field in sorted(TRIP_FIELDS)}
    outcome = (
        F.when(F.col("violations") == "", SENT)
        .when(all_of(parse_checks.values()), INVALID)
        .otherwise(UNREADABLE)
    )
    return with_pushdown_barrier(
        parsed_lines, "violations", violations(_get_untrimmed_field)
    ).select(
        *data_lines.columns,
        *TRIP_FIELDS,
        format_failed_checks(parse_checks).alias("failed_fields"),
        "violations",
        outcome.alias("outcome"),
    )


def count_outcomes(validated_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add per-file counts of sent, unreadable and invalid lines to ``files``."""
    outcome = F.col("outcome")
    counts = {
        "total_events": F.count("*"),
        "sent_events": F.count_if(outcome == SENT),
        "failed_events": F.count_if(outcome != SENT),
        "unreadable_events": F.count_if(outcome == UNREADABLE),
        "invalid_events": F.count_if(outcome == INVALID),
    }
    counts_by_file = validated_lines.groupBy("file_name").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return (
        files.join(counts_by_file, "file_name", "left")
        .fillna(0, list(counts))
        .withColumn(
            "success_pct", F.try_divide(100 * F.col("sent_events"), "total_events")
        )
    )


def _get_untrimmed_field(field: str) -> Column:
    """Return the column to validate, using the raw ``trip_id`` because its length limit applies before trimming."""
    return F.col("raw_trip_id" if field == "trip_id" else field)
