"""CSV I/O: raw line ingestion with line numbers, and lossless trip exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.functions.times import format_iso_timestamp
from ridemeter.functions.trips import TRIP_FIELDS, TRIP_SCHEMA
from ridemeter.operators.ordering import (
    SEQUENCE,
    SLICE,
    with_row_number_from_partitions,
)
from ridemeter.sources.runs import RunStore, resolve_current_dir
from ridemeter.sources.scratch import materialize

# RFC 4180 quoting, with whitespace preserved and line breaks allowed in quoted fields.
_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, directory or export as ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in parallel splits, and line numbers are reconstructed afterwards.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(
        resolve_current_dir(spark, path).path
    )
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias(SLICE),
        F.monotonically_increasing_id().alias(SEQUENCE),
        F.col("value").alias("line_text"),
    )
    return with_row_number_from_partitions(
        materialize(lines_df), ["file_name"], "line_no"
    ).select("file_name", "line_no", "line_text")


def write_trips_csv(trips_df: DataFrame, path: str) -> str:
    """Write ``trips_df`` as the current export at ``path`` and return its output directory."""
    export_store = RunStore(
        trips_df.sparkSession, path, file_format="csv", options=_EXPORT_OPTIONS
    )
    export_store.write(
        trips_df.select(*TRIP_FIELDS).withColumn(
            "event_time", format_iso_timestamp("event_time")
        )
    )
    return export_store.folder().path


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export at ``path`` with the trip schema."""
    reader = spark.read.schema(TRIP_SCHEMA).options(**_EXPORT_OPTIONS, mode="FAILFAST")
    return reader.csv(resolve_current_dir(spark, path).path)
