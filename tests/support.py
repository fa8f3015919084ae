"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridemeter.sources.feeds import SCHEMAS, get_feed_path

START = datetime(2026, 3, 9, 8, tzinfo=UTC)
START_EPOCH = int(START.timestamp())


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_trip(**overrides) -> dict:
    """Build a valid trip record with optional field overrides."""
    defaults = {
        "trip_id": "trip_1",
        "region_id": 1,
        "event_time": START,
        "fare": 10.0,
        "duration": 600,
        "distance": 5.0,
    }
    return defaults | overrides


def sample(metric: str, second: float, value: float, **overrides) -> dict:
    """Build an API metric sample with optional field overrides."""
    target = {
        "cluster_name": "site",
        "job": "trip-api",
        "instance": "api.invalid:8000",
        "labels": {},
    }
    return {
        "metric_name": metric,
        **target,
        "sampled_at": timestamp_at(second),
        "sample_value": value,
    } | overrides


def add_log_columns(rows: Iterable[Mapping]) -> list[dict]:
    """Add log partition, offset and timestamp columns in row order, preserving any existing values."""
    return [
        {"log_partition": 0, "log_offset": n, "logged_at": timestamp_at(n), **row}
        for n, row in enumerate(rows)
    ]


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or a feed name. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a multi-partition DataFrame using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows)).repartition(3)


def collect_records(data: DataFrame | pa.Table, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries with timestamps in UTC, optionally sorted by ``sort_columns``."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc = pa.timestamp("us", "UTC")
    table = table.cast(
        pa.schema(
            f.with_type(utc) if pa.types.is_timestamp(f.type) else f
            for f in table.schema
        )
    )
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns or "*"))),
        key=_sort_key,
    )


def write_feeds(folder: Path, **feeds: Iterable[Mapping | tuple]) -> str:
    """Write each feed to ``folder`` as Parquet for named queries to read, and return the directory path."""
    for feed, rows in feeds.items():
        pq.write_table(make_arrow_table(feed, rows), get_feed_path(str(folder), feed))
    return str(folder)


def list_data_files(folder: Path | str) -> set[Path]:
    """Recursively list the part files under ``folder``."""
    return set(Path(folder).rglob("part-*"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the feeds in ``data_dir``."""
    with duckdb.connect() as connection:
        for feed in SCHEMAS:
            if Path(path := get_feed_path(data_dir, feed)).exists():
                connection.read_parquet(path).create_view(feed)
        return connection.sql(sql).to_arrow_table()


def flood_fill(cells: set[tuple[int, int]]) -> dict:
    """Map each grid cell to the minimum cell in its 8-connected component."""
    roots = {}
    for root in sorted(cells):
        stack = [root]
        while stack:
            cell = stack.pop()
            if cell in cells and cell not in roots:
                roots[cell] = root
                stack += [
                    (cell[0] + d_row, cell[1] + d_col)
                    for d_row in (-1, 0, 1)
                    for d_col in (-1, 0, 1)
                ]
    return roots


def assert_rows_equal(
    actual: DataFrame | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual_rows = _as_tuples(actual)
    expected_rows = _as_tuples(expected)
    for got, wanted in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _as_tuples(data: DataFrame | pa.Table | list) -> list[tuple]:
    records = data if isinstance(data, list) else collect_records(data)
    tuples = [
        tuple(row.values()) if isinstance(row, Mapping) else tuple(row)
        for row in records
    ]
    return sorted(tuples, key=_sort_key)


def _sort_key(row: tuple) -> list:
    def to_sortable(value):
        if value is None or value != value:
            return (0, repr(value))
        if isinstance(value, float):
            return (1, float(f"{value:.7g}"))
        return (1, repr(value) if isinstance(value, list | dict) else value)

    return [to_sortable(value) for value in row]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
