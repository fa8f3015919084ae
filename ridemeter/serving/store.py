"""Last-write-wins serving store for JSON window metrics, keyed by ``region:R:window:S``.

These functions operate on *writes*: rows of ``write_id``, ``written_at``, ``store_key`` and
``store_value``. A full write log and the current snapshot of a :class:`MetricsStore` share
this schema.
"""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.functions import strict_json
from ridemeter.functions.logic import all_of
from ridemeter.functions.numbers import is_integral
from ridemeter.functions.text import is_full_match
from ridemeter.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, add_seconds
from ridemeter.metrics.windows import METRICS, PERCENTILES, WINDOW_COLUMNS, WINDOW_KEY
from ridemeter.operators.evaluation import scalar_aggregate, with_pushdown_barrier
from ridemeter.sources.feeds import SCHEMAS
from ridemeter.sources.files import Location
from ridemeter.sources.keyed import KeyedTable
from ridemeter.sources.layout import PartitionLayout
from ridemeter.sources.runs import RunStore

TTL_SECONDS = HOUR
# Partitioned and sorted for lookups by time and region.
WINDOW_LAYOUT = PartitionLayout("window_start", WINDOW_KEY)

# Maps each column to its JSON field name in a stored value.
VALUE_FIELDS = {
    "region_id": "regionId",
    "window_start": "windowStart",
    "window_end": "windowEnd",
    "trip_count": "tripCount",
    "avg_fare": "avgFare",
    "total_distance": "totalDistance",
    "avg_duration": "avgDuration",
    "p50_duration": "p50Duration",
    "p95_duration": "p95Duration",
}

_JSON_READER = strict_json.JsonReader(
    "_tokens", dict.fromkeys(VALUE_FIELDS.values(), float)
)
_TIMESTAMP_FIELDS = ("window_start", "window_end")
_KEY_NUMBER_PATTERN = r"(?:0|[1-9]\d{0,9})"


def build_window_key() -> Column:
    """Build the store key from ``region_id`` and ``window_start``."""
    return F.concat_ws(
        ":",
        F.lit("region"),
        "region_id",
        F.lit("window"),
        F.unix_seconds("window_start"),
    )


def is_window_key() -> Column:
    """Check whether ``store_key`` is a window key. The store also holds other kinds of keys."""
    return is_full_match(
        F.col("store_key"), f"region:{_KEY_NUMBER_PATTERN}:window:{_KEY_NUMBER_PATTERN}"
    )


def filter_window_writes(writes_df: DataFrame) -> DataFrame:
    """Keep writes to window keys and parse ``region_id`` and ``window_start`` from the key."""
    return writes_df.filter(is_window_key()).withColumns(
        {"region_id": _parse_key_part(2), "window_start": _parse_key_window_start()}
    )


def get_latest_writes(writes_df: DataFrame) -> DataFrame:
    """Return the latest write and the ``write_count`` for each key."""
    latest_write = F.max(F.struct("written_at", "write_id", "store_value"))
    latest_df = writes_df.groupBy("store_key").agg(
        latest_write.alias("last"), F.count("*").alias("write_count")
    )
    return latest_df.select("store_key", "last.*", "write_count")


def encode_windows(metrics_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize metrics to ``store_key`` and ``store_value`` with times in epoch seconds, keeping ``passthrough_cols``."""
    fields = [
        (F.unix_seconds(name) if name in _TIMESTAMP_FIELDS else F.col(name)).alias(
            json_key
        )
        for name, json_key in VALUE_FIELDS.items()
    ]
    return metrics_df.select(
        build_window_key().alias("store_key"),
        F.to_json(F.struct(*fields)).alias("store_value"),
        *passthrough_cols,
    )


def with_decoded_value(writes_df: DataFrame) -> DataFrame:
    """Add a typed ``value`` struct decoded from ``store_value``, or null if the stored value is invalid.

    A valid value is a JSON object with an integral trip count and a number in every other field.
    Only the percentiles are optional.
    """
    helper_cols, is_valid, value = _build_decode_expressions()
    validated_df = with_pushdown_barrier(
        _JSON_READER.read(writes_df, "store_value").withColumns(helper_cols),
        "_readable",
        is_valid,
    )
    return validated_df.select(
        *writes_df.columns, F.when(F.col("_readable"), value).alias("value")
    )


def decode_latest_writes(writes_df: DataFrame) -> DataFrame:
    """Decode each key's latest write into ``value``, setting ``problem`` if it cannot be served."""
    problem = F.when(~is_window_key(), "foreign_key").when(
        F.col("value").isNull(), "unreadable_value"
    )
    return with_decoded_value(get_latest_writes(writes_df)).withColumn(
        "problem", problem
    )


def extract_entries(decoded_df: DataFrame) -> DataFrame:
    """Extract valid, typed *entries* from :func:`decode_latest_writes` output. Region and time come from the key."""
    return decoded_df.filter("problem is null").select(
        _parse_key_part(2).alias("region_id"),
        _parse_key_window_start().alias("window_start"),
        add_seconds(_parse_key_window_start(), MINUTE).alias("window_end"),
        *[f"value.{name}" for name in METRICS],
        "written_at",
        "write_count",
    )


def with_expiry(
    latest_df: DataFrame, ttl_seconds: int = TTL_SECONDS, as_of: datetime | None = None
) -> DataFrame:
    """Add ``expires_at`` and ``expired``. ``as_of`` defaults to the latest write time. Only window keys expire."""
    reference_time = (
        scalar_aggregate(latest_df, F.max("written_at"))
        if as_of is None
        else F.lit(as_of)
    )
    expiry_df = latest_df.withColumn(
        "expires_at", F.when(is_window_key(), add_seconds("written_at", ttl_seconds))
    )
    return expiry_df.withColumn(
        "expired", F.coalesce(F.col("expires_at") <= reference_time, F.lit(False))
    )


class MetricsStore:
    """Parquet-backed store at ``path/run=N/event_date=D``, with each window key's region and start as columns.

    Upserts append files to the current run. A full overwrite, such as on expiry, starts a new run.
    """

    _COLUMNS = ("write_id", "written_at", "store_key", "store_value")
    _SCHEMA = f"{SCHEMAS['store_writes']}, region_id bigint, window_start timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._runs = RunStore(spark, path)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the latest write per key, optionally limited to the ``store_key`` values in ``keys_df``."""
        lookup_keys_df = (
            None
            if keys_df is None
            else _with_key_parts(keys_df).select("store_key", "window_start")
        )
        return (
            self._table(self._runs.folder()).read(lookup_keys_df).select(*self._COLUMNS)
        )

    def read_windows(self) -> DataFrame:
        """Read ``store_key`` and the decoded fields of every valid value."""
        decoded_df = with_decoded_value(self.read()).filter("value is not null")
        return decoded_df.select(
            "store_key", *[f"value.{name}" for name in WINDOW_COLUMNS]
        )

    def restore(self, writes_df: DataFrame) -> None:
        """Rebuild the store from the latest write per key in a write log."""
        self.replace(get_latest_writes(writes_df))

    def replace(self, latest_df: DataFrame) -> None:
        """Overwrite the store with ``latest_df``, which must have one write per key."""
        with self._runs.next_run() as run_dir:
            self._table(run_dir).upsert(_with_key_parts(latest_df))

    def upsert(self, encoded_df: DataFrame, write_id: int = 0) -> None:
        """Upsert the output of :func:`encode_windows`, fully replacing any existing values for its keys."""
        metadata_cols = {
            "write_id": F.lit(write_id),
            "written_at": F.current_timestamp(),
        }
        self._table(self._runs.folder()).upsert(
            _with_key_parts(encoded_df).withColumns(metadata_cols)
        )

    def _table(self, run_dir: Location) -> KeyedTable:
        return KeyedTable(
            run_dir.spark, run_dir.path, self._SCHEMA, ["store_key"], WINDOW_LAYOUT
        )


def open_window_table(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    """Open a typed table keyed by region and window."""
    return KeyedTable(spark, path, schema, WINDOW_KEY, WINDOW_LAYOUT)


@cache
def _build_decode_expressions() -> tuple[dict[str, Column], Column, Column]:
    """Build the helper columns, validity predicate and decoded struct. Cached because lookups use them often."""
    helper_cols = {
        f"_{name}": strict_json.number_value(_JSON_READER.token(json_key))
        for name, json_key in VALUE_FIELDS.items()
    }
    numeric_cols = {name: F.col(f"_{name}") for name in VALUE_FIELDS}
    typed_cols = (
        numeric_cols
        | {
            name: numeric_cols[name].try_cast("long")
            for name in ("region_id", "trip_count")
        }
        | {
            name: F.timestamp_micros(
                F.rint(numeric_cols[name] * MICROS_PER_SECOND).try_cast("long")
            )
            for name in _TIMESTAMP_FIELDS
        }
    )
    has_required_fields = all_of(
        numeric_cols[name].isNotNull()
        for name in VALUE_FIELDS
        if name not in PERCENTILES
    )
    is_valid = (
        has_required_fields
        & is_integral(numeric_cols["trip_count"])
        & typed_cols["trip_count"].isNotNull()
    )
    return (
        helper_cols,
        is_valid,
        F.struct(*[column.alias(name) for name, column in typed_cols.items()]),
    )


def _with_key_parts(writes_df: DataFrame) -> DataFrame:
    key_parts = {
        "region_id": _parse_key_part(2),
        "window_start": _parse_key_window_start(),
    }
    return writes_df.withColumns(
        {name: F.when(is_window_key(), part) for name, part in key_parts.items()}
    )


def _parse_key_part(position: int) -> Column:
    return F.substring_index(
        F.substring_index("store_key", ":", position), ":", -1
    ).try_cast("long")


def _parse_key_window_start() -> Column:
    return F.timestamp_micros(
        F.try_multiply(_parse_key_part(4), F.lit(MICROS_PER_SECOND))
    )
