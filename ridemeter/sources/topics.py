"""Topics of keyed text messages, backed by Kafka or a directory of Parquet files.

Both backends are read as ``log_partition``, ``log_offset``, ``logged_at``, ``message_key`` and a
value column: ``payload`` for trips, ``envelope`` for dead letters.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridemeter.operators.ordering import (
    SEQUENCE,
    SLICE,
    with_row_number,
    with_row_number_from_partitions,
)
from ridemeter.sources.feeds import LOG_SCHEMA
from ridemeter.sources.files import Location, read_parquet, stream_parquet, write_once
from ridemeter.sources.scratch import materialize

SEND_ORDER = "send_order"
LOG_PARTITIONS = 16
PUBLISH_BATCH_SIZE = 1_000_000

_DELIVERY_PREFIX = "delivery-"
# ``monotonically_increasing_id`` stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


class FolderTopic:
    """A topic backed by a Parquet directory, or a single read-only file. Supports one publisher at a time.

    Messages are assigned to log partitions by key hash. Offsets increase in send order but have gaps,
    because each write task uses its own offset range. For files without log columns, each file is a
    log partition, the row index is the offset and the file modification time is the arrival time.
    """

    def __init__(self, spark: SparkSession, path: str, value_col: str = "payload"):
        self.spark = spark
        self._location = Location(spark, path)
        self._value = value_col
        self._schema = f"{LOG_SCHEMA}, message_key string, {value_col} string"

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return self._with_log_columns(reader.parquet(self._location.path))

    def read_stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return self._with_log_columns(
            stream_parquet(self.spark, self._location.path, self._schema)
        )

    def publish(
        self,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        delivery: str | None = None,
    ) -> DataFrame:
        """Append ``messages`` atomically and return the stored rows, including any extra columns.

        If given, ``order_by`` must be a unique sort key. Messages are written in that order and returned
        with a ``send_order`` row number, partitioned by the first sort column. Existing log positions
        are preserved. ``delivery`` is an idempotency key: each named delivery is published only once.
        """
        published = sorted(self._location.names_after(_DELIVERY_PREFIX))
        name = next(
            (name for name in published if name.partition("-")[2] == delivery), None
        )
        records = (
            messages.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
            if order_by
            else messages
        )
        if "log_offset" not in messages.columns:
            records = self._with_positions(records, self._next_offset(published))
        if name is None:
            sequence_number = (
                int(published[-1].partition("-")[0]) + 1 if published else 0
            )
            name = f"{sequence_number:012d}-{delivery or uuid.uuid4().hex}"
            write_once(records, self._location, _DELIVERY_PREFIX + name)
        stored = read_parquet(
            self._location / (_DELIVERY_PREFIX + name), records.schema
        )
        if not order_by:
            return stored
        indexed = stored.withColumns(
            {
                SLICE: F.shiftright("log_offset", _ROW_BITS),
                SEQUENCE: F.col("log_offset"),
            }
        )
        return with_row_number_from_partitions(indexed, order_by[:1], SEND_ORDER)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends ``messages`` with exactly-once semantics."""
        return messages.writeStream.format("parquet").option(
            "path", self._location.path
        )

    def _next_offset(self, deliveries: Sequence[str]) -> int:
        """Return the start of the first unused offset range after the latest delivery."""
        if not deliveries:
            return 0
        latest_df = read_parquet(
            self._location / (_DELIVERY_PREFIX + deliveries[-1]), LOG_SCHEMA
        )
        return (
            (latest_df.agg(F.max("log_offset")).first()[0] >> _ROW_BITS) + 1
        ) << _ROW_BITS

    @staticmethod
    def _with_positions(messages: DataFrame, start_offset: int) -> DataFrame:
        key = (
            F.col("message_key")
            if "message_key" in messages.columns
            else F.lit(None).cast("string")
        )
        return messages.withColumns(
            {
                "log_partition": F.pmod(F.xxhash64(key), LOG_PARTITIONS),
                "log_offset": F.monotonically_increasing_id() + start_offset,
                "logged_at": F.current_timestamp(),
            }
        )

    def _with_log_columns(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.coalesce("log_partition", F.xxhash64("_metadata.file_path")).alias(
                "log_partition"
            ),
            F.coalesce("log_offset", "_metadata.row_index").alias("log_offset"),
            F.coalesce("logged_at", "_metadata.file_modification_time").alias(
                "logged_at"
            ),
            "message_key",
            self._value,
        )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    # Require acks from all in-sync replicas and send compressed batches.
    PRODUCER_OPTIONS = {
        "kafka.acks": "all",
        "kafka.compression.type": "gzip",
        "kafka.batch.size": "131072",
        "kafka.linger.ms": "10",
    }

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        value_col: str = "payload",
        wave_size: int = PUBLISH_BATCH_SIZE,
    ):
        self.spark = spark
        self._wave_size = wave_size
        self._value = value_col
        self.read_options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": name,
            "startingOffsets": "earliest",
        }
        self.write_options = {
            "kafka.bootstrap.servers": servers,
            "topic": name,
            **self.PRODUCER_OPTIONS,
        }

    def read(self) -> DataFrame:
        """Read all messages still retained in the topic."""
        return self._load(self.spark.read)

    def read_stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        return self._load(self.spark.readStream)

    def publish(
        self,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        delivery: str | None = None,
    ) -> DataFrame:
        """Publish ``messages`` with at-least-once semantics and return the sent rows.

        Kafka only guarantees ordering per producer. With ``order_by``, messages therefore get a
        ``send_order`` row number, partitioned by the first sort column, and are sent in sequential
        batches of ``wave_size`` rows per group. Within a batch, one task sends all of a group's messages
        for a key. ``delivery`` is ignored because Kafka can't deduplicate on it.
        """
        if not order_by:
            self.send(outgoing := materialize(messages))
            return outgoing
        outgoing = materialize(
            with_row_number(messages, order_by[:1], order_by[1:], SEND_ORDER)
        )
        row_num = F.col(SEND_ORDER)
        for batch_start in range(
            0, outgoing.agg(F.max(row_num)).first()[0] or 0, self._wave_size
        ):
            batch_df = outgoing.filter(
                row_num.between(batch_start + 1, batch_start + self._wave_size)
            )
            self.send(
                batch_df.repartition(order_by[0], "message_key").sortWithinPartitions(
                    row_num
                )
            )
        return outgoing

    def send(self, messages: DataFrame) -> None:
        """Write ``messages`` without repartitioning and block until the brokers acknowledge them all."""
        self.to_records(messages).write.format("kafka").options(
            **self.write_options
        ).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends ``messages`` with at-least-once semantics."""
        return (
            self.to_records(messages)
            .writeStream.format("kafka")
            .options(**self.write_options)
        )

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink's key/value schema."""
        return messages.select(
            F.col("message_key").alias("key"), F.col(self._value).alias("value")
        )

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka source records to the message schema."""
        return records.select(
            F.col("partition").cast("long").alias("log_partition"),
            F.col("offset").alias("log_offset"),
            F.col("timestamp").alias("logged_at"),
            F.col("key").cast("string").alias("message_key"),
            F.col("value").cast("string").alias(self._value),
        )

    def _load(self, reader) -> DataFrame:
        # Without minPartitions, read parallelism is capped at the number of Kafka partitions.
        num_tasks = self.spark.sparkContext.defaultParallelism
        return self.from_records(
            reader.format("kafka")
            .options(**self.read_options, minPartitions=num_tasks)
            .load()
        )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, uri: str, value_col: str = "payload") -> Topic:
    """Open a Kafka topic for a ``kafka://host:port,.../name`` URI, or a folder topic for any other path."""
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(spark, uri, value_col)
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"expected kafka://host:port/topic, not {uri!r}")
    return KafkaTopic(spark, parts.netloc, parts.path.strip("/"), value_col)
