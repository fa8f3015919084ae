"""Shared runtime for streaming jobs: query startup, checkpointing and micro-batch commits."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridemeter.sources.files import Location, read_parquet, write_once

logger = logging.getLogger(__name__)

_STATE_STORE = "spark.sql.streaming.stateStore"
# RocksDB keeps state on disk so it can exceed memory. Changelog checkpointing saves only each batch's changes.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class BatchId(NamedTuple):
    """A micro-batch identifier: the streaming query ID and the batch number."""

    stream: str
    number: int


class Sink(Protocol):
    """A readable destination for a job's output."""

    def read(self) -> DataFrame: ...


class AppendOnlyTable:
    """A Parquet table with idempotent appends and one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._root = Location(spark, path)
        self._schema = schema

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        write_once(df, self._root, f"batch={batch_id.stream}-{batch_id.number}")

    def read(self) -> DataFrame:
        return read_parquet(self._root, self._schema)


class StreamJob(ABC):
    """Base class for streaming jobs with exactly-once semantics.

    ``state_dir`` holds everything needed for a restart. Spark may replay a batch after a failure.
    Replays are idempotent because a batch reads only state from earlier batches and so writes the
    same rows. A replayed batch must still be evaluated, or Spark's state store would not advance.
    """

    output_mode = "append"

    def __init__(self, output: Sink, state_dir: str):
        self.output = output
        self.state = state_dir

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write one micro-batch of the stream returned by :meth:`prepare`."""

    def result(self) -> DataFrame:
        """Return the output written so far."""
        return self.output.read()

    def start(self, stream: DataFrame, every: int | None = None) -> StreamingQuery:
        """Start the query. ``every`` is the trigger interval in seconds; if None, process available data and stop."""

        def process_batch(df: DataFrame, number: int) -> None:
            self.apply(
                df,
                BatchId(
                    df.sparkSession.sparkContext.getLocalProperty(
                        "sql.streaming.queryId"
                    ),
                    number,
                ),
            )
            logger.info("%s stored batch %d", type(self).__name__, number)

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return start_query(stream.sparkSession, writer, self.state, every)


def start_query(
    spark: SparkSession, writer: DataStreamWriter, state_dir: str, every: int | None
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint under ``state_dir``."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    # Adaptive query execution can't repartition state, so match the partition count to the cluster's parallelism.
    settings = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    with _QUERY_START_LOCK, _temporary_conf_defaults(spark, settings):
        return (
            writer.option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Queries keep the config they start with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
