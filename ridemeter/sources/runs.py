"""Versioned outputs, where each run writes a full snapshot to the partition ``path/run=N``.

The highest run number is the current result. ``spark.read`` can load one run, or all runs with a
``run`` column. Earlier runs are kept only as history, and a retention policy may delete them at any time.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemeter.sources.files import Location, OwnFolder, draft_folder, create_empty_df
from ridemeter.sources.layout import PartitionLayout

# A long-running writer, such as a stream, retains this many of its own runs and deletes its older ones.
KEPT_RUNS = 20

_RUN_PREFIX = "run="


class RunStore:
    """A single-writer store of runs at ``path``. Given a ``schema``, it reads as empty before the first run."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._format = file_format
        self._options = options or {}
        self._own: deque[OwnFolder] = deque()

    def newest(self) -> int:
        """Return the current run number, or -1 if there are no runs."""
        return max(map(int, self._root.names_after(_RUN_PREFIX)), default=-1)

    def folder(self, run_id: int | None = None) -> Location:
        """Return a run's directory. Defaults to the current run, or run 0 if there are none yet."""
        return (
            self._root
            / f"{_RUN_PREFIX}{max(self.newest(), 0) if run_id is None else run_id}"
        )

    def read(self, run_id: int | None = None) -> DataFrame:
        """Read the given run, defaulting to the current one."""
        run_id = self.newest() if run_id is None else run_id
        if run_id >= 0:
            return self._scan(self.folder(run_id), self._schema)
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been written to {self._root.path}")
        return create_empty_df(self._spark, self._schema)

    def write(
        self, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Publish ``rows`` as a new run unless they match the current run, and return the stored rows."""
        run_id = self.newest()
        with draft_folder(self._root) as staging_dir:
            self._save(rows, staging_dir, layout)
            if run_id < 0 or self._digest(staging_dir) != self._digest(
                self.folder(run_id)
            ):
                run_id += 1
                self._publish(staging_dir, run_id)
        return self._scan(self.folder(run_id), rows.schema).select(*rows.columns)

    def write_numbered(self, rows: DataFrame, run_id: int) -> None:
        """Write ``rows`` as the given run unless it exists, making micro-batch replays idempotent."""
        if not self.folder(run_id).exists():
            with draft_folder(self._root) as staging_dir:
                self._save(rows, staging_dir)
                self._publish(staging_dir, run_id)

    @contextmanager
    def next_run(self) -> Iterator[Location]:
        """Yield a staging directory and publish it as the next run only if the block succeeds."""
        with draft_folder(self._root) as staging_dir:
            yield staging_dir
            self._publish(staging_dir, self.newest() + 1)

    def _save(
        self, rows: DataFrame, folder: Location, layout: PartitionLayout | None = None
    ) -> None:
        if layout is None:
            rows.write.save(folder.path, self._format, "append", **self._options)
        else:
            layout.append(rows, folder.path)

    def _scan(self, folder: Location, schema: StructType | str | None) -> DataFrame:
        return self._spark.read.load(folder.path, self._format, schema, **self._options)

    def _digest(self, folder: Location) -> Row | None:
        if folder.is_empty_folder():
            return None
        row_hash = F.xxhash64(
            F.to_json(
                F.struct("*"), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
            )
        )
        return (
            self._scan(folder, None)
            .agg(F.count("*"), F.sum(row_hash.cast("decimal(20)")))
            .first()
        )

    def _publish(self, staging_dir: OwnFolder, run_id: int) -> None:
        self._own.append(staging_dir.publish(self.folder(run_id)))
        if len(self._own) > KEPT_RUNS:
            self._own.popleft().remove()


def resolve_current_dir(spark: SparkSession, path: str) -> Location:
    """Return the current run's directory under ``path``, or ``path`` itself if it has no runs."""
    run_store = RunStore(spark, path)
    latest_run_id = run_store.newest()
    return (
        run_store.folder(latest_run_id) if latest_run_id >= 0 else Location(spark, path)
    )
