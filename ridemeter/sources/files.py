"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Location:
    """A file or directory on the file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def names_after(self, prefix: str) -> list[str]:
        """List child names starting with ``prefix``, with the prefix stripped. Empty if this is not a directory."""
        if not self._fs.isDirectory(self._hadoop_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def is_empty_folder(self) -> bool:
        """Check whether this is a directory with no visible files for Spark to read or infer a schema from."""
        is_dir = self._fs.isDirectory(self._hadoop_path)
        return is_dir and all(
            name.startswith(("_", ".")) for name in self.names_after("")
        )

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._hadoop_path).getLen()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")


class OwnFolder(Location):
    """A randomly named directory created by this process, which may only delete directories it owns."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")
        self.is_published = False
        self.make_folder()

    def publish(self, target: Location) -> "OwnFolder":
        """Rename this directory to ``target`` so that readers see all of its contents at once."""
        self.move_to(target)
        self.path, self._hadoop_path, self.is_published = (
            target.path,
            target._hadoop_path,
            True,
        )
        return self

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)


@contextmanager
def draft_folder(parent: Location) -> Iterator[OwnFolder]:
    """Yield a staging directory hidden from readers of ``parent``, and delete it on exit unless published."""
    staging_dir = OwnFolder(parent / "_drafts", "draft")
    try:
        yield staging_dir
    finally:
        if not staging_dir.is_published:
            staging_dir.remove()


def write_once(df: DataFrame, parent: Location, name: str) -> None:
    """Atomically publish ``df`` as Parquet at ``parent / name``, unless the target exists or ``df`` is empty."""
    with draft_folder(parent) as staging_dir:
        df.write.parquet(staging_dir.path, mode="append")
        if (
            not (parent / name).exists()
            and not read_parquet(staging_dir, df.schema).isEmpty()
        ):
            staging_dir.publish(parent / name)


def read_parquet(location: Location, schema: StructType | str) -> DataFrame:
    """Read Parquet files recursively, returning an empty DataFrame if ``location`` does not exist."""
    if not location.exists():
        return create_empty_df(location.spark, schema)
    return (
        location.spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(location.path)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.read.schema(schema).parquet().limit(0)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files in a directory tree."""
    location = Location(spark, path)
    source_path = location.path
    if location.is_file():
        # The streaming file source only accepts directories and glob patterns.
        source_path = f"{source_path[:-1]}[{source_path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(source_path)
    )
