"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridemeter.sources.files import Location, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridemeter-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    temp_dir = _create_temp_dir(spark, label)
    temp_dir.remove_on_exit()
    return temp_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to shared Parquet storage and reading them back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it
    allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    return _round_trip_parquet(rows, create_scratch_dir(rows.sparkSession, "stage"))


def materialize_small(rows: DataFrame, most_in_plan: int = 10_000) -> DataFrame:
    """Materialize a typically small result on the driver, using :func:`materialize` above ``most_in_plan`` rows."""
    arrow_table = rows.limit(most_in_plan + 1).toArrow()
    return (
        rows.sparkSession.createDataFrame(arrow_table, rows.schema)
        if len(arrow_table) <= most_in_plan
        else materialize(rows)
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[Location]:
    """Yield an empty shared directory and delete it when the context exits."""
    temp_dir = _create_temp_dir(spark, label)
    try:
        yield temp_dir
    finally:
        temp_dir.remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    with temporary_folder(rows.sparkSession, "stage") as temp_dir:
        yield _round_trip_parquet(rows, temp_dir.path)


def _create_temp_dir(spark: SparkSession, label: str) -> OwnFolder:
    return OwnFolder(Location(spark, get_shared_dir(spark)), f"ridemeter-{label}")


def _round_trip_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
