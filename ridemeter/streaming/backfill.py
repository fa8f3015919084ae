"""Replay historical data through a streaming job as a sequence of input batches (deliveries)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.operators.evaluation import scalar_aggregate
from ridemeter.sources.files import stream_parquet
from ridemeter.sources.scratch import materialize, temporary_folder
from ridemeter.streaming.runtime import StreamJob, await_all

DELIVERY_COLUMN = "delivery"
NUM_DELIVERIES = 3


def assign_deliveries_by_time(
    df: DataFrame, time_col: str, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Add ``DELIVERY_COLUMN`` by splitting ``time_col`` into ``num_deliveries`` equal-width buckets."""
    micros = F.unix_micros(time_col)
    return df.withColumn(
        DELIVERY_COLUMN,
        _compute_bucket_index(
            micros, scalar_aggregate(df, _compute_bounds(micros)), num_deliveries
        ),
    )


def assign_deliveries_by_offset(
    df: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Add ``DELIVERY_COLUMN`` by splitting each log partition's offset range into equal-width buckets."""
    offset = F.col("log_offset")
    offset_bounds = materialize(
        df.groupBy("log_partition").agg(_compute_bounds(offset).alias("span"))
    )
    delivery = _compute_bucket_index(offset, F.col("span"), num_deliveries)
    return (
        df.join(offset_bounds, "log_partition")
        .withColumn(DELIVERY_COLUMN, delivery)
        .drop("span")
    )


def assign_deliveries_by_hash(
    df: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Add ``DELIVERY_COLUMN`` by hashing unordered rows evenly into ``num_deliveries`` buckets."""
    return df.withColumn(
        DELIVERY_COLUMN, F.pmod(F.xxhash64(*df.columns), num_deliveries)
    )


def backfill(job: StreamJob, df: DataFrame) -> None:
    """Run a new ``job`` over ``df`` in ``DELIVERY_COLUMN`` order, restarting it for each delivery."""
    spark = df.sparkSession
    prefix = f"{DELIVERY_COLUMN}="
    with temporary_folder(spark, "backfill") as temp_dir:
        staging_dir = temp_dir / "waiting"
        input_dir = temp_dir / "inbox"
        df.write.partitionBy(DELIVERY_COLUMN).parquet(staging_dir.path)
        input_dir.make_folder()
        stream = stream_parquet(spark, input_dir.path, df.drop(DELIVERY_COLUMN).schema)
        for delivery in sorted(map(int, staging_dir.names_after(prefix))):
            (staging_dir / f"{prefix}{delivery}").move_to(input_dir / str(delivery))
            await_all(job.start(stream))


def _compute_bounds(value: Column) -> Column:
    return F.struct(
        F.min(value).cast("double").alias("low"),
        F.max(value).cast("double").alias("high"),
    )


def _compute_bucket_index(value: Column, bounds: Column, num_buckets: int) -> Column:
    return F.floor(
        (value - bounds["low"]) / (bounds["high"] - bounds["low"] + 1) * num_buckets
    )
