"""Remove duplicates caused by producer retries from the trip stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.functions.trips import (
    ARRIVAL_ORDER,
    LOG_POSITION,
    TRIP_FIELDS,
    TRIP_SCHEMA,
)
from ridemeter.sources.feeds import LOG_SCHEMA
from ridemeter.streaming.runtime import AppendOnlyTable, BatchId, StreamJob


class TripDeduplicationJob(StreamJob):
    """Append only the first record for each trip ID, regardless of how late its duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all rows for an ID to
    one task. This job keeps only a count per ID in state: an ID is new when its running count equals
    its count in the current batch. Both steps use partial aggregation before the shuffle.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_path: str, state_dir: str):
        super().__init__(
            AppendOnlyTable(spark, output_path, f"{LOG_SCHEMA}, {TRIP_SCHEMA}"),
            state_dir,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        trips_with_id = stream.filter("trip_id is not null")
        records = trips_with_id.select(
            "trip_id", F.struct(*ARRIVAL_ORDER, *TRIP_FIELDS[1:]).alias("copy")
        )
        running_counts = trips_with_id.groupBy("trip_id").agg(
            F.count("*").alias("copies_ever")
        )
        return records.unionByName(running_counts, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        new_trips = (
            batch_df.groupBy("trip_id")
            .agg(
                F.min("copy").alias("first"),
                (F.count("copy") == F.max("copies_ever")).alias("is_new"),
            )
            .filter("is_new")
            .select("trip_id", "first.*")
        )
        self.output.append(
            new_trips.select(*LOG_POSITION, "logged_at", *TRIP_FIELDS), batch_id
        )
