"""Ordering and scheduling for replaying recorded trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.times import seconds_between
from ridemeter.functions.trips import LOG_POSITION, TRIP_FIELDS
from ridemeter.operators.evaluation import scalar_aggregate
from ridemeter.operators.ordering import (
    BLOCK,
    top_n_per_key,
    in_own_block,
    with_row_number,
    explode_overlapping_blocks,
)

REPLAY_ORDER = ("event_time", *LOG_POSITION)

_ROWS_PER_BLOCK = 65_536


def get_earliest_trips(trips: DataFrame, limit: int) -> DataFrame:
    """Return the earliest ``limit`` trips, valid or not, with their ``replay_rank``."""
    timestamped = trips.filter("event_time is not null").select(
        *LOG_POSITION, *TRIP_FIELDS
    )
    return top_n_per_key(timestamped, [], REPLAY_ORDER, limit, "replay_rank").select(
        "replay_rank", *timestamped.columns
    )


def build_replay_schedule(trips: DataFrame, speed: float) -> DataFrame:
    """Compute each trip's send time in a single replay, dividing the original gaps between events by ``speed``."""
    if not speed > 0:
        raise ValueError(f"speed must be positive, but is {speed}")
    timestamped = trips.filter("event_time is not null").select(*REPLAY_ORDER)
    send_order = F.col("send_order")
    previous_time = F.lag("event_time").over(
        Window.partitionBy(BLOCK).orderBy(send_order)
    )
    return (
        explode_overlapping_blocks(
            with_row_number(timestamped, [], REPLAY_ORDER, "send_order"),
            send_order,
            _ROWS_PER_BLOCK,
            reach=1,
        )
        .withColumn("previous_time", F.coalesce(previous_time, "event_time"))
        .filter(in_own_block(send_order, _ROWS_PER_BLOCK))
        .select(
            *LOG_POSITION,
            "event_time",
            "send_order",
            (seconds_between("previous_time", "event_time") / speed).alias(
                "wait_seconds"
            ),
            (
                seconds_between(
                    scalar_aggregate(timestamped, F.min("event_time")), "event_time"
                )
                / speed
            ).alias("send_after_seconds"),
        )
    )
