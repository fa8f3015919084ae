"""Point-in-time features that use only data available when a trip arrived."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, interval_index
from ridemeter.functions.trips import LOG_POSITION
from ridemeter.ingest.validation import filter_valid_trips
from ridemeter.operators.joins import salted_lookup_join
from ridemeter.operators.ordering import with_trailing_sums
from ridemeter.sources.scratch import materialize

_SUM_COLUMNS = ("trips", "fare", "distance", "duration")


def compute_recent_activity(trips: DataFrame, minutes: int = 15) -> DataFrame:
    """Compute the region's trip count, mean fare and speed over the ``minutes`` before each valid trip arrived.

    The computation is partitioned by region and minute. Trips with the same region and timestamp are
    pre-aggregated to limit skew, then joined back to their shared result.
    """
    arrivals = filter_valid_trips(trips).select(
        *LOG_POSITION,
        "region_id",
        interval_index("logged_at", MINUTE).alias("minute"),
        F.pmod(F.unix_micros("logged_at"), MINUTE * MICROS_PER_SECOND).alias("micros"),
        F.lit(1).alias("trips"),
        *_SUM_COLUMNS[1:],
    )
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    join_keys = ["region_id", "minute", "micros"]
    per_timestamp = materialize(
        arrivals.groupBy(*join_keys).agg(*sums, F.count("*").alias("sharing"))
    )
    lookback = materialize(
        _compute_lookback_totals(
            per_timestamp,
            per_timestamp.groupBy("region_id", "minute").agg(*sums),
            minutes,
        )
    )
    recent = salted_lookup_join(
        arrivals.drop(*_SUM_COLUMNS), lookback, join_keys, "sharing", LOG_POSITION
    )

    def null_if_no_trips(value: Column) -> Column:
        return F.when(F.col("trips") > 0, F.greatest(value, F.lit(0.0)))

    return recent.select(
        *LOG_POSITION,
        "region_id",
        F.col("trips").alias("recent_trips"),
        null_if_no_trips(F.try_divide("fare", "trips")).alias("recent_avg_fare"),
        null_if_no_trips(F.try_divide("distance", F.col("duration") / HOUR)).alias(
            "recent_speed_kmh"
        ),
    )


def _compute_lookback_totals(
    arrivals: DataFrame, per_minute: DataFrame, minutes: int
) -> DataFrame:
    """Replace each row's totals with the totals over its lookback window.

    A sliding frame would re-aggregate the whole lookback window for every row. Instead, each minute
    starts from the trailing totals of the preceding minutes, and a running sum adds each trip when
    it arrives and subtracts it when it expires.
    """
    totals = {name: F.col(name) for name in _SUM_COLUMNS}
    initial_totals = with_trailing_sums(
        per_minute, ["region_id"], "minute", (-minutes, -1), totals
    )
    sign = F.col("sign")
    deltas = arrivals.withColumn("sign", F.explode(F.lit([1, -1]))).withColumns(
        {
            "minute": F.col("minute") + F.when(sign < 0, minutes).otherwise(0),
            **{name: total * sign for name, total in totals.items()},
        }
    )
    preceding = (
        Window.partitionBy("minute", "region_id")
        .orderBy("micros")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        deltas.unionByName(
            initial_totals.withColumn("micros", F.lit(-1)), allowMissingColumns=True
        )
        .withColumns(
            {name: F.sum(total).over(preceding) for name, total in totals.items()}
        )
        .filter(sign > 0)
    )
