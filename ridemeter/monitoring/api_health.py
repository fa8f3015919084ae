"""API latency quantiles and error ratio, computed from the API's counters."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.functions.numbers import (
    TOLERANCE,
    exceeds,
    finite,
    parse_decimal,
    sum_or_zero,
)
from ridemeter.monitoring.series import counter_rates, label

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
ERROR_THRESHOLD = 0.1


def compute_latency_quantiles(buckets: DataFrame) -> DataFrame:
    """Interpolate latency quantiles per instance, handler and tick from cumulative histogram bucket samples."""
    keys = ["tick", "cluster_name", "instance", "handler"]
    bound = F.when(label("le") == "+Inf", math.inf).otherwise(
        finite(parse_decimal(label("le")))
    )
    by_bound = Window.partitionBy(*keys).orderBy("bound")
    # Cumulative buckets must be non-decreasing, so enforce monotonicity with a running maximum.
    bucket_rates = (
        counter_rates(buckets)
        .withColumns({"handler": label("handler"), "bound": bound})
        .groupBy(*keys, "bound")
        .agg(F.sum("rate").alias("rate"))
        .filter("bound > 0")
        .withColumns(
            {
                "lower_bound": F.lag("bound", default=0.0).over(by_bound),
                "below": F.coalesce(
                    F.max("rate").over(
                        by_bound.rowsBetween(Window.unboundedPreceding, -1)
                    ),
                    F.lit(0.0),
                ),
                "total": F.max("rate").over(
                    by_bound.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )
    lower = F.col("lower_bound")
    upper = F.col("bound")
    prev_rate = F.col("below")
    cumulative_rate = F.greatest(prev_rate, "rate")

    def interpolate(fraction: float) -> Column:
        rank = F.col("total") * fraction
        is_target_bucket = (cumulative_rate >= rank - TOLERANCE) & (
            (lower == 0) | (prev_rate < rank - TOLERANCE)
        )
        position = F.coalesce(
            F.try_divide(rank - prev_rate, cumulative_rate - prev_rate), F.lit(0.0)
        )
        interpolated = F.when(upper == math.inf, lower).otherwise(
            lower + (upper - lower) * position
        )
        return F.max(F.when(is_target_bucket, interpolated))

    is_complete = F.bool_or((upper == math.inf) & (lower > 0) & (F.col("total") > 0))
    return (
        bucket_rates.groupBy(*keys)
        .agg(
            is_complete.alias("complete"),
            *[interpolate(fraction).alias(name) for name, fraction in QUANTILES.items()]
        )
        .filter("complete")
        .select("cluster_name", "instance", "handler", "tick", *QUANTILES)
    )


def compute_error_ratio(
    requests: DataFrame, threshold: float = ERROR_THRESHOLD
) -> DataFrame:
    """Compute the 5xx error ratio per instance and tick. Rates are summed before dividing."""
    is_server_error = label("status_code").like("5__")
    return (
        counter_rates(requests)
        .groupBy("cluster_name", "instance", "tick")
        .agg(
            F.sum("rate").alias("total_rate"),
            sum_or_zero(F.when(is_server_error, F.col("rate"))).alias("error_rate"),
        )
        .withColumn("error_ratio", F.try_divide("error_rate", "total_rate"))
        .withColumn("breached", exceeds("error_ratio", threshold))
    )
