"""Exact nearest-rank percentiles: the value at ascending rank ``ceil(p * n)``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.sources.scratch import materialize

# Buckets per natural log unit, giving each a relative width of about 0.1%.
_BUCKET_RESOLUTION = 1_024


def percentiles_from_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute percentiles per key from a histogram, where ``weight_col`` is the frequency of ``value_col``.

    ``percentiles`` maps output columns to integer percentages. Null values are excluded from the
    ranking but remain in the input to the additional ``aggregates``.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(F.when(F.col(value_col).isNotNull(), F.col(weight_col)))
    cumulative = histogram.withColumns(
        {
            "_through": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_total": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    percentile_exprs = [
        F.min(
            F.when(
                F.col("_through") * 100 >= F.col("_total") * percent, F.col(value_col)
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*aggregates, *percentile_exprs)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles of a finite ``value_col`` per non-null key, at any cardinality.

    Avoids sorting entire groups. The first pass counts values in narrow logarithmic buckets to locate
    the bucket containing each target rank. The second pass sorts only that bucket's distinct values.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKET_RESOLUTION)
    bucketed = df.filter(value.isNotNull()).select(
        *keys, value_col, bucket.alias("bucket")
    )

    bucket_window = Window.partitionBy(*keys).orderBy("bucket")
    cumulative_count = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_count = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Materialize so Spark knows the size and can broadcast the buckets if small, avoiding a shuffle of the input.
    target_buckets = materialize(
        bucketed.groupBy(*keys, "bucket")
        .agg(F.count("*").alias("size"))
        .withColumns({"below": cumulative_count - F.col("size"), "total": total_count})
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("rank", F.expr("(total * percent + 99) div 100 - below"))
        .filter("rank between 1 and size")
        .select(*keys, "bucket", "percent", "rank")
    )

    value_window = (
        Window.partitionBy(*keys, "percent")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(target_buckets, [*keys, "bucket"])
        .groupBy(*keys, "percent", "rank", value_col)
        .agg(F.count("*").alias("size"))
        .withColumn("through", F.sum("size").over(value_window))
        .filter("through >= rank")
        .groupBy(*keys)
        .agg(
            *[
                F.min(F.when(F.col("percent") == percent, value)).alias(name)
                for name, percent in percentiles.items()
            ]
        )
    )
