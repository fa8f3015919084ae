"""Gap filling for sparse time series, so that models also see periods with no activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemeter.operators.ordering import BLOCK, in_own_block, explode_overlapping_blocks


def with_missing_steps(
    df: DataFrame, step_col: str, key_col: str, key_values: Column, longest_gap: int
) -> DataFrame:
    """Add a null-filled row for each missing combination of integer time step and key.

    ``key_values`` is a small array of the expected keys. The steps are those present in ``df``, plus
    those in gaps of at most ``longest_gap`` steps between them. A longer gap is treated as a feed
    outage and left unfilled, since its activity is unknown.
    """
    position = F.col(step_col)
    lookback = longest_gap + 1
    block_size = 16 * lookback
    previous = F.lag(step_col).over(Window.partitionBy(BLOCK).orderBy(step_col))
    grid = (
        explode_overlapping_blocks(
            df.select(step_col).distinct(), position, block_size, lookback
        )
        .withColumn(
            "first",
            F.when(position - previous <= lookback, previous + 1).otherwise(position),
        )
        .filter(in_own_block(position, block_size))
        .select(
            F.explode(F.sequence("first", step_col)).alias(step_col),
            key_values.alias(key_col),
        )
        .withColumn(key_col, F.explode(key_col))
    )
    return df.join(grid, [key_col, step_col], "full")
