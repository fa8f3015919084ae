"""Test distributed operators against simple, single-task reference implementations."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridemeter.operators import ordering
from ridemeter.operators.grid import find_connected_components
from ridemeter.operators.joins import salted_lookup_join, salted_join
from ridemeter.operators.padding import with_missing_steps
from ridemeter.operators.percentiles import exact_percentiles
from tests.support import assert_rows_equal, flood_fill, make_df, values


@pytest.fixture(scope="module")
def sequence(spark):
    """Return a skewed DataFrame with a hot key, a null key, sparse and negative positions, and null values."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "cold", None]),
            position,
            rng.choice([None, rng.randint(-50, 50)]),
        )
        for position in rng.sample(range(-400, 400), 500)
    ]
    return make_df(spark, "key string, position bigint, value bigint", rows)


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_aggregates_carry_across_blocks(sequence, keys):
    aggregates = {"high": (F.max, F.col("value")), "total": (F.sum, F.col("value"))}
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_rows_equal(
        ordering.with_preceding_aggregates(
            sequence, keys, ["position"], F.floor(F.col("position") / 9), aggregates
        ),
        sequence.withColumns(
            {
                name: agg_fn(column).over(preceding_window)
                for name, (agg_fn, column) in aggregates.items()
            }
        ),
    )


@pytest.mark.parametrize("span", [(-3, -1), (-5, 0)])
def test_trailing_sums_include_rows_from_previous_block(sequence, span):
    window = Window.partitionBy("key").orderBy("position").rangeBetween(*span)
    assert_rows_equal(
        ordering.with_trailing_sums(
            sequence, ["key"], "position", span, {"total": F.col("value")}
        ),
        sequence.withColumn("total", F.coalesce(F.sum("value").over(window), F.lit(0))),
    )


@pytest.mark.parametrize(
    ("keys", "limit"), [(["key"], 5), (["key"], 5_000), ([], 5), ([], 5_000)]
)
def test_top_n_per_key_ranks_rows_across_partitions(spark, sequence, keys, limit):
    df = sequence.fillna("none", ["key"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df = ordering.top_n_per_key(
            df, keys, ["value", "position"], limit, "place"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("value", "position")
    )
    assert_rows_equal(
        ranked_df.select(*df.columns, "place"),
        df.withColumn("place", row_number).filter(F.col("place") <= limit),
    )


def test_salted_lookup_join_matches_unsalted_join(sequence):
    key_counts_df = sequence.groupBy("key").count()
    joined_df = salted_lookup_join(
        sequence, key_counts_df, ["key"], "count", ["position"], rows_per_share=7
    )
    assert_rows_equal(joined_df, sequence.join(key_counts_df, "key"))


def test_salted_join_matches_unsalted_join(sequence):
    right_df = sequence.filter("position % 50 = 0").select(
        "key", F.col("position").alias("other")
    )
    assert_rows_equal(
        salted_join(sequence, right_df, ["key"], ["position"], rows_per_share=120),
        sequence.join(right_df, "key"),
    )


def test_only_short_gaps_are_padded(spark):
    df = make_df(
        spark, "key int, step bigint, value int", [(1, 46, 7), (9, 49, 8), (1, 53, 9)]
    )
    padded_df = with_missing_steps(df, "step", "key", F.lit([1]), longest_gap=2)
    assert values(padded_df) == [
        (1, 46, 7),
        (1, 47, None),
        (1, 48, None),
        (1, 49, None),
        (1, 53, 9),
        (9, 49, 8),
    ]


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(2)
    groups = {
        size: [
            rng.choice(
                [
                    0.0,
                    -rng.expovariate(1),
                    5 + rng.random() / 1e6,
                    10 ** rng.uniform(0, 300),
                ]
            )
            for _ in range(size)
        ]
        for size in range(1, 130)
    }
    rows = [
        (size, value) for size, samples in groups.items() for value in [*samples, None]
    ]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            size,
            *[
                sorted(samples)[math.ceil(size * percentile / 100) - 1]
                for percentile in percentiles.values()
            ],
        )
        for size, samples in groups.items()
    ]
    assert (
        values(
            exact_percentiles(
                make_df(spark, "n int, x double", rows), ["n"], "x", percentiles
            )
        )
        == expected
    )


def label_component_roots(cells):
    return sorted((*cell, *root) for cell, root in flood_fill(cells).items())


def test_connected_components_merge_across_all_tile_levels(spark):
    rng = random.Random(3)
    cells = {
        (row, column)
        for row in range(-31, 32)
        for column in range(-31, 32)
        if rng.random() < 0.38
    }
    components_df = find_connected_components(
        make_df(spark, "cell_row int, cell_col int", cells), tile_sides=(4, 16, 64)
    )
    assert values(components_df) == label_component_roots(cells)


def test_long_chain_forms_single_component(spark):
    cells = {(abs(step) // 3 - 900, step) for step in range(-20_000, 20_000)} | {
        (45_000, 90_000),
        (45_000, -90_000),
    }
    assert values(
        find_connected_components(make_df(spark, "cell_row int, cell_col int", cells))
    ) == label_component_roots(cells)
