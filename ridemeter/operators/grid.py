"""Connected components of cells on an integer grid."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.sources.scratch import materialize

# Side lengths of the nested tiles. The last one spans the grid, which is centred on (0, 0).
TILE_SIDES = (512, 16_384, 262_144)


def find_connected_components(
    cells: DataFrame, tile_sides: Sequence[int] = TILE_SIDES
) -> DataFrame:
    """Add ``root_row`` and ``root_col``, identifying the minimum cell of each connected component.

    ``cells`` has one row per ``cell_row`` and ``cell_col``; cells are adjacent if they share an edge
    or corner (8-connectivity). Components are first found within small tiles. Each larger tile then
    merges them using only the border cells of its subtiles. The number of iterations is therefore
    independent of component diameter, and the tile sizes bound the work per task for any input.
    """
    grid_width = tile_sides[-1]
    origin = grid_width // 2
    # The row stride is twice the grid width, so neighbour offsets never wrap around.
    stride = 2 * grid_width
    cell = F.col("cell")
    row = F.floor(cell / stride)
    column = cell % stride

    in_bounds = F.greatest(F.abs("cell_row"), F.abs("cell_col")) < origin
    cell_id = (
        (F.col("cell_row").cast("long") + origin) * stride + F.col("cell_col") + origin
    )
    result = cells.withColumn(
        "label",
        F.when(in_bounds, cell_id).otherwise(
            F.raise_error("a cell is outside the grid")
        ),
    )
    frontier = result.select(F.col("label").alias("cell"), "label")
    for side in tile_sides:
        tiles = frontier.groupBy(
            F.floor(row / side).alias("tile_row"),
            F.floor(column / side).alias("tile_col"),
        )
        components = materialize(
            tiles.applyInPandas(
                _make_tile_linker(stride), "cell long, label long, root long"
            )
        )
        label_updates = (
            components.where("label != root").select("label", "root").distinct()
        )
        result = (
            result.join(label_updates, "label", "left")
            .withColumn("label", F.coalesce("root", "label"))
            .drop("root")
        )
        on_border = (row % side).isin(0, side - 1) | (column % side).isin(0, side - 1)
        frontier = components.where(on_border).select(
            "cell", F.col("root").alias("label")
        )

    return result.select(
        *cells.columns,
        (F.floor(F.col("label") / stride) - origin).cast("int").alias("root_row"),
        (F.col("label") % stride - origin).cast("int").alias("root_col"),
    )


def _make_tile_linker(stride: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a self-contained ``applyInPandas`` function, so executors don't need this package installed."""

    def merge_components(tile: pd.DataFrame) -> pd.DataFrame:
        """Set each cell's ``root`` to the minimum label in its component, using union-find."""
        tile = tile[["cell", "label"]].sort_values("cell")
        cell_ids = tile["cell"].to_numpy()
        labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)

        neighbour_ids = cell_ids[:, None] + np.array(
            [1, stride - 1, stride, stride + 1]
        )
        neighbour_indices = np.minimum(
            np.searchsorted(cell_ids, neighbour_ids), len(cell_ids) - 1
        )
        has_neighbour = cell_ids[neighbour_indices] == neighbour_ids
        left = label_indices[np.nonzero(has_neighbour)[0]]
        right = label_indices[neighbour_indices[has_neighbour]]

        parent = np.arange(len(labels))
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            left, right = parent[left], parent[right]
        return tile.assign(root=labels[parent[label_indices]])

    return merge_components
