"""Pickup and dropoff analytics on a latitude/longitude grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.times import HOUR
from ridemeter.ingest.validation import filter_valid_trips
from ridemeter.operators.evaluation import scalar_aggregate
from ridemeter.operators.grid import find_connected_components
from ridemeter.operators.joins import salted_lookup_join
from ridemeter.sources.scratch import materialize

FLOW_CELLS_PER_DEGREE = 20
HOTSPOT_CELLS_PER_DEGREE = 500


def compute_trip_flows(
    trips: DataFrame, cells_per_degree: int = FLOW_CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate valid trips by pickup and dropoff cell into trip count, mean distance and overall speed."""
    return (
        filter_valid_trips(trips)
        .filter(
            _has_valid_coordinates("pickup_location")
            & _has_valid_coordinates("dropoff_location")
        )
        .groupBy(
            _grid_cell_columns("pickup_location", "from", cells_per_degree)
            + _grid_cell_columns("dropoff_location", "to", cells_per_degree)
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("distance").alias("avg_distance"),
            (F.sum("distance") / (F.sum("duration") / HOUR)).alias("speed_kmh"),
        )
    )


def find_pickup_hotspots(trips: DataFrame) -> DataFrame:
    """Find grid cells with above-average pickup counts, and cluster adjacent ones into hotspots."""
    cells = (
        trips.filter(_has_valid_coordinates("pickup_location"))
        .groupBy(
            *_grid_cell_columns("pickup_location", "cell", HOTSPOT_CELLS_PER_DEGREE)
        )
        .agg(F.count("*").alias("pickups"))
    )
    dense_cells = materialize(
        cells.filter(F.col("pickups") > scalar_aggregate(cells, F.avg("pickups")))
    )
    hotspot_keys = ["hotspot_row", "hotspot_col"]
    labeled_cells = find_connected_components(dense_cells).toDF(
        *dense_cells.columns, *hotspot_keys
    )
    totals = labeled_cells.groupBy(*hotspot_keys).agg(
        F.count("*").alias("hotspot_cells"), F.sum("pickups").alias("hotspot_pickups")
    )
    joined = salted_lookup_join(
        labeled_cells, totals, hotspot_keys, "hotspot_cells", ["cell_row", "cell_col"]
    )
    return joined.select(*labeled_cells.columns, "hotspot_cells", "hotspot_pickups")


def _has_valid_coordinates(location_col: str) -> Column:
    return F.col(f"{location_col}.lat").between(-90.0, 90.0) & F.col(
        f"{location_col}.lon"
    ).between(-180.0, 180.0)


def _grid_cell_columns(
    location_col: str, prefix: str, cells_per_degree: int
) -> list[Column]:
    return [
        F.floor(F.col(f"{location_col}.{coordinate}") * cells_per_degree)
        .try_cast("int")
        .alias(f"{prefix}_{axis}")
        for coordinate, axis in (("lat", "row"), ("lon", "col"))
    ]
