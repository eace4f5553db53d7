"""Geospatial analysis of listings with valid coordinates; see `lauter.functions.geo.has_valid_coordinates`."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    min_by,
)

from lauter.functions.geo import (
    EARTH_RADIUS_KM,
    chord_to_km,
    great_circle_km,
    grid_index,
    has_valid_coordinates,
    unit_vector,
)
from lauter.operators.cleaning import clean
from lauter.operators.components import connected_components
from lauter.operators.grouping import count_rows, unpivot_fields
from lauter.operators.joins import Lookup
from lauter.operators.kmeans import spherical_kmeans
from lauter.operators.medians import lower_medians
from lauter.operators.neighbours import add_nearest_neighbour_distance
from lauter.sources.scratch import materialize
from lauter.sources.tables import read_table, create_small_df
from lauter.spec import PLACE_COLUMNS

CELL_COLUMNS = ("lat_cell", "lon_cell")
# A listing farther than this from the centre of its city has wrong coordinates or a wrong city.
OUTLIER_DISTANCE_KM = 100.0

# Row stride for row-major cell ids. It exceeds the grid width, so a row's last cell never wraps to the next row.
_CELLS_PER_ROW = 100_000


def filter_valid_coordinates(records: DataFrame) -> DataFrame:
    """Keep records with valid coordinates and add them as numeric `lat` and `lon` columns."""
    latitude = col("latitude")
    longitude = col("longitude")
    numeric_coords = {
        "lat": latitude.try_cast("double"),
        "lon": longitude.try_cast("double"),
    }
    return records.where(has_valid_coordinates(latitude, longitude)).withColumns(
        numeric_coords
    )


def _with_grid_cells(records: DataFrame, decimals: int) -> DataFrame:
    indexes = (
        grid_index(col(col_name), decimals) for col_name in ("latitude", "longitude")
    )
    return filter_valid_coordinates(records).withColumns(
        dict(zip(CELL_COLUMNS, indexes, strict=True))
    )


def grid_density(records: DataFrame, decimals: int = 1) -> DataFrame:
    """Count listings and distinct types in each non-empty grid cell of `10 ** -decimals` degrees."""
    cells = _with_grid_cells(records, decimals).groupBy(*CELL_COLUMNS)
    return cells.agg(
        count("*").alias("n_breweries"),
        count_distinct("brewery_type").alias("unique_types"),
    )


def compute_city_centres(
    records: DataFrame, outlier_km: float = OUTLIER_DISTANCE_KM
) -> DataFrame:
    """Compute each city's median position, which is robust to bad coordinates, and count its outlier listings."""
    points = materialize(
        clean(filter_valid_coordinates(records).select(*PLACE_COLUMNS, "lat", "lon"))
    ).where("city IS NOT NULL")
    medians = lower_medians(
        unpivot_fields(points, ["lat", "lon"], keep=PLACE_COLUMNS),
        [*PLACE_COLUMNS, "field"],
    )
    centres = medians.groupBy(*PLACE_COLUMNS).agg(
        *(
            expr(f"max(median) FILTER (WHERE field = '{axis}') AS centre_{axis}")
            for axis in ("lat", "lon")
        )
    )
    distance = great_circle_km(*map(col, ("lat", "lon", "centre_lat", "centre_lon")))
    return (
        Lookup.store(centres)
        .join_to(points, PLACE_COLUMNS)
        .groupBy(*PLACE_COLUMNS, "centre_lat", "centre_lon")
        .agg(
            count("*").alias("n_located"),
            count_if(distance > outlier_km).alias("n_far"),
        )
        .select(*PLACE_COLUMNS, "n_located", "centre_lat", "centre_lon", "n_far")
    )


def distance_to_nearest(records: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """For each distinct id and position, return the distance to the nearest other id, or null beyond `radius_km`."""
    sites = (
        filter_valid_coordinates(records)
        .where("id IS NOT NULL")
        .selectExpr("id AS owner", "latitude", "longitude")
        .distinct()
    )
    points = sites.withColumns(
        unit_vector(col("latitude").cast("double"), col("longitude").cast("double"))
    )
    nearest = add_nearest_neighbour_distance(
        points, radius=2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    )
    return nearest.select(
        col("owner").alias("id"),
        "latitude",
        "longitude",
        chord_to_km(col("distance")).alias("nearest_km"),
    )


def find_districts(records: DataFrame) -> DataFrame:
    """Find connected components of adjacent 0.01-degree cells, keyed by their southernmost, then westernmost cell."""
    cell_id = expr(f"bigint(lat_cell) * {_CELLS_PER_ROW} + lon_cell")
    cells = materialize(
        count_rows(_with_grid_cells(records, 2), CELL_COLUMNS).withColumn(
            "node", cell_id
        )
    )
    neighbour_offsets = lit([1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1])
    edges = (
        cells.select("node", explode(neighbour_offsets).alias("step"))
        .selectExpr("node AS a", "node + step AS b")
        .join(cells.selectExpr("node AS b"), "b", "left_semi")
    )
    return (
        cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("district"))
        .agg(
            *(min_by(col_name, "node").alias(col_name) for col_name in CELL_COLUMNS),
            count("*").alias("n_cells"),
            F.sum("n_rows").alias("n_breweries"),
        )
        .drop("district")
    )


def cluster_territories(
    records: DataFrame, n_territories: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster listings into territories with spherical k-means, numbered from south to north."""
    points = materialize(
        filter_valid_coordinates(records).select("lat", "lon")
    ).withColumns(unit_vector("lat", "lon"))
    clusters = spherical_kmeans(points, n_territories, seed)
    cluster_stats = zip(
        *clusters.degrees.T.tolist(),
        clusters.n_points.tolist(),
        (clusters.squared_chords * EARTH_RADIUS_KM**2).tolist(),
        strict=True,
    )
    return create_small_df(
        records.sparkSession,
        [(territory, *row) for territory, row in enumerate(cluster_stats, start=1)],
        "territory int, centre_lat double, centre_lon double, n_breweries bigint, squared_km double",
    )


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries and types per 0.1-degree grid cell, for a density map.

    Returns one row per non-empty cell, keyed by its south-west corner in tenths of a degree.
    """
    return grid_density(read_table(spark, data_dir, "brewery_records"))


def city_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's centre and count its listings more than 100 km away.

    Returns one row per silver-layer city that has a listing with valid coordinates.
    """
    return compute_city_centres(read_table(spark, data_dir, "brewery_records"))


def nearest_brewery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brewery's nearest-neighbour distance, to distinguish dense markets from sparse ones.

    Returns one row per distinct id and position. `nearest_km` is null if no other id is within 50 km.
    """
    return distance_to_nearest(read_table(spark, data_dir, "brewery_records"))


def brewery_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous brewery districts from coordinates alone, regardless of how city names are spelled.

    Returns one row per district, with its counts of non-empty cells and listings.
    """
    return find_districts(read_table(spark, data_dir, "brewery_records"))


def sales_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster brewery coordinates into 20 compact sales territories.

    Returns one row per territory: its centroid, listing count and sum of squared distances to the centroid.
    """
    return cluster_territories(read_table(spark, data_dir, "brewery_records"))
