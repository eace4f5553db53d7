"""Tests for geospatial results that have no reference SQL, using brute-force results and invariants."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from lauter.functions.geo import EARTH_RADIUS_KM
from lauter.insights.maps import (
    brewery_districts,
    cluster_territories,
    nearest_brewery,
    sales_territories,
)
from lauter.insights.misplaced import suggest_coordinate_corrections
from tests.support import (
    create_df,
    find_connected_components,
    to_unit_vector,
    position,
    record,
    read_table_rows,
)


def positions(records):
    return [coords for row in records if (coords := position(row))]


def test_nearest_distances_match_brute_force(spark, data_dir):
    sites = {
        (row["id"], row["latitude"], row["longitude"]): to_unit_vector(*position(row))
        for row in read_table_rows(data_dir, "brewery_records")
        if row["id"] is not None and position(row)
    }
    ids = np.array([site[0] for site in sites])
    vectors = np.array(list(sites.values()))
    actual = nearest_brewery(spark, data_dir).collect()

    assert sorted(row[:3] for row in actual) == sorted(sites)
    for row in actual:
        chord = np.linalg.norm(vectors[ids != row.id] - sites[row[:3]], axis=1).min()
        km = 2 * EARTH_RADIUS_KM * math.asin(chord / 2)
        assert row.nearest_km == (
            None if km > 50 else 0 if km == 0 else pytest.approx(km, abs=1e-9)
        )


def test_districts_match_connected_components_of_grid_cells(
    spark, data_dir, final_edges
):
    coords = positions(read_table_rows(data_dir, "brewery_records"))
    cells = Counter(
        (math.floor(lat * 100), math.floor(lon * 100)) for lat, lon in coords
    )
    districts = find_connected_components(
        cells, lambda cell: product(*(range(index - 1, index + 2) for index in cell))
    )
    expected = [
        (*min(district), len(district), sum(cells[cell] for cell in district))
        for district in districts
    ]
    assert sorted(brewery_districts(spark, data_dir).collect()) == sorted(expected)


def assert_good_territories(result_df, records):
    coords = positions(records)
    territories = result_df.collect()
    points = (
        np.array([to_unit_vector(*point) for point in coords]).reshape(-1, 3)
        * EARTH_RADIUS_KM
    )
    assert [row.territory for row in territories] == list(
        range(1, min(20, len(np.unique(points, axis=0))) + 1)
    )
    if not coords:
        return

    def squared_distances(centres):
        vectors = (
            np.array([to_unit_vector(*centre) for centre in centres]) * EARTH_RADIUS_KM
        )
        return ((points[:, None] - vectors) ** 2).sum(axis=2)

    centres = [(row.centre_lat, row.centre_lon) for row in territories]
    nearest = squared_distances(centres).argmin(axis=1)
    costs = squared_distances(centres).min(axis=1)
    assert centres == sorted(centres)
    assert [row.n_breweries for row in territories] == np.bincount(nearest).tolist()
    assert [row.squared_km for row in territories] == pytest.approx(
        np.bincount(nearest, costs), rel=1e-6, abs=1e-9
    )

    means = np.array([points[nearest == n].mean(axis=0) for n in range(len(centres))])
    means *= EARTH_RADIUS_KM / np.linalg.norm(means, axis=1, keepdims=True)
    assert ((points - means[nearest]) ** 2).sum() >= 0.98 * costs.sum() - 1e-9

    cells = Counter(
        (math.floor(lat) + 0.5, math.floor(lon) + 0.5) for lat, lon in coords
    )
    densest_cells = sorted(cells, key=lambda cell: (-cells[cell], cell))[:20]
    assert costs.sum() <= squared_distances(densest_cells).min(axis=1).sum() + 1e-9


def test_territories_are_compact_and_converged(spark, data_dir):
    assert_good_territories(
        sales_territories(spark, data_dir), read_table_rows(data_dir, "brewery_records")
    )


@pytest.mark.parametrize("n_points", [1, 20, 300])
def test_clusters_territories_within_single_city(spark, n_points):
    rng = random.Random(n_points)
    records = [
        record(
            latitude=f"50.{rng.randrange(10**5):06}",
            longitude=f"7.{rng.randrange(10**5):06}",
        )
        for _ in range(n_points)
    ]
    records += records[:1] * 100
    assert_good_territories(
        cluster_territories(create_df(spark, "brewery_records", records)), records
    )


def test_suggests_coordinate_corrections_only_for_cities_with_enough_records(spark):
    mistyped_coords = {
        "swapped": ("120.5", "50.25"),
        "latitude_sign": ("-50.25", "120.5"),
        "longitude_sign": ("50,25", "-120,5"),
        "decimal_comma": ("50,25", "120.5"),
    }
    records = [
        record(id, latitude=lat, longitude=lon)
        for id, (lat, lon) in mistyped_coords.items()
    ]
    records += [record("sound", latitude="50.2", longitude="120.4")] * 3
    records += [record("elsewhere", latitude="10", longitude="10"), record("missing")]
    records += [
        record("one of two", city="Hamlet", latitude=lat, longitude="7")
        for lat in ("40", "-40")
    ]
    result_df = suggest_coordinate_corrections(
        create_df(spark, "brewery_records", records)
    ).select("id", "mistake", "lat", "lon")
    assert sorted(result_df.collect()) == [
        (mistake, mistake, 50.25, 120.5) for mistake in sorted(mistyped_coords)
    ]
