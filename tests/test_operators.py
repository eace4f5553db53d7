"""Tests comparing the generic operators with brute force, using low thresholds to cover every distributed code path."""

import random
from collections import Counter, defaultdict
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql.functions import count, expr

from lauter.operators import neighbours
from lauter.operators.components import connected_components
from lauter.operators.joins import Lookup
from lauter.operators.medians import lower_medians
from lauter.operators.neighbours import add_nearest_neighbour_distance
from lauter.operators.sampling import sample_per_group
from lauter.operators.streaks import find_failure_streaks
from lauter.sources.tables import create_small_df
from tests.support import assert_same_rows, find_connected_components


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_joins_each_row_once(spark, large_lookups, how):
    keys = ["hot"] * 200 + [None] * 50 + ["unknown"] * 30 + ["rare"]
    labels = {"hot": 1, None: 2, "rare": 3, "unused": 4}
    df = create_small_df(spark, [(key,) for key in keys], "key string").repartition(6)
    joined_df = Lookup.store(
        create_small_df(spark, labels.items(), "key string, label int")
    ).join_to(df, ["key"], how)

    expected_keys = [
        key for key in keys if how == "left" or (key in labels) != (how == "left_anti")
    ]
    expected = [
        (
            {"key": key, "label": labels.get(key)}
            if how in ("inner", "left")
            else {"key": key}
        )
        for key in expected_keys
    ]
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("max_final_edges", [0, 60, 10_000])
def test_connected_components_of_chains_stars_and_random_graphs(spark, max_final_edges):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 260)]
        + [(7, 8), (8, 7), (999, 999)]
    )
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)]
    adjacency = defaultdict(set)
    for a, b in edges:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)

    actual = defaultdict(list)
    for node, component in connected_components(
        create_small_df(spark, edges, "a long, b long"), max_final_edges
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, find_connected_components(adjacency, adjacency.get))
    )


@pytest.mark.parametrize("max_sorted", [1, 20, 10_000])
def test_medians_are_exact_regardless_of_distribution(spark, max_sorted):
    rng = random.Random(2)
    groups = {
        None: [2.0, 1.0],
        "alone": [-3.5],
        "equal": [7.0] * 50,
        "pile": [1.0] * 60 + [rng.uniform(-5, 5) for _ in range(70)],
        "spread": [rng.uniform(-180, 180) for _ in range(400)],
        "crowded": [-180.0, 180.0, 10.01]
        + [10 + rng.random() * 1e-9 for _ in range(200)],
    }
    df = create_small_df(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        "key string, value double",
    )
    expected = [
        {"key": key, "median": median_low(values)} for key, values in groups.items()
    ]
    assert_same_rows(
        lower_medians(df, ["key"], max_sorted).select("key", "median"), expected
    )
    assert (
        lower_medians(df, ["key"], max_sorted).where("key = 'crowded'").first().median
        == expected[-1]["median"]
    )


def test_failure_streaks_are_merged_across_partitions(spark):
    rng = random.Random(3)
    patterns = {
        1: [True] * 300 + [False] + [True] * 200,
        2: [rng.random() < 0.7 for _ in range(400)],
        3: [False] * 100,
        4: [True],
    }
    expected = []
    for key, pattern in patterns.items():
        for start in (
            i
            for i, failed in enumerate(pattern)
            if failed and not (i and pattern[i - 1])
        ):
            end = [*pattern, False].index(False, start)
            ended_at = end // 3 if end < len(pattern) else None
            times = {
                "at": start // 3,
                "last_failed_at": (end - 1) // 3,
                "ended_at": ended_at,
            }
            expected.append({"key": key, "id": start, "n_failed": end - start, **times})

    events = [
        (key, i // 3, i, failed)
        for key, pattern in patterns.items()
        for i, failed in enumerate(pattern)
    ]
    rng.shuffle(events)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "23")
    assert_same_rows(
        find_failure_streaks(
            create_small_df(session, events, "key int, at int, id int, failed boolean")
        ),
        expected,
    )


def test_tile_size_stays_bounded_when_tree_reaches_max_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_LEAVES", 2)
    points_df = spark.range(20_000).selectExpr(
        "string(id) AS owner", "rand(1) AS x", "rand(2) AS y", "rand(3) AS z"
    )
    tiled_df, _ = neighbours._assign_tiles(points_df, tile_rows=1000)
    assert max(n for _, n in tiled_df.groupBy("tile").count().collect()) < 1500


@pytest.mark.parametrize(
    ("tile_rows", "max_leaves"), [(15, 1024), (10_000, 1024), (200, 4)]
)
def test_nearest_neighbours_match_brute_force(
    spark, monkeypatch, tile_rows, max_leaves
):
    monkeypatch.setattr(neighbours, "MAX_LEAVES", max_leaves)
    rng = np.random.default_rng(4)
    point_clouds = {
        "spread": rng.uniform(-1, 1, (500, 3)),
        "town": rng.normal(0.3, 1e-4, (1500, 3)),
        "pile": np.full((300, 3), 0.31),
        "chain": rng.normal(0.32, 1e-3, (600, 3)),
        "lattice": np.mgrid[0:6, 0:6, 0:2].reshape(3, -1).T / 64,
    }
    owners = np.array(
        [
            name if name == "chain" else f"{name}{i}"
            for name in point_clouds
            for i in range(len(point_clouds[name]))
        ]
    )
    points = np.vstack(list(point_clouds.values()))
    rows = [
        (i, owner, *point)
        for i, (owner, point) in enumerate(zip(owners.tolist(), points.tolist()))
    ]

    points_df = create_small_df(
        spark, rows, "n int, owner string, x double, y double, z double"
    )
    actual = (
        add_nearest_neighbour_distance(points_df, radius=0.12, tile_rows=tile_rows)
        .orderBy("n")
        .toArrow()["distance"]
        .to_numpy()
    )
    expected = np.array(
        [
            np.linalg.norm(points[owners != o] - p, axis=1).min()
            for o, p in zip(owners, points)
        ]
    )
    np.testing.assert_allclose(
        actual, np.where(expected <= 0.12, expected, np.nan), rtol=1e-12
    )


def test_sampling_is_uniform_with_duplicate_rows(spark):
    """Each of the 400 groups has 30 identical rows and 30 distinct rows."""
    df = spark.range(24_000).selectExpr(
        "id div 60 AS key", "greatest(id % 60, 29) AS value"
    )
    sample_df = sample_per_group(df, "key", 10, seed=5)
    group_stats = (
        sample_df.groupBy("key", "group_rows")
        .agg(count("*"), expr("count_if(value = 29)"))
        .collect()
    )

    assert {
        (group_size, sample_size) for _, group_size, sample_size, _ in group_stats
    } == {(60, 10)}
    duplicate_counts = np.array([row[-1] for row in group_stats])
    assert duplicate_counts.mean() == pytest.approx(5, abs=0.3)
    assert duplicate_counts.var() == pytest.approx(10 * 0.25 * 50 / 59, rel=0.25)


def test_sample_depends_on_seed_not_row_order(spark):
    rows = (
        [(None, "a", None)] * 3
        + [(None, None, "a")]
        + [("big", str(n % 40), None) for n in range(90)]
    )

    def draw_sample(rows, seed):
        df = create_small_df(spark, rows, "key string, x string, y string")
        return Counter(
            tuple(row)[:3] for row in sample_per_group(df, "key", 20, seed).collect()
        )

    sample = draw_sample(rows, seed=1)
    assert sample.total() == 24 and not sample - Counter(rows)
    assert sample == draw_sample(rows[::-1], seed=1) != draw_sample(rows, seed=2)
