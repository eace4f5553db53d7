"""Exact nearest-neighbour search over 3D points.

Space is partitioned into tiles with roughly equal row counts, so dense areas span many tiles. Each
point is first searched within its own tile. It is replicated to neighbouring tiles only if it is
closer to their boundary than to its best match so far.

The k-d tree has a bounded size. If its leaves would be too large, the executors hash-partition the
points of each leaf into several tiles, which are treated as neighbours of each other.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from lauter.operators.joins import Lookup
from lauter.sources.scratch import materialize, materialize_measured

AXES = ("x", "y", "z")
TILE_ROWS = 100_000
MAX_LEAVES = 1 << 17

_SAMPLED_ROWS_PER_LEAF = 32
_MAX_BRUTE_FORCE_PAIRS = 1 << 15
# Maximum jitter added to positions for tile assignment, so that identical points can be split across tiles.
_JITTER = 1e-10


@dataclass(frozen=True)
class Tiling:
    """A balanced k-d tree. Node `i` has children `2i` and `2i + 1`, and each leaf has `n_layers` tiles."""

    axis: np.ndarray
    cut: np.ndarray
    n_layers: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_leaves: int, n_layers: int) -> Self:
        """Split the sample at the median of its widest axis until there are `n_leaves` leaves (a power of two)."""
        axis = np.zeros(n_leaves, np.int8)
        cut = np.zeros(n_leaves)
        subsets = {1: sample}
        for node in range(1, n_leaves):
            subset = subsets.pop(node)
            if len(subset):
                axis[node] = np.ptp(subset, axis=0).argmax()
                cut[node] = np.median(subset[:, axis[node]])
            above = subset[:, axis[node]] >= cut[node]
            subsets[2 * node], subsets[2 * node + 1] = subset[~above], subset[above]
        return cls(axis, cut, n_layers)

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and the tiles within their radius. Zero radius gives one leaf's tiles per row, in order."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(len(self.cut).bit_length() - 1):
            offset = points[rows, self.axis[nodes]] - self.cut[nodes]
            parent, side = np.nonzero(
                np.stack([offset < radius[rows], offset >= -radius[rows]], axis=1)
            )
            rows = rows[parent]
            nodes = 2 * nodes[parent] + side
        return (
            rows.repeat(self.n_layers),
            (nodes[:, None] * self.n_layers + np.arange(self.n_layers)).ravel(),
        )


def add_nearest_neighbour_distance(
    points: DataFrame, radius: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add the `distance` to the nearest point with a different `owner`, or null if none is within `radius`.

    `points` must have distinct rows with non-null `owner`, `x`, `y` and `z`. Other columns are preserved.
    """
    input_cols = points.columns
    tiled, tiling = _assign_tiles(points, tile_rows)
    local_results = materialize(_search_own_tile(tiled, tiling, radius))
    boundary_queries = local_results.select(
        *input_cols, "distance", explode("visits").alias("tile")
    )
    cross_tile_results = _search_neighbouring_tiles(
        boundary_queries, local_results.select("owner", *AXES, "tile"), tile_rows
    )

    resolved = local_results.where("size(visits) = 0").select(*input_cols, "distance")
    results = resolved.unionByName(
        cross_tile_results.groupBy(*input_cols).agg(F.min("distance").alias("distance"))
    )
    return results.withColumn(
        "distance", when(col("distance") <= radius, col("distance"))
    )


def _assign_tiles(points: DataFrame, tile_rows: int) -> tuple[DataFrame, Tiling]:
    """Add `tile` and give each tile its own partition. Like a range partitioner, this uses a bounded sample."""
    points, metrics = materialize_measured(points)
    target_tiles = max(
        points.sparkSession.sparkContext.defaultParallelism,
        math.ceil(metrics["n_rows"] / tile_rows),
    )
    n_leaves = min(1 << (target_tiles - 1).bit_length(), MAX_LEAVES)
    n_layers = math.ceil(target_tiles / n_leaves)
    jittered = [
        expr(f"{axis} + xxhash64('{axis}', owner) / pow(2, 63) * {_JITTER}D AS {axis}")
        for axis in AXES
    ]
    fraction = min(1.0, n_leaves * _SAMPLED_ROWS_PER_LEAF / max(metrics["n_rows"], 1))
    tiling = Tiling.fit(
        _positions(points.sample(fraction, seed=0).select(*jittered).toArrow()),
        n_leaves,
        n_layers,
    )

    @arrow_udf("int")
    def first_tile(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        return pa.array(
            tiling.within(np.column_stack([x, y, z]), np.zeros(len(x)))[1][::n_layers],
            pa.int32(),
        )

    tile = first_tile(*jittered) + pmod(F.hash("owner", *AXES), lit(n_layers))
    return (
        points.withColumn("tile", tile).repartitionById(n_leaves * n_layers, "tile"),
        tiling,
    )


def _search_own_tile(tiled: DataFrame, tiling: Tiling, radius: float) -> DataFrame:
    """Add the nearest `distance` within each point's tile, and `visits`: other tiles that may hold a closer point."""

    def search(tile_points: pa.Table) -> pa.Table:
        distance = _search_nearest(
            tile_points,
            tile_points,
            np.full(len(tile_points), math.nextafter(radius, math.inf)),
        )
        unresolved = np.flatnonzero(distance > 0)
        rows, tiles = tiling.within(
            _positions(tile_points)[unresolved], distance[unresolved] + 2 * _JITTER
        )
        is_other_tile = tiles != tile_points["tile"][0].as_py()
        offsets = np.searchsorted(
            unresolved[rows[is_other_tile]], np.arange(len(tile_points) + 1)
        )
        candidate_tiles = pa.ListArray.from_arrays(
            offsets, tiles[is_other_tile].astype(np.int32)
        )
        return tile_points.append_column("distance", [distance]).append_column(
            "visits", candidate_tiles
        )

    return tiled.groupBy("tile").applyInArrow(
        search, f"{tiled.schema.toDDL()}, distance double, visits array<int>"
    )


def _search_neighbouring_tiles(
    query_df: DataFrame, candidate_df: DataFrame, tile_rows: int
) -> DataFrame:
    """Update each query's `distance` if its target tile has a closer point. Tiles with many queries are sharded."""

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        distance = _search_nearest(queries, candidates, queries["distance"].to_numpy())
        return queries.drop_columns("distance").append_column("distance", [distance])

    shards = Lookup.store(
        query_df.groupBy("tile").agg(ceil(count("*") / tile_rows).alias("n_shards"))
    )
    queries = shards.join_to(query_df, ["tile"]).withColumn(
        "shard", pmod(xxhash64("owner", *AXES), "n_shards")
    )
    candidates = shards.join_to(candidate_df, ["tile"]).withColumn(
        "shard", expr("explode(sequence(0L, n_shards - 1))")
    )
    # Re-alias the columns: both sides derive from one table, and cogroup rejects shared column references.
    candidates = candidates.toDF(*candidates.columns)
    return (
        queries.groupBy("tile", "shard")
        .cogroup(candidates.groupBy("tile", "shard"))
        .applyInArrow(search, queries.schema)
    )


def _positions(points: pa.Table) -> np.ndarray:
    return np.column_stack([points[axis].to_numpy() for axis in AXES])


def _search_nearest(
    queries: pa.Table, candidates: pa.Table, upper_bound: np.ndarray
) -> np.ndarray:
    """Return each query's distance to the nearest candidate with a different owner, capped at `upper_bound`.

    The queries are repeatedly bisected, and each half prunes the candidates that cannot improve
    on its best distances. Once few pairs remain, they are compared by brute force.
    """
    owners = pa.concat_arrays(
        [table["owner"].combine_chunks() for table in (queries, candidates)]
    )
    query_owner, candidate_owner = np.split(
        owners.dictionary_encode().indices.to_numpy(), [len(queries)]
    )
    query_xyz = _positions(queries).T.copy()
    candidate_xyz = _positions(candidates).T.copy()
    best_sq_dist = upper_bound**2

    def update_best(query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        sq_dist = _squared_norm(
            candidate_xyz.take(candidate_idx, axis=1)[:, :, None]
            - query_xyz.take(query_idx, axis=1)[:, None]
        )
        sq_dist[candidate_owner[candidate_idx, None] == query_owner[query_idx]] = np.inf
        best_sq_dist[query_idx] = np.minimum(
            best_sq_dist[query_idx], sq_dist.min(axis=0, initial=np.inf)
        )

    stack = [(np.arange(len(queries)), np.arange(len(candidates)))]
    while stack:
        query_idx, candidate_idx = stack.pop()
        if not (len(query_idx) and len(candidate_idx)):
            continue
        query_block = query_xyz.take(query_idx, axis=1)
        candidate_block = candidate_xyz.take(candidate_idx, axis=1)
        low = query_block.min(axis=1, keepdims=True)
        high = query_block.max(axis=1, keepdims=True)

        # Tighten the bound with two central candidates of different owners: at least one is valid for every query.
        centre_sq_dist = _squared_norm(candidate_block - (low + high) / 2)
        central_idx = candidate_idx[centre_sq_dist.argmin()]
        centre_sq_dist[
            candidate_owner[candidate_idx] == candidate_owner[central_idx]
        ] = np.inf
        update_best(
            query_idx, np.array([central_idx, candidate_idx[centre_sq_dist.argmin()]])
        )

        candidate_idx = candidate_idx[
            _squared_norm(candidate_block - candidate_block.clip(low, high))
            < best_sq_dist[query_idx].max()
        ]
        if (query_owner[query_idx] == query_owner[query_idx[0]]).all():
            candidate_idx = candidate_idx[
                candidate_owner[candidate_idx] != query_owner[query_idx[0]]
            ]
        if (
            len(query_idx) * len(candidate_idx) <= _MAX_BRUTE_FORCE_PAIRS
            or len(query_idx) == 1
        ):
            update_best(query_idx, candidate_idx)
        else:
            mid = len(query_idx) // 2
            query_idx = query_idx[query_block[(high - low).argmax()].argpartition(mid)]
            stack += [
                (query_idx[:mid], candidate_idx),
                (query_idx[mid:], candidate_idx),
            ]
    return np.where(best_sq_dist < upper_bound**2, np.sqrt(best_sq_dist), upper_bound)


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("i...,i...->...", vectors, vectors)
