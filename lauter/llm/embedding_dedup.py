"""An exact cosine similarity join of embeddings, using the pigeonhole principle on subspaces.

Unit vectors with a cosine similarity of at least t have a squared distance of at most 2 - 2t. If their
dimensions are split into b blocks, at least one block has a squared distance of at most (2 - 2t) / b,
so a range join in each subspace finds every similar pair. A random rotation is applied first to
balance the variance across blocks.

Each subspace is partitioned into grid cells, and a vector is replicated to every cell within half the
search radius, so both vectors of a close pair reach the cell containing their midpoint. A pair is
verified only in that cell of its first matching block. Edges can therefore be counted locally, and a
large cluster of near duplicates does not produce a row per pair.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
)

from lauter.llm.corpus import (
    read_corpus_table,
    store,
    materialize_with_metrics,
    temp_column_name,
)
from lauter.llm.groups import with_component_ids
from lauter.operators.components import merge_roots
from lauter.operators.joins import Lookup

BLOCK_SIZE = 8
CELL_ROWS = 16_384
TILE_VALUES = 1 << 21

# Quantization scale for rotated unit vectors. Integer coordinates make distances exact and identical across tasks.
_SCALE = 2_000

_ROWS_PER_SWEEP = 128
_VALUES_PER_CHECK = 1 << 20


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_scaled_float64(vectors: pa.Array) -> np.ndarray:
    """Convert each vector to float64, scaled by a power of two to avoid overflow or underflow when squaring."""
    values = _to_matrix(vectors).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values.ravel()
    )


class _Subspaces:
    """The block layout, search radius and cell grid for vectors of a given dimension."""

    def __init__(
        self, dimension: int, threshold: float, block_size: int, n_splits: int
    ) -> None:
        self.dimension = dimension
        self.block_size = block_size
        self.n_blocks = math.ceil(dimension / block_size)
        rounding_error = math.sqrt(block_size)
        self.radius = math.ceil(
            _SCALE * math.sqrt((2 - 2 * threshold) / self.n_blocks) + rounding_error
        )
        # Use at most four intervals per axis. Finer cells are narrower than the radius and only add replication.
        distribution = NormalDist(0, _SCALE / math.sqrt(self.n_blocks * block_size))
        n_intervals = (
            2 ** min(2, len(range(axis, n_splits, block_size)))
            for axis in range(block_size)
        )
        self.cuts = [
            np.array([distribution.inv_cdf(k / n) for k in range(1, n)])
            for n in n_intervals
        ]

    def rotation(self) -> np.ndarray:
        """Return a random matrix with orthonormal rows that rotates a vector and pads it to whole blocks."""
        shape = (self.n_blocks * self.block_size, self.dimension)
        return np.linalg.qr(
            np.random.default_rng(self.dimension).standard_normal(shape)
        ).Q.T

    def visits(self, rotated: np.ndarray) -> pa.Array:
        """Return the keys (`cell * n_blocks + block`) of the cells within half the radius of each vector."""
        points = rotated.reshape(-1, self.block_size)
        point = np.arange(len(points))
        cell = np.zeros(len(points), np.int64)
        sq_dist = np.zeros(len(points))
        for axis, cuts in enumerate(self.cuts):
            coords = points[point, axis, None]
            gaps = np.maximum(
                0,
                np.maximum(
                    np.append(-np.inf, cuts) - coords, coords - np.append(cuts, np.inf)
                ),
            )
            distances = sq_dist[:, None] + gaps**2
            idx, interval = np.nonzero(distances <= (self.radius / 2) ** 2 + 1)
            point = point[idx]
            cell = cell[idx] * (len(cuts) + 1) + interval
            sq_dist = distances[idx, interval]
        row, block = np.divmod(point, self.n_blocks)
        return _to_list_array(cell * self.n_blocks + block, np.bincount(row))

    def meeting_places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the key of the one cell that verifies each pair of rotated vectors that are close in some block."""
        a, b = (
            side.reshape(len(side), self.n_blocks, -1).astype(np.int32)
            for side in (a, b)
        )
        block = np.argmax(
            np.einsum("ijk,ijk->ij", a - b, a - b) <= self.radius**2, axis=1
        )
        pair = np.arange(len(a))
        midpoint = (a[pair, block] + b[pair, block]) / 2
        cell = 0
        for axis, cuts in enumerate(self.cuts):
            cell = cell * (len(cuts) + 1) + np.searchsorted(cuts, midpoint[:, axis])
        return cell * self.n_blocks + block

    def close_pairs(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray | None
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of `left`/`right` pairs within the radius. Self-join `left` if `right` is None."""
        sweep = points[:, -1].astype(np.int64)
        is_self_join = right is None
        left = left[np.argsort(sweep[left])]
        right = left if is_self_join else right[np.argsort(sweep[right])]
        # Augment the points with two columns so that a single matrix product gives the squared distances.
        points = points.astype(np.float32)
        sq_norms = np.square(points).sum(axis=1)
        ones = np.ones(len(points), np.float32)
        lhs = np.column_stack([-2 * points, sq_norms, ones])[left]
        rhs = np.column_stack([points, ones, sq_norms])[right]
        right_sweep = sweep[right]
        batch_size = max(1, _VALUES_PER_CHECK // self.dimension)
        for offset in range(0, len(left), _ROWS_PER_SWEEP):
            rows = slice(offset, offset + _ROWS_PER_SWEEP)
            low, high = np.searchsorted(
                right_sweep,
                sweep[left[rows][[0, -1]]] + [-self.radius, self.radius + 1],
            )
            low = offset if is_self_join else low
            i, j = np.divmod(
                np.flatnonzero(lhs[rows] @ rhs[low:high].T <= self.radius**2),
                max(1, high - low),
            )
            if is_self_join:
                i, j = i[i < j], j[i < j]
            pairs = np.stack([left[offset + i], right[low + j]])
            yield from (
                pairs[:, start : start + batch_size]
                for start in range(0, len(i), batch_size)
            )


def _join_tile(
    tile: pa.Table,
    spaces: _Subspaces,
    cell_key: int,
    low: int,
    high: int,
    threshold: float,
) -> pa.Table:
    """Return the edge count and local component `root` of each vector with edges verified in this tile."""
    vectors = _to_scaled_float64(tile["vector"].combine_chunks())
    rotated = _to_matrix(tile["rotated"].combine_chunks())
    nodes, copies, side = (tile[name].to_numpy() for name in ("node", "copies", "side"))
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    points = rotated.reshape(len(tile), spaces.n_blocks, -1)[
        :, cell_key % spaces.n_blocks
    ]
    n_edges = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    right = None if low == high else np.flatnonzero(side == high)
    for pairs in spaces.close_pairs(points, np.flatnonzero(side == low), right):
        a, b = pairs[:, spaces.meeting_places(*rotated[pairs]) == cell_key]
        is_similar = (
            np.einsum("ij,ij->i", vectors[a], vectors[b])
            / np.sqrt(sq_norms[a] * sq_norms[b])
            >= threshold
        )
        a, b = a[is_similar], b[is_similar]
        np.add.at(n_edges, np.append(a, b), copies[np.append(b, a)])
        root = merge_roots(root, a, b)
    return pa.table({"node": nodes, "n_found": n_edges, "root": nodes[root]}).filter(
        n_edges > 0
    )


def _find_edges(
    nodes: DataFrame, threshold: float, block_size: int, n_splits: int, tile_values: int
) -> DataFrame:
    """Run `_join_tile` on all cells. Skewed cells are salted into buckets (`side`), with one tile per bucket pair."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["dimension"].to_numpy()
            for dimension in np.unique(dimensions).tolist():
                spaces = _Subspaces(dimension, threshold, block_size, n_splits)
                group = batch.filter(dimensions == dimension)
                vectors = _to_scaled_float64(group["vector"])
                unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                rotated = np.rint(unit_vectors @ spaces.rotation() * _SCALE).astype(
                    np.int16
                )
                group = group.append_column(
                    "rotated",
                    _to_list_array(rotated, np.full(len(group), rotated.shape[1])),
                )
                yield group.append_column("visits", spaces.visits(rotated))

    def join_group(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        dimension, *tile_key = (value.as_py() for value in key)
        return _join_tile(
            tile,
            _Subspaces(dimension, threshold, block_size, n_splits),
            *tile_key,
            threshold,
        )

    nodes = nodes.select("node", "copies", "vector", size("vector").alias("dimension"))
    assigned = store(
        nodes.mapInArrow(
            assign_cells,
            f"{nodes.schema.toDDL()}, rotated array<smallint>, visits array<long>",
        )
    )
    replicated = assigned.withColumn("visit", explode("visits")).drop("visits")
    cell_cols = ["dimension", "visit"]
    cells = Lookup.store(
        replicated.groupBy(*cell_cols).agg(
            ceil(F.sum("dimension") / tile_values).alias("n_sides")
        )
    )
    salted = cells.join_to(replicated, cell_cols).selectExpr(
        "*",
        "pmod(xxhash64(node), n_sides) AS side",
        "explode(sequence(0, n_sides - 1)) AS other_side",
    )
    tiles = salted.withColumns(
        {"low": least("side", "other_side"), "high": greatest("side", "other_side")}
    )
    return tiles.groupBy(*cell_cols, "low", "high").applyInArrow(
        join_group, "node long, n_found long, root long"
    )


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_size: int = BLOCK_SIZE,
    cell_rows: int = CELL_ROWS,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Group similar `embeddings` (`vec_id`, `embedding`), adding `n_links`, `component_id` and `kept`.

    Two rows match if their cosine similarity, in double precision, is at least `threshold`. Each connected
    component is identified by its smallest id, and that row is marked as `kept`. The other parameters set
    the dimensions per block, the target rows per cell and the values per tile side; they never change the result.

    A vector that is null, empty, zero or contains a null or non-finite value matches nothing, and vectors
    of different dimensions never match. Duplicate rows match each other. A null id is ignored when choosing
    the component id and is never kept. Input columns with the same names as the three outputs are replaced.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = embeddings.where(is_finite & exists("embedding", lambda value: value != 0))
    distinct = valid.groupBy(col("embedding").alias("vector")).agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes, metrics = materialize_with_metrics(
        distinct.withColumn("node", monotonically_increasing_id())
    )
    n_splits = math.ceil(math.log2(max(1, metrics["n_rows"] / cell_rows)))
    edges = store(_find_edges(nodes, threshold, block_size, n_splits, tile_values))

    with_counts = nodes.join(
        edges.groupBy("node").agg(F.sum("n_found").alias("n_found")), "node", "left"
    )
    join_key = temp_column_name()
    groups = with_component_ids(
        with_counts, edges.selectExpr("node AS a", "root AS b")
    ).selectExpr(
        f"vector AS {join_key}",
        "copies - 1 + coalesce(n_found, 0) AS n_links",
        "component_id",
    )
    joined = embeddings.drop("n_links", "component_id").join(
        groups, col("embedding") == col(join_key), "left"
    )
    defaults = {"n_links": lit(0), "component_id": col("vec_id")}
    grouped = joined.drop(join_key).withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )
    return grouped.withColumn("kept", expr("coalesce(vec_id = component_id, false)"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group semantic near duplicates: embeddings with a cosine similarity of at least 0.95.

    Return one row per vector with its match count, the smallest id in its group, and whether it has that id.
    """
    groups = group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings", spread=False)
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")
