"""K-means for points on the unit sphere, using chord (Euclidean) distance."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor

TOLERANCE = 0.002

_N_INIT = 8
_SUMMARY_STEPS = 30
# Squared chord distances below this are rounding noise: about six micrometres on Earth.
_EPSILON = 1e-24


@dataclass(frozen=True)
class Clusters:
    """Cluster centres in degrees, sorted by latitude and longitude, with statistics of their assigned points."""

    degrees: np.ndarray
    n_points: np.ndarray
    squared_chords: np.ndarray
    vector_sums: np.ndarray

    @property
    def cost(self) -> float:
        return self.squared_chords.sum()

    @property
    def possible_gain(self) -> float:
        """The cost reduction from moving each centre to the mean direction of its points."""
        non_empty = self.n_points > 0
        shifts = _normalize(self.vector_sums[non_empty]) - _to_vectors(
            self.degrees[non_empty]
        )
        return (
            np.linalg.norm(self.vector_sums[non_empty], axis=1)
            * (shifts**2).sum(axis=1)
        ).sum()


def spherical_kmeans(points: DataFrame, k: int, seed: int = 0) -> Clusters:
    """Group `(lat, lon, x, y, z)` rows into `k` clusters, or one per distinct point if there are fewer.

    Each iteration is one pass that sums the points per centre, until the relative cost improvement
    is within `TOLERANCE`. Few passes are needed, because the centres are initialized from points
    pre-aggregated into one-degree grid cells, of which there are at most 65,341. The result is never
    worse than placing the centres at the midpoints of the cells with the most points.
    """
    cells = (
        points.groupBy(floor("lat").alias("lat"), floor("lon").alias("lon"))
        .agg(count("*").alias("n"), *(F.sum(axis).alias(axis) for axis in "xyz"))
        .toArrow()
        .sort_by([("n", "descending"), ("lat", "ascending"), ("lon", "ascending")])
        .to_pandas()
    )
    if cells.empty:
        return Clusters(np.empty((0, 2)), np.empty(0), np.empty(0), np.empty((0, 3)))
    initial_centres = _cluster_cells(
        cells[["x", "y", "z"]].to_numpy(), k, np.random.default_rng(seed)
    )
    top_cell_centres = _to_vectors(cells[["lat", "lon"]].to_numpy()[:k] + 0.5)
    clusters = min(
        _assign_clusters(points, initial_centres),
        _assign_clusters(points, top_cell_centres),
        key=lambda c: c.cost,
    )

    while True:
        non_empty = clusters.n_points > 0
        extra_centres = _farthest_points(
            points, _to_vectors(clusters.degrees), k - non_empty.sum()
        )
        converged = clusters.possible_gain <= max(
            TOLERANCE * clusters.cost, _EPSILON * clusters.n_points.sum()
        )
        if converged and non_empty.all() and not len(extra_centres):
            return clusters
        clusters = _assign_clusters(
            points,
            np.vstack([_normalize(clusters.vector_sums[non_empty]), extra_centres]),
        )


def _with_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    distance_exprs = (
        " + ".join(
            f"({axis} - {value!r}D) * ({axis} - {value!r}D)"
            for axis, value in zip("xyz", centre, strict=True)
        )
        for centre in centres.tolist()
    )
    return points.selectExpr(
        "x", "y", "z", f"array({', '.join(distance_exprs)}) AS chords"
    ).selectExpr(
        "x",
        "y",
        "z",
        "array_min(chords) AS squared",
        "array_position(chords, array_min(chords)) - 1 AS centre",
    )


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> Clusters:
    degrees = np.unique(_to_degrees(centres), axis=0)
    totals = np.zeros((len(degrees), 5))
    sums = [F.sum(column) for column in ("squared", "x", "y", "z")]
    cluster_stats = (
        _with_nearest_centre(points, _to_vectors(degrees))
        .groupBy("centre")
        .agg(count("*"), *sums)
    )
    for centre, *row in cluster_stats.collect():
        totals[centre] = row
    return Clusters(degrees, totals[:, 0].astype(np.int64), totals[:, 1], totals[:, 2:])


def _farthest_points(points: DataFrame, centres: np.ndarray, n: int) -> np.ndarray:
    """Return up to `n` distinct points farthest from their nearest centre, to seed new clusters."""
    if n == 0:
        return np.empty((0, 3))
    candidates = (
        _with_nearest_centre(points, centres)
        .where(col("squared") > _EPSILON)
        .distinct()
    )
    return np.array(
        candidates.orderBy(desc("squared"), "x", "y", "z").select(*"xyz").take(int(n))
    ).reshape(-1, 3)


def _cluster_cells(
    cell_sums: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the best centres from several k-means++ runs, treating each cell as one weighted point."""
    directions = _normalize(cell_sums)
    weights = np.linalg.norm(cell_sums, axis=1)

    def fit_once() -> np.ndarray:
        centres = np.empty((0, 3))
        sampling_weights = weights
        while len(centres) < k and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(directions, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            new_centre_costs = weights * ((directions - centres[-1]) ** 2).sum(axis=1)
            sampling_weights = (
                new_centre_costs
                if len(centres) == 1
                else np.minimum(sampling_weights, new_centre_costs)
            )
        for _ in range(_SUMMARY_STEPS):
            _, labels = np.unique(
                (cell_sums @ centres.T).argmax(axis=1), return_inverse=True
            )
            centres = _normalize(
                np.column_stack([np.bincount(labels, axis) for axis in cell_sums.T])
            )
        return centres

    return max(
        (fit_once() for _ in range(_N_INIT)),
        key=lambda centres: (cell_sums @ centres.T).max(axis=1).sum(),
    )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return _to_vectors(_to_degrees(vectors))


def _to_degrees(vectors: np.ndarray) -> np.ndarray:
    x, y, z = vectors.T
    return np.degrees(
        np.column_stack([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    )


def _to_vectors(degrees: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(degrees).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
