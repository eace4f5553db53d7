import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lauter.llm.embedding_dedup import embedding_near_dedup, group_similar_vectors
from tests.llm.support import table, collect_tuples, with_clashing_columns
from tests.support import find_connected_components, read_table_rows

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")
EDGE_CASE_VECTORS = [
    *enumerate(
        2 * [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf]],
        start=9000,
    ),
    *[
        (9100, [1.0, 0.0]),
        (9100, [1.0, 0.0]),
        (None, [1.0, -0.0]),
        (9101, [1e200, 1e199]),
        (9102, [1e-200, 0.0]),
    ],
    *[(9103, [1.0, 0.0, 0.0]), (None, [0.0, 5.0]), (None, None), (9103, [-1.0, 0.0])],
]


def brute_force_components(rows, threshold):
    def normalize(vector):
        if (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)
        return ()

    unit_vectors = [normalize(vector) for _, vector in rows]
    neighbours = [
        [
            b
            for b, right in enumerate(unit_vectors)
            if a != b and 0 < len(left) == len(right) and left @ right >= threshold
        ]
        for a, left in enumerate(unit_vectors)
    ]
    for component in find_connected_components(
        range(len(rows)), neighbours.__getitem__
    ):
        min_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        for n in component:
            yield rows[n][0], len(neighbours[n]), min_id, min_id is not None and rows[
                n
            ][0] == min_id


def generate_borderline_clusters(dimension, sizes):
    """Yield clustered vectors whose intra-cluster cosine similarities are spread around 0.95."""
    rng = np.random.default_rng(dimension)
    for size in sizes:
        centroid = rng.standard_normal(dimension)
        for noise in rng.uniform(0.1, 0.35, size):
            yield (
                (centroid + noise * rng.standard_normal(dimension))
                * rng.uniform(0.1, 9)
            ).tolist()


def embeddings(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


@pytest.mark.parametrize(
    "options",
    [
        {"threshold": 0.95},
        {"threshold": 0.95, "cell_rows": 1},
        {"threshold": 0.9, "cell_rows": 200, "tile_values": 4000, "block_size": 16},
    ],
    ids=["one cell", "fine cells", "tiles"],
)
def test_similarity_links_match_brute_force(spark, options):
    vectors = [
        *generate_borderline_clusters(64, [150, *[6] * 40]),
        *generate_borderline_clusters(13, [10] * 10),
    ]
    rows = [*enumerate(vectors + vectors[::9]), *EDGE_CASE_VECTORS]
    actual = collect_tuples(
        group_similar_vectors(
            with_clashing_columns(embeddings(spark, rows)), **options
        ),
        *RESULT_COLUMNS
    )
    assert Counter(actual) == Counter(
        brute_force_components(rows, options["threshold"])
    )


def test_empty_table_returns_no_groups(spark):
    assert group_similar_vectors(embeddings(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    actual = collect_tuples(embedding_near_dedup(spark, sample_dir), *RESULT_COLUMNS)
    assert Counter(actual) == Counter(brute_force_components(rows, 0.95))
