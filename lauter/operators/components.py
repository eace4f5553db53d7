"""Connected components by iterative graph contraction.

Each iteration merges every node into the neighbour with the lowest hash, which shrinks any graph by a
constant factor on average, including long chains (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from lauter.operators.joins import Lookup
from lauter.sources.scratch import materialize_measured

MAX_FINAL_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_final_edges: int | None = None
) -> DataFrame:
    """Label each non-isolated `node` of the `(a, b)` edges with its `component`, identified by a member node.

    The graph is contracted with joins, materializing each iteration to shared scratch storage, until at most
    `max_final_edges` remain. A single task processes the rest, which avoids many nearly empty iterations.
    """
    max_final_edges = MAX_FINAL_EDGES if max_final_edges is None else max_final_edges
    node_type = edges.schema["a"].dataType.simpleString()
    contractions: list[Lookup] = []
    while True:
        edges, metrics = materialize_measured(_canonicalize_edges(edges))
        if metrics["n_rows"] <= max_final_edges:
            break
        contractions.append(
            Lookup.store(_pick_representatives(edges, seed=len(contractions)))
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
        )

    labels = Lookup.store(
        edges.coalesce(1).mapInArrow(
            _label_components_local, f"node {node_type}, leader {node_type}"
        )
    )
    for contraction in reversed(contractions):
        labels = Lookup.store(_relabel_nodes(contraction.rows, "leader", labels))
    return labels.rows.select("node", col("leader").alias("component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS lower",
    )
    return endpoints.groupBy("node").agg(
        expr(f"min_by(lower, xxhash64({seed}, lower)) AS leader")
    )


def _relabel_nodes(rows: DataFrame, column: str, representatives: Lookup) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    mapping = representatives.select(
        col("node").alias(column), col("leader").alias("new_name")
    )
    joined = mapping.join_to(rows, [column], "left")
    return joined.withColumn(column, coalesce("new_name", column)).drop("new_name")


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's root after adding the edges `(a, b)`, using union-find with path compression."""
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_components_local(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the connected components of a graph that fits in memory."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in "ab" for batch in batches]
    ).dictionary_encode()
    root = merge_roots(
        np.arange(len(endpoints.dictionary)),
        *endpoints.indices.to_numpy().reshape(2, -1),
    )
    yield pa.record_batch(
        {"node": endpoints.dictionary, "leader": endpoints.dictionary.take(root)}
    )
