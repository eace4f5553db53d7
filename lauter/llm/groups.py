"""Build near-duplicate groups from similarity edges between distinct records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from lauter.llm.corpus import store
from lauter.operators.components import connected_components


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Materialize `nodes` with `component_id`, the smallest `first_id` reachable through the `(a, b)` edges.

    In each component, exactly one node with that id is flagged as `is_leader`.
    """
    members = store(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    leader = expr("min_by(node, struct(isnull(first_id), first_id, node)) AS leader")
    labels = store(
        members.groupBy("component").agg(
            F.min("first_id").alias("component_id"), leader
        )
    )
    labeled = nodes.join(
        members.join(labels, "component").select("node", "component_id", "leader"),
        "node",
        "left",
    )
    output_cols = {
        "component_id": coalesce("component_id", "first_id"),
        "is_leader": expr("coalesce(leader = node, true)"),
    }
    return store(labeled.withColumns(output_cols).drop("leader"))
