"""Assign documents to shards in a weighted tree of regions, racks and shards.

Each level uses weighted rendezvous hashing: every child gets an exponentially distributed score from a
hash of the document id, with its weight as the rate, and the lowest score is selected. A child's score is
independent of its siblings, so a weight change moves documents only into or out of the subtrees that contain
the change (Weil et al., "CRUSH: controlled, scalable, decentralized placement of replicated data", 2006).
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from lauter.llm.corpus import read_corpus_table, text_or_empty
from lauter.llm.numbering import add_row_numbers

N_SHARDS = 24
ID_BYTES = 8


class Shard(NamedTuple):
    """A leaf of the tree. A rack's or region's weight is the sum of its shard weights; weight 0 drains a shard."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves documents only to that shard. Adding one to an existing region
    moves documents into that region, but never between the other regions.
    """
    racks = (number // shards_per_rack for number in range(n_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def choose_shard(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for `key`. Only the children of nodes on its path through the tree are scored."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("shard numbers must be unique")
    if not all(0 <= shard.weight < math.inf for shard in tree) or not any(
        shard.weight for shard in tree
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def select_leaf(shards: Sequence[Shard], levels: Sequence[str]) -> Column:
        if not levels:
            return lit(shards[0].number)
        children = defaultdict(list)
        for shard in sorted(shards):
            children[getattr(shard, levels[0])].append(shard)

        def score_child(name: str | int) -> Column:
            hash_bits = shiftrightunsigned(
                xxhash64(key, lit(f"{seed}/{levels[0]}/{name}")), 12
            )
            return -log((hash_bits + 0.5) / 2**52) / sum(
                shard.weight for shard in children[name]
            )

        def follow_branch(selected: Column) -> Column:
            branches = (
                select_leaf(subtree, levels[1:]) for subtree in children.values()
            )
            branches = (
                when(selected.child == child_idx, branch)
                for child_idx, branch in enumerate(branches)
            )
            return coalesce(*branches)

        scores = (
            struct(score_child(name).alias("draw"), lit(child_idx).alias("child"))
            for child_idx, name in enumerate(children)
        )
        # Pass the selected child through a lambda so Spark evaluates it once instead of once per branch.
        return transform(array(array_min(array(*scores))), follow_branch)[0]

    return select_leaf(
        [shard for shard in tree if shard.weight], ["region", "rack", "number"]
    )


def assign_shards(
    docs_df: DataFrame, tree: Sequence[Shard], seed: int = 0
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a zero-based row number within the shard, ordered by `doc_id`.

    `doc_id` is the only shard key, so rows with equal ids share a shard, as do rows with a null id;
    each still gets its own slot. Existing `shard` and `slot` columns are overwritten.
    """
    sharded_df = docs_df.withColumn(
        "shard", choose_shard(col("doc_id").cast("long"), tree, seed)
    )
    return add_row_numbers(sharded_df, "slot", order=["doc_id"], within=["shard"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute documents across 24 shards, minimizing data movement when a shard is added.

    Returns one row per document, with its stored size, checksum, shard and slot, plus `grown_shard`,
    the shard it would be assigned to after adding one more shard.
    """
    text_bytes = text_or_empty().cast("binary")
    sizes_df = read_corpus_table(spark, data_dir, "documents", spread=False).select(
        "doc_id",
        (length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    grown_shard = choose_shard(
        col("doc_id").cast("long"), build_uniform_tree(N_SHARDS + 1)
    )
    return assign_shards(sizes_df, build_uniform_tree(N_SHARDS)).select(
        *sizes_df.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard.alias("grown_shard"),
    )
