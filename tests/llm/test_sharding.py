import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from lauter.llm.sharding import (
    Shard,
    assign_shards,
    choose_shard,
    document_shards,
    build_uniform_tree,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    collect_tuples,
    with_clashing_columns,
)

N_KEYS = 24_000


def collect_shard_assignments(spark, *trees):
    shard_columns = (
        choose_shard(col("id"), tree).alias(f"tree_{n}") for n, tree in enumerate(trees)
    )
    return collect_tuples(spark.range(N_KEYS), *shard_columns)


def assert_contiguous_slots(shards_and_slots):
    slots_by_shard = defaultdict(list)
    for shard, slot in shards_and_slots:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard("east", "a", 0, 1),
        Shard("east", "a", 1, 3),
        Shard("east", "b", 2, 2),
        Shard("west", "a", 3, 4),
    ]
    counts = Counter(
        shard
        for (shard,) in collect_shard_assignments(
            spark, [*tree, Shard("west", "b", 4, 0)]
        )
    )
    assert dict(counts) == pytest.approx(
        {shard.number: N_KEYS * shard.weight / 10 for shard in tree}, rel=0.07
    )


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    destinations = [
        after
        for before, after in collect_shard_assignments(
            spark, build_uniform_tree(24), build_uniform_tree(25)
        )
        if before != after
    ]
    assert set(destinations) == {24} and len(destinations) == pytest.approx(
        N_KEYS / 25, rel=0.15
    )


def test_redistributing_weight_within_rack_moves_rows_only_within_rack(spark):
    tree = build_uniform_tree(24)
    reweighted_tree = [
        tree[0]._replace(weight=0.5),
        tree[1]._replace(weight=1.5),
        *tree[2:],
    ]
    moves = {
        pair
        for pair in collect_shard_assignments(spark, tree, reweighted_tree)
        if pair[0] != pair[1]
    }
    assert moves == {(0, 1), (0, 2), (0, 3), (2, 1), (3, 1)}


def test_increasing_shard_weight_moves_rows_only_to_its_region(spark):
    tree = build_uniform_tree(36)
    assignments = collect_shard_assignments(
        spark, tree, [tree[0]._replace(weight=3), *reversed(tree[1:])]
    )
    assert {tree[after].region for before, after in assignments if before != after} == {
        tree[0].region
    }


@pytest.mark.parametrize(
    "tree",
    [[], [Shard("r", "a", 0, 0)], [Shard("r", "a", 0, -1)], [Shard("r", "a", 0)] * 2],
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        choose_shard(col("id"), tree)


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_ROWS, (1, "long " * 200_000), *[(7, "hot")] * 500]],
    ids=["empty", "odd"],
)
def test_assigns_unique_slot_to_each_row(spark, rows):
    sharded = assign_shards(
        with_clashing_columns(create_corpus_df(spark, rows)), build_uniform_tree(3)
    )
    assert Counter(collect_tuples(sharded, "doc_id", "text")) == Counter(rows)
    assert len(set(collect_tuples(sharded, "doc_id", "shard"))) == len(dict(rows))
    assert_contiguous_slots(collect_tuples(sharded, "shard", "slot"))


def test_document_shards_assigns_all_documents(spark, sample_dir, sample_documents):
    rows = sorted(document_shards(spark, sample_dir).collect())
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in sample_documents
    ]
    assert [row[:4] for row in rows] == expected
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots((row.shard, row.slot) for row in rows)
