"""An exact Jaccard similarity join of word shingles, using the pigeonhole principle.

Similar sets differ in at most H members. Hash all shingles into segments and allocate 0, 1 or 2 probe
steps to each segment, H + 1 in total. Similar sets must then be equal in a one-step segment, or differ
by at most one member in a two-step segment. The inverted index therefore holds each set's subset in
every segment, along with its single-member deletions, and each set picks the steps with the shortest
posting lists. This avoids the long posting lists caused by boilerplate (Deng et al., "An efficient
partition based method for exact set similarity joins", 2015).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from lauter.llm.arrays import group_member_indices, mix64, slice_batches, group_offsets
from lauter.llm.corpus import (
    read_corpus_table,
    store,
    materialize_with_metrics,
    temp_column_name,
    text_or_empty,
)
from lauter.llm.groups import with_component_ids
from lauter.llm.postings import build_postings, find_shared_postings
from lauter.llm.shingles import ShingleSets, shingle_sets
from lauter.operators.components import connected_components
from lauter.operators.joins import Lookup

SHINGLES_PER_BLOCK = 100_000

# Maximum segments per set that support a second probe step. A deletion for every shingle would triple the index.
_DELETION_SEGMENTS = 16

_MAX_SET_SIZE = 1 << 31

# Sentinel component id for a group of sets that spans multiple components.
_MULTIPLE = -1

# Signatures in a set's own size band are used for indexing and probing; those in the band below only for probing.
# A probe may skip `spare_steps` steps. Any similar set, larger or smaller, matches in at least `min_matches` steps.
_SIGNATURE_DTYPE = np.dtype(
    [
        ("key", np.int64),
        ("node", np.int64),
        ("spare_steps", np.int32),
        ("min_matches", np.int32),
        ("segment", np.int32),
        ("in_own_band", np.bool_),
        ("is_deletion", np.bool_),
    ]
)


class _SignatureScheme:
    """The size bands for a threshold, each with enough segments for its most distant similar pair."""

    def __init__(self, threshold: float, n_words: int) -> None:
        if not 0 < threshold <= 1 or n_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        self.n_words = n_words
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                min(_MAX_SET_SIZE, int((upper_bounds[-1] + 1) * 1.25 / threshold))
            )
        self.tops = np.array(upper_bounds)
        self.n_segments = (
            self.max_distance(self.tops, self.tops * self.whole // self.part) + 1
        )

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between similar sets of these sizes."""
        return (
            (size + other_size) * (self.whole - self.part) // (self.whole + self.part)
        )

    def expected_signatures(self, n_sets: int, n_members: int) -> int:
        return (
            2 * n_members * (self.whole - self.part) // self.part
            + 4 * _DELETION_SEGMENTS * n_sets
        )

    def signatures(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield each set's signatures for matches of equal or smaller size, in its own band or the one below."""
        for batch in slice_batches(batches, "text"):
            nodes = batch["node"].to_numpy()
            sets = shingle_sets(batch["text"], self.n_words)
            bands = np.searchsorted(self.tops, sets.sizes)
            yield self._sign(nodes, sets, bands, in_own_band=True)
            probes_lower = self.tops[bands - 1] * self.whole >= sets.sizes * self.part
            probing_sets = ShingleSets(
                sets.members[np.repeat(probes_lower, sets.sizes)],
                sets.sizes[probes_lower],
            )
            yield self._sign(
                nodes[probes_lower],
                probing_sets,
                bands[probes_lower] - 1,
                in_own_band=False,
            )

    def _sign(
        self, nodes: np.ndarray, sets: ShingleSets, bands: np.ndarray, in_own_band: bool
    ) -> np.ndarray:
        """Build signatures. A subset's key is the sum of its members and a salt, so a deletion is one subtraction."""
        n_segments = self.n_segments[bands]
        row, segment = group_member_indices(n_segments)
        member_segment = (
            (sets.members >> 34).view(np.int64) * np.repeat(n_segments, sets.sizes)
        ) >> 30
        member_subset = (
            np.repeat(group_offsets(n_segments), sets.sizes) + member_segment
        )
        sums = mix64(bands[row] << 40 | segment)
        np.add.at(sums, member_subset, sets.members)

        deleted = np.flatnonzero(member_segment < _DELETION_SEGMENTS)
        subset = np.concatenate([np.arange(len(sums)), member_subset[deleted]])
        n_required = (
            self.max_distance(sets.sizes, np.minimum(sets.sizes, self.tops[bands])) + 1
        )
        max_match_size = (
            sets.sizes * self.whole // self.part if in_own_band else self.tops[bands]
        )
        n_available = n_segments + np.minimum(n_segments, _DELETION_SEGMENTS)
        row = row[subset]
        return build_postings(
            _SIGNATURE_DTYPE,
            key=np.concatenate(
                [sums, sums[member_subset[deleted]] - sets.members[deleted]]
            ).view(np.int64),
            node=nodes[row],
            spare_steps=(n_available - n_required)[row],
            min_matches=(n_available - self.max_distance(sets.sizes, max_match_size))[
                row
            ],
            segment=segment[subset],
            in_own_band=in_own_band,
            is_deletion=np.arange(len(subset)) >= len(sums),
        )

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield batch.append_column(
                "n_shingles", pa.array(shingle_sets(batch["text"], self.n_words).sizes)
            )

    def keep_similar(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text_a", "text_b"):
            a = shingle_sets(batch["text_a"], self.n_words)
            b = shingle_sets(batch["text_b"], self.n_words)
            pairs = zip(a.each(), b.each(), strict=True)
            n_common = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            yield batch.select(["a", "b"]).filter(
                self._are_similar(n_common, a.sizes, b.sizes)
            )

    def _are_similar(
        self, n_common: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return self.whole * n_common >= self.part * (size + other_size - n_common)

    def link_in_tile(self, tile: pa.Table) -> pa.Table:
        """Verify each set against the posting lists it probes, returning one edge per merge of two components."""
        sets = shingle_sets(tile["text"].combine_chunks(), self.n_words)
        nodes = tile["node"].to_numpy()
        sizes = sets.sizes
        starts = group_offsets(sets.sizes)
        components = tile["component"].to_numpy().copy()
        shingles, members = np.unique(sets.members, return_inverse=True)
        indexed = tile["entered"].combine_chunks()
        order = np.argsort(list_keys := indexed.flatten().to_numpy())
        list_keys = list_keys[order]
        entries = indexed.value_parent_indices().to_numpy()[order]

        edges = []
        last_seen_in = np.full(len(shingles), -1)
        for a, probed in enumerate(tile["probed"].to_numpy()):
            start = np.searchsorted(list_keys, probed)
            end = np.searchsorted(list_keys, probed, "right")
            probe, offset = group_member_indices(end - start)
            b = np.flatnonzero(np.bincount(entries[start[probe] + offset]))
            size_filter = (sizes[b] <= sizes[a]) & self._are_similar(
                sizes[b], sizes[a], sizes[b]
            )
            b = b[size_filter & (components[b] != components[a])]
            last_seen_in[members[starts[a] : starts[a] + sizes[a]]] = a
            pair, offset = group_member_indices(sizes[b])
            n_common = np.bincount(
                pair[last_seen_in[members[starts[b][pair] + offset]] == a],
                minlength=len(b),
            )
            for similar in b[self._are_similar(n_common, sizes[a], sizes[b])]:
                if components[similar] != components[a]:
                    components[components == components[similar]] = components[a]
                    edges.append((a, similar))
        return pa.table(
            list(nodes[np.array(edges, np.int64).reshape(-1, 2).T]), names=["a", "b"]
        )


def _find_candidate_sets(signatures: DataFrame) -> DataFrame:
    """Return the sets with enough matching steps in a band, across all other sets, to have a possible match there."""
    n_steps = expr(
        f"max(if(is_deletion OR segment >= {_DELETION_SEGMENTS}, 1, 2)) AS n_steps"
    )
    segments = signatures.groupBy("node", "in_own_band", "min_matches", "segment").agg(
        n_steps
    )
    sets = segments.groupBy("node", "in_own_band", "min_matches").agg(
        F.sum("n_steps").alias("n_steps")
    )
    return sets.where("n_steps >= min_matches").select("node", "in_own_band")


def _allocate_probes(signatures: DataFrame, index: DataFrame) -> DataFrame:
    """Select the posting lists each set must probe: those containing another set, minus its costliest spare steps.

    Step 1 looks up the set's subset among the indexed subsets. Step 2 looks it up among the deletions,
    and the set's deletions among the subsets. The cost of step 2 includes that of step 1, so it is
    never selected on its own.
    """
    list_stats = store(
        index.groupBy("list").agg(
            count("*").alias("length"), F.min("node").alias("head")
        )
    )
    has_two_lists = f"NOT is_deletion AND segment < {_DELETION_SEGMENTS}"
    in_deletions = expr(f"explode(if({has_two_lists}, array(0, 1), array(0)))")
    lookups = signatures.withColumn("in_deletions", in_deletions).selectExpr(
        "node",
        "in_own_band",
        "spare_steps",
        "segment",
        "in_deletions",
        "key ^ in_deletions AS list",
        "1 + int(is_deletion) + in_deletions AS step",
    )
    cost = expr("coalesce(length, 0) - int(in_own_band AND step = 1)")
    # Keep step 2 even if it adds no cost, since it must still be ranked above step 1.
    with_cost = (
        lookups.join(list_stats, "list", "left")
        .withColumn("cost", cost)
        .where("cost > 0 OR in_deletions = 1")
    )

    set_window = Window.partitionBy("node", "in_own_band")
    step_cost = F.sum("cost").over(
        Window.partitionBy("node", "in_own_band", "segment").orderBy("step")
    )
    cost_rank = dense_rank().over(
        set_window.orderBy(desc("step_cost"), desc("step"), "segment")
    )
    ranked = (
        with_cost.repartition("node")
        .withColumn("step_cost", step_cost)
        .withColumn("dearness", cost_rank)
    )
    return ranked.where("dearness > spare_steps AND cost > 0").select(
        "node", "list", "head"
    )


def _top_candidate_pairs(probes: DataFrame) -> DataFrame:
    """Pair each set with its most frequent posting list head, connecting near duplicates with one pair per member."""
    head_counts = (
        probes.where("head != node").groupBy(col("node").alias("a"), "head").count()
    )
    return head_counts.groupBy("a").agg(expr("max_by(head, struct(count, -head)) AS b"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, scheme: _SignatureScheme
) -> DataFrame:
    """Return the `(a, b)` pairs whose full shingle sets meet the similarity threshold."""
    for side in "ab":
        pairs = pairs.join(texts.toDF(side, f"text_{side}"), side)
    return store(pairs.mapInArrow(scheme.keep_similar, "a long, b long"))


def _assign_blocks(
    sizes: DataFrame, candidate_pairs: DataFrame, edges: DataFrame
) -> Lookup:
    """Return a lookup of each set's current `component` and assigned `block`.

    Candidate pairs connect sets into clusters (`family`). Small clusters share a block. A large cluster is
    hash-partitioned into dedicated blocks, separating members that have verified edges from the rest.
    """
    clusters = sizes.join(
        connected_components(candidate_pairs).toDF("node", "family"), "node", "left"
    )
    members = clusters.join(connected_components(edges), "node", "left").selectExpr(
        "node",
        "n_shingles",
        "coalesce(family, node) AS family",
        "component IS NOT NULL AS is_linked",
        "coalesce(component, node) AS component",
    )
    members, metrics = materialize_with_metrics(members, n_shingles=F.sum("n_shingles"))
    n_blocks = ceil(F.sum("n_shingles") / SHINGLES_PER_BLOCK).alias("n_blocks")
    oversized = store(
        members.groupBy("family", "is_linked").agg(n_blocks).where("n_blocks > 1")
    )
    dedicated_block = xxhash64(
        "family", "is_linked", pmod(xxhash64("node"), "n_blocks")
    )
    shared_block = pmod(
        xxhash64("family"), lit(1 + (metrics["n_shingles"] or 0) // SHINGLES_PER_BLOCK)
    )
    block = (
        when(isnull("n_blocks"), shared_block).otherwise(dedicated_block).alias("block")
    )
    return Lookup.store(
        members.join(oversized, ["family", "is_linked"], "left").select(
            "node", "component", block
        )
    )


def _unsettled_tiles(postings: DataFrame) -> DataFrame:
    """Return block pairs with the `lists` where a probe from one block hits a different component in the other.

    Probes are joined first to the components in their posting list, and only then to the blocks of the
    components that differ. This avoids pairing the blocks of one large component with each other.
    """
    component = expr(
        f"if(min(component) = max(component), min(component), {_MULTIPLE}) AS component"
    )
    by_block = store(postings.groupBy("is_probe", "list", "block").agg(component))
    entries = by_block.where("NOT is_probe").selectExpr(
        "list", "component AS rival", "block AS entering"
    )
    components = store(entries.select("list", "rival").distinct())
    unmerged = (
        by_block.where("is_probe")
        .join(components, "list")
        .where(f"component != rival OR rival = {_MULTIPLE}")
    )
    pairs = unmerged.join(entries, ["list", "rival"]).groupBy(
        col("block").alias("probing"), "entering"
    )
    return pairs.agg(collect_set("list").alias("lists"))


def _find_remaining_edges(
    probes: DataFrame,
    index: DataFrame,
    block_lookup: Lookup,
    texts: DataFrame,
    scheme: _SignatureScheme,
) -> DataFrame:
    """Verify all candidate pairs that are not yet connected.

    A cluster of texts just below the similarity threshold produces a quadratic number of candidates.
    Sets are therefore shuffled in blocks, and pairs are generated only within the task for each block pair.
    """
    entries = index.join(store(probes.select("list").distinct()), "list", "semi")
    postings = probes.selectExpr("node", "list", "true AS is_probe").union(
        entries.selectExpr("node", "list", "false")
    )
    postings = store(block_lookup.join_to(postings, ["node"]))

    tiles = _unsettled_tiles(postings)
    tile_blocks = store(
        tiles.selectExpr(
            "*", "explode(array_distinct(array(probing, entering))) AS block"
        )
    )
    sets = postings.groupBy("node", "component", "block").agg(
        expr("collect_list(list) FILTER (WHERE is_probe) AS probed"),
        expr("collect_list(list) FILTER (WHERE NOT is_probe) AS entered"),
    )
    lists_by_side = {
        "probed": expr("if(block = probing, probed, array())"),
        "entered": expr("if(block = entering, entered, array())"),
    }
    overlaps_tile = "arrays_overlap(probed, lists) OR arrays_overlap(entered, lists)"
    tile_sets = (
        sets.join(tile_blocks, "block")
        .withColumns(lists_by_side)
        .where(overlaps_tile)
        .drop("lists")
    )
    by_tile = tile_sets.join(texts, "node").groupBy("probing", "entering")
    return store(
        by_tile.applyInArrow(lambda tile: scheme.link_in_tile(tile), "a long, b long")
    )


def _find_spanning_edges(
    nodes: DataFrame, scheme: _SignatureScheme, n_expected: int
) -> DataFrame:
    """Return a subset of the similar `(a, b)` pairs with the same connected components as the full join."""
    signatures = store(
        find_shared_postings(
            nodes.select("node", "text"),
            scheme.signatures,
            _SIGNATURE_DTYPE,
            n_expected,
        )
    )
    candidates = Lookup.store(_find_candidate_sets(signatures))
    signatures = store(candidates.join_to(signatures, ["node", "in_own_band"], "semi"))
    candidate_nodes = Lookup(
        candidates.rows.select("node").distinct(), candidates.n_rows
    )
    texts = store(
        candidate_nodes.join_to(
            nodes.select("node", "n_shingles", "text"), ["node"], "semi"
        )
    )
    sizes = texts.drop("text")
    texts = texts.drop("n_shingles")

    index = signatures.where("in_own_band").selectExpr(
        "key ^ int(is_deletion) AS list", "node"
    )
    probes = store(_allocate_probes(signatures, index))
    candidate_pairs = store(_top_candidate_pairs(probes))
    edges = _verify_pairs(candidate_pairs, texts, scheme)
    block_lookup = _assign_blocks(sizes, candidate_pairs, edges)
    return edges.union(
        _find_remaining_edges(probes, index, block_lookup, texts, scheme)
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _group_texts(docs: DataFrame, scheme: _SignatureScheme) -> DataFrame:
    """Return the component of each distinct text with at least one word, keyed by `digest`."""
    distinct = docs.groupBy(_text_digest().alias("digest")).agg(
        F.min(col("doc_id").cast("long")).alias("first_id"),
        first(text_or_empty()).alias("text"),
    )
    distinct = distinct.withColumn("node", monotonically_increasing_id())
    with_sizes = distinct.mapInArrow(
        scheme.measure, f"{distinct.schema.toDDL()}, n_shingles long"
    )
    nodes, metrics = materialize_with_metrics(
        with_sizes.where("n_shingles > 0"), n_shingles=F.sum("n_shingles")
    )
    n_expected = scheme.expected_signatures(
        metrics["n_rows"], metrics["n_shingles"] or 0
    )
    return with_component_ids(
        nodes.drop("text"), _find_spanning_edges(nodes, scheme, n_expected)
    )


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n_words: int = 5
) -> DataFrame:
    """Add `n_shingles` (the shingle set size) and `component_id` (the smallest id in the component) to `docs`.

    Two documents match if the Jaccard similarity of their `shingle_sets` is at least `threshold`. Identical
    texts are deduplicated before the join, and a candidate pair is skipped only if other edges already
    connect it, so the cost of a large duplicate group is linear in its size.

    A text that is null or has no words matches nothing and forms its own component. Rows are keyed by
    text rather than id, and null ids are ignored when choosing the component id. Input columns with the
    same names as the two outputs are replaced.
    """
    digest = temp_column_name()
    groups = _group_texts(docs, _SignatureScheme(threshold, n_words))
    groups = groups.selectExpr(f"digest AS {digest}", "n_shingles", "component_id")
    joined = (
        docs.drop(*groups.columns)
        .withColumn(digest, _text_digest())
        .join(groups, digest, "left")
        .drop(digest)
    )
    defaults = {"n_shingles": lit(0), "component_id": col("doc_id")}
    return joined.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def keep_one_per_group(
    docs: DataFrame, threshold: float = 0.8, n_words: int = 5
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest id in each `group_near_duplicates` component.

    Of rows that tie or share both id and text, one is kept. Texts without words belong to no group and are kept.
    """
    key = [temp_column_name(), temp_column_name()]
    is_leader = temp_column_name()
    leaders = _group_texts(docs, _SignatureScheme(threshold, n_words)).where(
        "is_leader"
    )
    leaders = leaders.select("digest", xxhash64("first_id"), "is_leader").toDF(
        *key, is_leader
    )
    df = docs.withColumns(
        {key[0]: _text_digest(), key[1]: xxhash64(col("doc_id").cast("long"))}
    )
    df = df.dropDuplicates(key)
    return (
        df.join(leaders, key, "left")
        .where(col(is_leader) | ~text_or_empty().rlike(r"[^ \t-\r]"))
        .drop(*key, is_leader)
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents for deduplication by a Jaccard similarity of at least 0.8 on five-word shingles.

    Return one row per document with the size of its shingle set and the smallest id in its group.
    """
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents", spread=False)
    )
    return groups.select("doc_id", "n_shingles", "component_id")
