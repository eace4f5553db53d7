"""Detect documents that quote or paraphrase benchmark items, since training on them invalidates the benchmark.

Every window of every document is compared with the items by cosine similarity in a latent semantic
space. The few candidate windows are then verified word by word. A short quote from a long item scores
too low to be a candidate, so exact n-gram matches are also looked up at every word offset.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lauter.llm.arrays import Tokens, slice_batches, group_offsets
from lauter.llm.corpus import (
    DOC_KEY,
    join_results,
    key_columns,
    select_keyed_texts,
    read_corpus_table,
    shipped,
    store,
    materialize_with_metrics,
)
from lauter.llm.latent import (
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    sum_rows,
)
from lauter.llm.quotes import NgramIndex
from lauter.llm.words import split_words
from lauter.operators.joins import Lookup
from lauter.sources.tables import create_small_df

logger = logging.getLogger(__name__)

_STRIDE_WORDS = 8
_PRODUCTS_PER_STEP = 100_000
_ITEMS_PER_BOUND = 8
_EVIDENCE_FIELDS = {
    "item_id": pa.int64(),
    "word": pa.int64(),
    "cosine": pa.float64(),
    "overlap": pa.float64(),
    "has_answer": pa.bool_(),
}
_LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, word long, cosine double, overlap double, has_answer boolean"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and resource limits for the leak search.

    A window is a candidate if its similarity is at least `min_cosine`. Its overlap is the fraction of
    the item's words that appear in order in the surrounding context, which is twice the item's length.
    It is a leak if the overlap reaches `min_overlap`, or `min_overlap_with_answer` when the context also
    contains the item's answer. An item without an answer is treated as a completion task, with its last
    `closing_words` words as the answer. Quoting `min_words` consecutive words of an item is also a leak,
    regardless of similarity. Shorter items match only when quoted in full. In scripts without spaces,
    each character counts as a word.

    Term frequencies, the fit of the `rank` latent dimensions and the search all use the full corpus. A
    latent space can distinguish only as many items as it has dimensions, so a benchmark with more items,
    or larger than `block_bytes`, is split into blocks, each with its own fit and search.
    """

    min_cosine: float = 0.25
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    closing_words: int = 5
    min_words: int = 8
    rank: int = 256
    block_bytes: int = 256 << 10


def common_subsequence_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm with one DP row in an integer."""
    position_masks = defaultdict(int)
    for position, word in enumerate(first):
        position_masks[word] |= 1 << position
    row = full_mask = (1 << len(first)) - 1
    for word_mask in filter(None, map(position_masks.get, second)):
        matched = row & word_mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()


def _word_ngrams(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[shift:] for shift in range(length)), strict=False))


def _word_lists(words: Tokens) -> list[list[int]]:
    return [
        hashes.tolist()
        for hashes in np.split(words.hashes, group_offsets(words.counts)[1:])
    ]


def _double_window_sums(
    sums: np.ndarray, row_ids: np.ndarray, width: int
) -> np.ndarray:
    """Combine window sums over `width` strides into sums over `2 * width`, truncated where `row_ids` changes."""
    doubled = np.empty(sums.shape, sums.dtype)
    np.add(sums[:-width], sums[width:], out=doubled[:-width])
    boundary_idx = np.flatnonzero(row_ids[width:] != row_ids[:-width])
    doubled[boundary_idx], doubled[-width:] = sums[boundary_idx], sums[-width:]
    return doubled


class _ItemBlock:
    """A block of benchmark items small enough for one task, with the latent space used to search for them."""

    def __init__(
        self, items: pa.RecordBatch, space: LatentSpace, search: LeakSearchConfig
    ) -> None:
        words = split_words(items["text"])
        self.space, self.search = space, search
        self.ids = items["item_id"].to_pylist()
        self.words = _word_lists(words)
        answer_item_pairs = zip(
            _word_lists(split_words(items["answer"])), self.words, strict=True
        )
        self.answers = [
            answer or item_words[-search.closing_words :]
            for answer, item_words in answer_item_pairs
        ]
        # Each item is compared with windows of 2, 4, 8, ... strides, up to roughly its own length.
        self.n_strides = 2 ** np.maximum(
            1, np.rint(np.log2(words.counts / _STRIDE_WORDS))
        ).astype(int)
        # Scale the vectors so that an exact copy scores 1, regardless of how much the projection loses.
        latent, energy = space.project_texts(Passages.cut(words, _STRIDE_WORDS))
        self.vectors = (
            latent
            * (np.sqrt(energy) / np.maximum(np.square(latent).sum(axis=1), 1e-12))[
                :, None
            ]
        )
        longest_first = np.argsort(-words.counts, kind="stable")
        self.long_items = longest_first[words.counts[longest_first] >= search.min_words]
        self.quotes = NgramIndex(
            words, np.minimum(words.counts, max(1, search.min_words))
        )

    @cached_property
    def term_products(self) -> np.ndarray:
        """Dot products of term vectors with `long_items` vectors. A window's dot product is the sum over its terms."""
        return self.space.vectors @ self.vectors[self.long_items].T

    @cached_property
    def term_bounds(self) -> np.ndarray:
        """Upper bounds on `term_products`: the maximum over each group of `_ITEMS_PER_BOUND` items."""
        return np.maximum.reduceat(
            self.term_products,
            np.arange(0, len(self.long_items), _ITEMS_PER_BOUND),
            axis=1,
        )

    def _scan(
        self, strides: Passages, term_scores: np.ndarray, n_strides: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the `close_windows` fields as arrays, for the columns of `term_scores`. `n_strides` must be descending."""
        n_columns = {
            width: np.count_nonzero(n_strides > width)
            for width in 2 ** np.arange(int(np.log2(n_strides[0])))
        }
        step = max(_PRODUCTS_PER_STEP // len(n_strides), 2 * n_strides[0])
        for start in range(0, len(strides.row), step):
            terms, row_ids, _ = (
                column[start : start + step + n_strides[0]] for column in strides
            )
            products = sum_rows(term_scores, self.space.row_of_term.take(terms))
            energy = self.space.energy(terms)
            for width, n in n_columns.items():
                products = _double_window_sums(products[:, :n], row_ids, width)
                energy = _double_window_sums(energy, row_ids, width)
                norms = np.sqrt(np.maximum(energy[:step], 1))
                offsets, column = np.divmod(
                    np.flatnonzero(
                        products[:step] >= self.search.min_cosine * norms[:, None]
                    ),
                    n,
                )
                yield start + offsets, np.full(
                    len(offsets), 2 * width
                ), column, products[offsets, column] / norms[offsets]

    def close_windows(self, strides: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Yield (first stride, stride count, item, cosine) for each candidate window. Windows never span texts.

        A window below the threshold on `term_bounds` cannot reach it for any item, so it is pruned before per-item scoring.
        """
        if not len(n_strides := self.n_strides[self.long_items]):
            return
        is_candidate = np.zeros(len(strides.row), bool)
        stride_idx = np.arange(len(strides.row))
        for starts, *_ in self._scan(
            strides, self.term_bounds, n_strides[::_ITEMS_PER_BOUND]
        ):
            is_candidate[starts] = True
        covered_idx = np.flatnonzero(
            stride_idx
            < np.maximum.accumulate(is_candidate * (stride_idx + n_strides[0]))
        )
        covered_strides = Passages(*(column[covered_idx] for column in strides))
        for offsets, widths, columns, cosines in self._scan(
            covered_strides, self.term_products, n_strides
        ):
            matches = covered_idx[offsets], widths, self.long_items[columns], cosines
            yield from zip(
                *(
                    values[is_candidate[covered_idx[offsets]]].tolist()
                    for values in matches
                ),
                strict=True,
            )

    def candidates(self, words: Tokens) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (row, word offset, context midpoint, item, cosine) for each similar window or exact n-gram match."""
        strides = Passages.cut(words, _STRIDE_WORDS)
        for window, width, item, cosine in self.close_windows(strides):
            row = strides.row[window]
            word_offset = strides.nth[window] * _STRIDE_WORDS
            yield row, word_offset, (
                word_offset
                + min(word_offset + width * _STRIDE_WORDS, words.counts[row])
            ) // 2, item, cosine
        row_offsets = np.searchsorted(strides.row, np.arange(len(words.counts) + 1))
        for row, word_offset, item, item_offset in self.quotes.find_in(words):
            stride_idx = word_offset // _STRIDE_WORDS
            doc_strides = strides.terms[row_offsets[row] : row_offsets[row + 1]]
            latent, energy = self.space.project(
                doc_strides[stride_idx : stride_idx + self.n_strides[item]]
            )
            cosine = (
                self.vectors[item]
                @ latent.sum(axis=0)
                / math.sqrt(max(energy.sum(), 1))
            )
            # Centre the context on where the full item would align, so that it always contains the quote.
            yield row, stride_idx * _STRIDE_WORDS, word_offset - item_offset + len(
                self.words[item]
            ) // 2, item, float(cosine)

    def check(self, item: int, context: list[int]) -> tuple[float, bool] | None:
        """Return (overlap, has_answer) if `context` leaks the item, otherwise None."""
        words = self.words[item]
        answer = self.answers[item]
        search = self.search
        n_common = common_subsequence_length(words, context)
        overlap = n_common / len(words)
        if n_common < search.min_words and overlap < min(
            search.min_overlap, search.min_overlap_with_answer
        ):
            return None
        has_answer = tuple(answer) in _word_ngrams(context, len(answer))
        is_paraphrase = overlap >= search.min_overlap or (
            has_answer and overlap >= search.min_overlap_with_answer
        )
        if is_paraphrase or _word_ngrams(words, search.min_words) & _word_ngrams(
            context, search.min_words
        ):
            return overlap, has_answer
        return None

    def find_in(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with the best match for each document and leaked item."""
        for batch in slice_batches(batches, "text"):
            words = split_words(batch["text"])
            starts, best_matches = group_offsets(words.counts), {}
            for row, word_offset, midpoint, item, cosine in self.candidates(words):
                doc_words = words.hashes[starts[row] : starts[row] + words.counts[row]]
                context = doc_words[
                    max(0, midpoint - len(self.words[item])) : midpoint
                    + len(self.words[item])
                ]
                if result := self.check(item, context.tolist()):
                    best_matches[row, item] = max(
                        best_matches.get((row, item), ()),
                        (*result, cosine, word_offset),
                    )
            if best_matches:
                doc_keys = batch.select(DOC_KEY).take([row for row, _ in best_matches])
                evidence = [
                    (self.ids[item], word_offset, cosine, overlap, has_answer)
                    for (_, item), (
                        overlap,
                        has_answer,
                        cosine,
                        word_offset,
                    ) in best_matches.items()
                ]
                columns = [
                    *doc_keys.columns,
                    *pa.array(evidence, pa.struct(_EVIDENCE_FIELDS)).flatten(),
                ]
                yield pa.record_batch(columns, names=[*DOC_KEY, *_EVIDENCE_FIELDS])


def _build_item_blocks(
    benchmark: DataFrame, answer_column: str | None, search: LeakSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield benchmark items in blocks sized by row and byte count. Skip items with no words and log their count."""
    answer = coalesce(col(answer_column), lit("")) if answer_column else lit("")
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.alias("answer")
    )
    items = items.fillna("", subset="text").distinct()
    items, metrics = materialize_with_metrics(
        items, n_bytes=F.sum(octet_length("text") + octet_length("answer"))
    )
    n_blocks = math.ceil(
        max(
            metrics["n_rows"] / search.rank,
            (metrics["n_bytes"] or 0) / search.block_bytes,
        )
    )
    n_skipped = metrics["n_rows"]
    for block_id in range(n_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        for batch in (
            block.sort_by([(name, "ascending") for name in block.column_names])
            .combine_chunks()
            .to_batches()
        ):
            if len(valid_items := batch.filter(split_words(batch["text"]).counts > 0)):
                n_skipped -= len(valid_items)
                yield valid_items
    if n_skipped:
        logger.warning(
            "Skipped %d of %d benchmark items, which have no words",
            n_skipped,
            metrics["n_rows"],
        )


def _search_corpus(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None,
    search: LeakSearchConfig,
) -> DataFrame:
    """Return the match evidence for each input row and leaked item, keyed by `DOC_KEY`."""
    texts = select_keyed_texts(docs)
    idf, n_passages = compute_idf(texts)

    leak_dfs = [create_small_df(docs.sparkSession, [], _LEAK_SCHEMA)]
    for items in _build_item_blocks(benchmark, answer_column, search):
        space = fit_latent_space(
            texts, n_passages, split_words(items["text"]), idf, search.rank
        )
        with shipped(
            docs.sparkSession, _ItemBlock(items, space, search).find_in
        ) as find_matches:
            leak_dfs.append(store(texts.mapInArrow(find_matches, _LEAK_SCHEMA)))
    return reduce(DataFrame.union, leak_dfs)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add a `leaks` array to `docs`, with one entry per `benchmark` item (`item_id`, `text`) that the document leaks.

    Each entry has the `item_id` and the best window's starting `word` offset, `cosine`, `overlap` and
    `has_answer` flag. Matching ignores case and punctuation.

    Null or empty documents and items never match, and an empty benchmark produces no matches.
    Duplicate items count once, duplicate documents each get the result, and null ids are preserved.
    An input column named `leaks` is replaced.
    """
    leaks = (
        _search_corpus(docs, benchmark, answer_column, search)
        .dropDuplicates([*DOC_KEY, "item_id"])
        .groupBy(*DOC_KEY)
    )
    by_document = leaks.agg(
        sort_array(collect_list(struct(*_EVIDENCE_FIELDS))).alias("leaks")
    )
    return join_results(docs, by_document).withColumn(
        "leaks", coalesce("leaks", array())
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop exactly the rows that `find_leaks` would flag, keeping the input columns unchanged.

    Leaks are rare, so their keys are size-checked and broadcast for the anti join. The documents are
    shuffled only if there are too many keys to broadcast.
    """
    leak_keys = Lookup.store(
        _search_corpus(docs, benchmark, answer_column, search)
        .select(*DOC_KEY)
        .distinct()
    )
    keyed_docs = docs.select(*key_columns(), struct("*").alias("document"))
    return leak_keys.join_to(keyed_docs, DOC_KEY, "anti").select("document.*")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak benchmark items and must be excluded from training.

    Returns one row per document: whether it is contaminated, how many items it leaks, and the item with
    the highest overlap.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    top_leak = array_max(
        transform(
            "leaks",
            lambda leak: struct(leak.overlap.alias("overlap"), leak.alias("leak")),
        )
    )
    return find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark", spread=False)
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        top_leak.leak.item_id.alias("item_id"),
        coalesce(top_leak.overlap, lit(0.0)).alias("overlap"),
    )
