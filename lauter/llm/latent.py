"""Latent semantic analysis of passages: TF-IDF vectors reduced by a randomized SVD that runs on the executors.

Uses the range finder from Halko, Martinsson and Tropp, "Finding structure with randomness", 2011.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lauter.llm.arrays import (
    Tokens,
    group_member_indices,
    slice_batches,
    group_offsets,
    run_start_mask,
)
from lauter.llm.sums import tree_sum
from lauter.llm.words import split_words

PASSAGE_WORDS = 32

_TERM_BITS = 20
_NO_TERM = 1 << _TERM_BITS
_REPEAT_WINDOW_WORDS = 8
_N_COMMON_TERMS = 8_192
_N_DENSE_TERMS = 128
_OVERSAMPLING = 16
_VECTORS_IN_CACHE = 128
_VALUES_IN_CACHE = 36_000
_PASSAGES_PER_STEP = 8_192
_MIN_PASSAGES_PER_TASK = 100_000


class Passages(NamedTuple):
    """Consecutive chunks of words: a matrix of hashed terms, plus each chunk's source text and position in it."""

    terms: np.ndarray
    row: np.ndarray
    nth: np.ndarray

    @classmethod
    def cut(cls, words: Tokens, width: int) -> Self:
        """Split texts into passages, ignoring words repeated within a short window to dampen term frequency."""
        position = np.arange(len(words.hashes)) - np.repeat(
            group_offsets(words.counts), words.counts
        )
        terms = (words.hashes >> (64 - _TERM_BITS)).astype(np.int32)
        is_repeat = np.zeros(len(terms), bool)
        for distance in range(1, _REPEAT_WINDOW_WORDS + 1):
            matches = distance + np.flatnonzero(terms[distance:] == terms[:-distance])
            is_repeat[matches[position[matches] >= distance]] = True

        n_passages = -(-words.counts // width)
        padded = np.full(n_passages.sum() * width, _NO_TERM, np.int32)
        padded[
            np.repeat(group_offsets(n_passages) * width, words.counts) + position
        ] = np.where(is_repeat, _NO_TERM, terms)
        return cls(padded.reshape(-1, width), *group_member_indices(n_passages))


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of every hashed term across all passages, and the number of passages."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(_NO_TERM + 1)
        for batch in slice_batches(batches, "text"):
            terms = np.sort(
                Passages.cut(split_words(batch["text"]), PASSAGE_WORDS).terms
            )
            np.add.at(counts, terms[np.diff(terms, append=_NO_TERM) > 0], 1.0)
            counts[_NO_TERM] += len(terms)
        return counts

    counts = tree_sum(texts.select("text"), count_terms, (_NO_TERM + 1,))
    idf = np.append(1 + np.log((1 + counts[_NO_TERM]) / (1 + counts[:_NO_TERM])), 0)
    return idf.astype(np.float32), int(counts[_NO_TERM])


def sum_rows(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum the `vectors` selected by each row of the index matrix `rows`."""
    sums = np.empty((len(rows), vectors.shape[1]), vectors.dtype)
    chunk_size = math.ceil(_VALUES_IN_CACHE / vectors.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = sums[start : start + chunk_size]
        columns = rows[start : start + chunk_size].T
        # Use "clip" because `take` buffers `out` in its default mode, which costs a copy.
        vectors.take(columns[0], axis=0, out=chunk, mode="clip")
        for column in columns[1:]:
            chunk += vectors.take(column, axis=0)
    return sums


class LatentSpace(NamedTuple):
    """Each term's IDF and its row in the IDF-scaled `vectors`. Out-of-vocabulary terms map to the all-zero row 0."""

    idf: np.ndarray
    row_of_term: np.ndarray
    vectors: np.ndarray

    def energy(self, terms: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each passage's full TF-IDF vector."""
        return np.square(self.idf.take(terms)).sum(axis=1)

    def project(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the latent vector and `energy` of each passage. Both are additive across passages."""
        return sum_rows(self.vectors, self.row_of_term.take(terms)), self.energy(terms)

    def project_texts(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Sum the results of `project` over the passages of each text. Every text must have at least one word."""
        starts = np.flatnonzero(run_start_mask(passages.row))
        latent, sq_norms = self.project(passages.terms)
        return np.add.reduceat(latent, starts), np.add.reduceat(sq_norms, starts)


class _TermCounts:
    """A passage-term count matrix, built from the terms' row indices in a latent space. Row 0 is excluded.

    The few terms in `dense_rows` are frequent enough that a dense matrix product is cheapest. Each
    occurrence of any other term costs one vector addition.
    """

    def __init__(self, rows: np.ndarray, dense_rows: np.ndarray, n_rows: int) -> None:
        row_to_column = np.full(n_rows, -1, np.int32)
        row_to_column[dense_rows] = np.arange(len(dense_rows))
        columns = row_to_column.take(rows)
        idx = np.flatnonzero(columns >= 0)
        self._dense_rows = dense_rows
        self._dense = np.zeros((len(rows), len(dense_rows)), np.float32)
        np.add.at(
            self._dense.ravel(),
            idx // rows.shape[1] * len(dense_rows) + columns.take(idx),
            np.float32(1),
        )
        self._sparse = np.sort(rows * (columns < 0))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Sum the term vectors of each passage. The vector in row 0 must be zero."""
        latent = self._dense @ vectors[self._dense_rows]
        counts = np.count_nonzero(self._sparse, axis=1)
        # Batch passages with similar term counts so that their leading zero padding can be trimmed.
        order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        for start in range(0, len(order), _VECTORS_IN_CACHE):
            chunk = order[start : start + _VECTORS_IN_CACHE]
            latent[chunk] += sum_rows(vectors, self._sparse[chunk, -counts[chunk[0]] :])
        return latent

    def back_project(self, latent: np.ndarray, out: np.ndarray) -> None:
        """Add each passage's latent vector to the rows of its terms in `out`."""
        out[self._dense_rows] += self._dense.T @ latent
        idx = np.flatnonzero(self._sparse > 0)
        entries = np.sort(
            (self._sparse.take(idx).astype(np.int64) << 32)
            | idx // self._sparse.shape[1]
        )
        row, passage = entries >> 32, entries & 0xFFFFFFFF
        run_starts = np.flatnonzero(run_start_mask(row))
        counts = np.diff(run_starts, append=len(row))
        # The passage indices of equally frequent terms form a matrix. Sum it by looping over its shorter axis.
        for count in np.unique(counts):
            matching_starts = run_starts[counts == count]
            for start in range(0, len(matching_starts), _VECTORS_IN_CACHE):
                chunk = matching_starts[start : start + _VECTORS_IN_CACHE]
                passage_indices = passage[chunk[:, None] + np.arange(count)]
                if count <= len(chunk):
                    out[row[chunk]] += sum_rows(latent, passage_indices)
                else:
                    ones = np.ones(count, np.float32)
                    out[row[chunk]] += [
                        ones @ latent.take(indices, axis=0)
                        for indices in passage_indices
                    ]


def _orthonormalize(columns: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the columns' span via their small Gram matrix. QR would make several copies."""
    gram = sum(rows.T.astype(np.float64) @ rows for rows in np.array_split(columns, 16))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_significant = eigenvalues > 1e-10 * eigenvalues.max()
    return columns @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    ).astype(columns.dtype)


def _iter_passage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the terms of all passages in batches of bounded size."""
    for batch in slice_batches(batches, "text"):
        passages = Passages.cut(split_words(batch["text"]), PASSAGE_WORDS).terms
        for start in range(0, len(passages), _PASSAGES_PER_STEP):
            yield passages[start : start + _PASSAGES_PER_STEP]


def fit_latent_space(
    texts: DataFrame,
    n_passages: int,
    queries: Tokens,
    idf: np.ndarray,
    rank: int,
    n_passes: int = 2,
    seed: int = 0,
) -> LatentSpace:
    """Fit the top right singular vectors of the L2-normalized TF-IDF rows of the queries and all passages of `texts`.

    The queries get the same total weight as the corpus, so that the space covers what will be searched for.
    The vocabulary is the query terms plus the most common corpus terms. Each pass multiplies a thin basis
    by the Gram matrix of the rows, which is never materialized; only the product is collected. The last
    pass needs only the small Gram matrix restricted to the basis, so it skips the back-projection.
    """
    query_passages = Passages.cut(queries, PASSAGE_WORDS)
    query_weight = max(1.0, n_passages / len(queries.counts))
    # Coalesce small partitions, since each task returns a full-size product regardless of its input size.
    texts = texts.select("text").coalesce(
        max(1, math.ceil(n_passages / _MIN_PASSAGES_PER_TASK))
    )
    common_terms = np.argsort(idf[:_NO_TERM], kind="stable")[:_N_COMMON_TERMS]
    terms = np.append(
        _NO_TERM, np.setdiff1d(np.append(common_terms, query_passages.terms), _NO_TERM)
    )
    row_of_term = np.zeros(len(idf), np.int32)
    row_of_term[terms] = np.arange(len(terms))
    dense_rows = row_of_term[common_terms[:_N_DENSE_TERMS]]

    def build_term_counts(passages: np.ndarray) -> _TermCounts:
        return _TermCounts(row_of_term.take(passages), dense_rows, len(terms))

    def build_space(basis: np.ndarray) -> LatentSpace:
        return LatentSpace(idf, row_of_term, basis * idf[terms, None])

    def project_queries(space: LatentSpace) -> tuple[np.ndarray, np.ndarray]:
        latent, sq_norms = space.project_texts(query_passages)
        return latent, latent * (query_weight / sq_norms)[:, None]

    def multiply_by_gram(space: LatentSpace) -> np.ndarray:
        def compute_partial_product(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            product = np.zeros_like(space.vectors)
            for passages in _iter_passage_batches(batches):
                counts = build_term_counts(passages)
                latent = counts.project(space.vectors)
                latent *= 1 / np.maximum(space.energy(passages), 1)[:, None]
                counts.back_project(latent, product)
            return product

        product = tree_sum(
            texts, compute_partial_product, space.vectors.shape, np.float32
        )
        weighted = project_queries(space)[1][query_passages.row]
        for start in range(0, len(weighted), _PASSAGES_PER_STEP):
            chunk = slice(start, start + _PASSAGES_PER_STEP)
            build_term_counts(query_passages.terms[chunk]).back_project(
                weighted[chunk], product
            )
        product *= idf[terms, None]
        return product

    def compute_projected_gram(space: LatentSpace) -> np.ndarray:
        shape = (space.vectors.shape[1],) * 2

        def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            gram = np.zeros(shape)
            for passages in _iter_passage_batches(batches):
                latent = build_term_counts(passages).project(space.vectors)
                latent *= 1 / np.sqrt(np.maximum(space.energy(passages), 1))[:, None]
                gram += latent.T @ latent
            return gram

        latent, weighted = project_queries(space)
        return (
            tree_sum(texts, compute_partial_gram, shape, np.float32)
            + latent.T @ weighted
        )

    basis = np.random.default_rng(seed).standard_normal(
        (len(terms), rank + _OVERSAMPLING), np.float32
    )
    for _ in range(n_passes - 1):
        basis = _orthonormalize(multiply_by_gram(build_space(basis)))
    eigenvectors = np.linalg.eigh(
        compute_projected_gram(build_space(basis))
    ).eigenvectors
    return build_space(basis @ eigenvectors[:, ::-1][:, :rank])
