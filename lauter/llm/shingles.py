"""Build sets of word shingles, represented as sorted 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.arrays import (
    WHITESPACE_DELIMITED,
    ODD_MULTIPLIER,
    group_member_indices,
    mix64,
    split_tokens,
    group_offsets,
    run_start_mask,
)


class ShingleSets(NamedTuple):
    """The concatenated shingle sets of several texts, and the size of each set."""

    members: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        return np.split(self.members, group_offsets(self.sizes)[1:])


def shingle_sets(texts: pa.Array, n_words: int) -> ShingleSets:
    """Return each text's distinct shingles of `n_words` words, after lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer words produces a single shingle of all its words, and a text with no words produces none.
    """
    words = split_tokens(pc.ascii_lower(texts), WHITESPACE_DELIMITED)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    text_starts = group_offsets(words.counts + n_words)
    row_idx, word_offset = group_member_indices(words.counts)
    padded_hashes = np.zeros(len(row_idx) + n_words * len(texts), np.uint64)
    padded_hashes[text_starts[row_idx] + word_offset] = words.hashes

    shingle_hashes = np.zeros(len(padded_hashes) - n_words + 1, np.uint64)
    for shift in range(n_words):
        shingle_hashes *= ODD_MULTIPLIER
        shingle_hashes += padded_hashes[shift : shift + len(shingle_hashes)]

    shingle_counts = np.maximum(words.counts - n_words + 1, words.counts > 0)
    row_idx, word_offset = group_member_indices(shingle_counts)
    all_shingles = ShingleSets(
        mix64(shingle_hashes[text_starts[row_idx] + word_offset]), shingle_counts
    )
    for members in all_shingles.each():
        members.sort()
    is_first_occurrence = run_start_mask(all_shingles.members, row_idx)
    return ShingleSets(
        all_shingles.members[is_first_occurrence],
        np.bincount(row_idx[is_first_occurrence], minlength=len(texts)),
    )
