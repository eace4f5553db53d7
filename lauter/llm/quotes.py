"""Find verbatim quotes by exact lookup of the word n-gram hash at every position in a text."""

from collections.abc import Iterator

import numpy as np

from lauter.llm.arrays import (
    ODD_MULTIPLIER,
    Tokens,
    group_member_indices,
    group_offsets,
    run_start_mask,
)

_FILTER_BITS = 20


def _ngram_hashes(
    words: Tokens, lengths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the n-gram hashes at every position, including n-grams that cross text boundaries."""
    hashes = words.hashes
    for length in range(1, max(lengths) + 1):
        if length > 1:
            hashes = hashes[:-1] * ODD_MULTIPLIER + words.hashes[length - 1 :]
        if length in lengths:
            yield length, hashes


class NgramIndex:
    """An index of all word n-grams in the source texts, using n-grams of `lengths[i]` words for source i."""

    def __init__(self, sources: Tokens, lengths: np.ndarray) -> None:
        source_idx, source_offset = group_member_indices(sources.counts)
        self._tables = {}
        self._may_be_known = np.zeros(1 << _FILTER_BITS, bool)
        for length, hashes in _ngram_hashes(sources, np.unique(lengths).tolist()):
            positions = np.flatnonzero(
                (lengths[source_idx] == length)
                & (source_offset + length <= sources.counts[source_idx])
            )
            positions = positions[np.argsort(hashes[positions], kind="stable")]
            positions = positions[
                run_start_mask(hashes[positions], source_idx[positions])
            ]
            self._tables[length] = (
                hashes[positions],
                source_idx[positions],
                source_offset[positions],
            )
            self._may_be_known[hashes[positions] >> (64 - _FILTER_BITS)] = True

    def find_in(self, texts: Tokens) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, word offset, source index, source word offset) per quote, merging consecutive matches."""
        text_starts = group_offsets(texts.counts)
        for length, hashes in _ngram_hashes(texts, list(self._tables)):
            indexed_hashes, indexed_sources, indexed_offsets = self._tables[length]
            positions = np.flatnonzero(
                self._may_be_known[hashes >> (64 - _FILTER_BITS)]
            )
            first_entry = np.searchsorted(indexed_hashes, hashes[positions])
            candidate_idx, match_idx = group_member_indices(
                np.searchsorted(indexed_hashes, hashes[positions], "right")
                - first_entry
            )
            positions = positions[candidate_idx]
            entry_idx = first_entry[candidate_idx] + match_idx
            row_idx = np.searchsorted(text_starts, positions, "right") - 1
            matches = np.stack(
                [
                    row_idx,
                    positions - text_starts[row_idx],
                    indexed_sources[entry_idx],
                    indexed_offsets[entry_idx],
                ]
            )
            matches = matches[:, matches[1] + length <= texts.counts[row_idx]]
            row_idx, word_offset, source_idx, source_offset = matches = matches[
                :, np.argsort(matches[2], kind="stable")
            ]
            ordinal = np.arange(len(row_idx))
            yield from map(
                tuple,
                matches[
                    :,
                    run_start_mask(
                        source_idx,
                        row_idx,
                        word_offset - ordinal,
                        source_offset - ordinal,
                    ),
                ].T.tolist(),
            )
