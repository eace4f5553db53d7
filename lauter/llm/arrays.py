"""NumPy helpers for vectorized processing of text batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, WORD, PUNCTUATION = range(3)

# Tokenization tables that map each byte value to its class. Non-ASCII bytes are classed as WORD.
WHITESPACE_DELIMITED = bytes(
    SPACE if bytes([byte]).isspace() else WORD for byte in range(256)
)
WORDS_ONLY = bytes(
    WORD if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
)
WORDS_AND_PUNCTUATION = bytes(
    WORDS_ONLY[byte] or (PUNCTUATION if WHITESPACE_DELIMITED[byte] else SPACE)
    for byte in range(256)
)

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts: a 64-bit hash and class per token, and a token count per text."""

    hashes: np.ndarray
    classes: np.ndarray
    counts: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the given text columns exceed `max_bytes` by less than one row."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            for column in columns
        )
        starts = np.flatnonzero(run_start_mask(group_offsets(row_sizes) // max_bytes))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous groups with the given sizes (an exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def group_member_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and its index within that group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - group_offsets(counts)[group_ids]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def to_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a byte buffer and value offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def uint64_windows(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a uint64, zero-padded past the end of `data`."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=1)


def split_tokens(texts: pa.Array, byte_classes: bytes) -> Tokens:
    """Tokenize non-null texts into maximal runs of same-class bytes, skipping `SPACE` runs."""
    data, offsets = to_byte_buffer(texts)
    data = data.tobytes()
    return split_tokens_by_class(
        data, offsets, np.frombuffer(data.translate(byte_classes), np.uint8), offsets
    )


def split_tokens_by_class(
    data: bytes, offsets: np.ndarray, classes: np.ndarray, split_points: np.ndarray
) -> Tokens:
    """Tokenize concatenated texts like `split_tokens`, given the class of each byte.

    Tokens never cross `split_points`, which must include `offsets`.
    """
    is_boundary = np.append(run_start_mask(classes), True)
    is_boundary[split_points] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    hashes = _hash_ranges(data, starts, boundaries[token_runs + 1] - starts)
    return Tokens(hashes, classes[starts], np.diff(np.searchsorted(starts, offsets)))


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    windows = uint64_windows(data)

    def hash_chunks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[offsets] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)])
            + n_remaining.astype(np.uint64) * ODD_MULTIPLIER
        )

    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    range_idx, chunk_idx = group_member_indices((lengths[long_ranges] - 1) // 8)
    range_idx = long_ranges[range_idx]
    chunk_offsets = 8 * (chunk_idx + 1)
    np.add.at(
        hashes,
        range_idx,
        hash_chunks(
            starts[range_idx] + chunk_offsets, lengths[range_idx] - chunk_offsets
        ),
    )
    return hashes
