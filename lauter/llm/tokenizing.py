"""Tokenize documents with a public tokenizer and split them into chunks that fit a training context window."""

import os
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lauter.llm.arrays import (
    WHITESPACE_DELIMITED,
    to_byte_buffer,
    group_member_indices,
    slice_batches,
    from_byte_buffer,
)
from lauter.llm.corpus import select_keyed_texts

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_SLICE_BYTES = 4 << 20

# Covers cases where a tokenizer merges characters across split points or is sensitive to case or whitespace.
_PROBE_TEXT = " It's 12.5 words,  e.g. naïve ones.\n\nThey end...\r\n\t(here), \u0301 日本語 🍺, x.y. Z. "

_LETTER, _STOP = 1, 2
_LETTERS_AND_STOPS = bytes(
    _STOP if byte in b".," else _LETTER * bytes([byte]).isalpha() for byte in range(256)
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """Produces the same token ids as tokenizing whole texts, but caches the encoding of each distinct word.

    Texts are split before whitespace, and between a letter and a period or comma. For an uncased
    tokenizer that drops whitespace, ASCII-alphabetic words are lowercased and passed directly to its model.
    Each optimization is enabled only if it leaves the token ids of a probe text unchanged.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare_model = Tokenizer(self._tokenizer.model)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        for optimizations in [(True, True), (True, False), (False, False)]:
            self._by_words, self._is_uncased = optimizations
            self._forget()
            if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids:
                break

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_non_space = np.frombuffer(
                data.tobytes().translate(WHITESPACE_DELIMITED), np.uint8
            )
            byte_classes = np.frombuffer(
                data.tobytes().translate(_LETTERS_AND_STOPS), np.uint8
            )
            is_boundary[1:-1] = (is_non_space[:-1] > is_non_space[1:]) | (
                (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _STOP)
            )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _are_plain(self, words: pa.Array) -> pa.Array:
        return pc.and_(pc.ascii_is_alpha(words), self._is_uncased)

    def _learn(self, words: pa.Array, tokenizer: Tokenizer) -> None:
        word_batches = batched(words.to_pylist(), _WORDS_PER_CALL)
        encoded_batches = (
            tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in word_batches
        )
        ids = [
            pa.array([encoding.ids for encoding in batch], self._ids.type)
            for batch in encoded_batches
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, *ids])

    def _look_up(self, words: pa.Array) -> pa.Array:
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > _MAX_CACHED_BYTES
        ):
            self._forget()
        trimmed = pc.ascii_ltrim_whitespace(words)
        words = pc.if_else(self._are_plain(trimmed), pc.ascii_lower(trimmed), words)
        cache_idx = pc.index_in(words, value_set=self._words)
        uncached = words.filter(cache_idx.is_null()).unique()
        n_cached = len(self._words)
        self._learn(uncached.filter(self._are_plain(uncached)), self._bare_model)
        self._learn(
            uncached.filter(pc.invert(self._are_plain(uncached))), self._tokenizer
        )
        return self._ids.take(
            pc.coalesce(
                cache_idx,
                pc.add(pc.index_in(words, value_set=self._words[n_cached:]), n_cached),
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, offsets = to_byte_buffer(texts)
        boundaries = self._cuts(data, offsets)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary.cast(pa.large_string())).take(
            words.indices
        )
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of `window` tokens (the last may be shorter).

    Each chunk has a `doc_id`, a `start` offset within the document's `doc_tokens`, a `length`, and its
    `ids` as little-endian unsigned 32-bit integers. The tokenizer file is read on the driver and
    serialized with the task closure.

    Null or empty text yields only `end_id`. Each row is chunked independently, even if its id is null
    or duplicated. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in slice_batches(batches, "text", max_bytes=_SLICE_BYTES):
            encoder = encoder or CachingEncoder(tokenizer_json)
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            row_idx, chunk_idx = group_member_indices(-(-counts // window))
            lengths = np.minimum(window, counts[row_idx] - chunk_idx * window)
            chunks = from_byte_buffer(
                ids.view(np.uint8), ids.itemsize * np.append(0, np.cumsum(lengths))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": chunk_idx * window,
                    "length": lengths,
                    "doc_tokens": counts[row_idx],
                    "ids": chunks.cast(pa.binary()),
                }
            )

    texts = select_keyed_texts(docs).select("doc_id", "text")
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
