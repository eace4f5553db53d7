"""Word segmentation for scripts written with or without spaces."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.arrays import (
    SPACE,
    WORDS_ONLY,
    Tokens,
    to_byte_buffer,
    from_byte_buffer,
    split_tokens_by_class,
)

_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Bopomofo",
    "Yi",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
)
# The Japanese prolonged sound marks are listed explicitly because they belong to no single Unicode script.
_UNSPACED = "[" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS) + "ーｰ]"
_SEPARATOR = r"[\pP\pZ\p{Cc}\x{200B}]"


def split_words(texts: pa.Array) -> Tokens:
    """Split each text into lowercase words, dropping punctuation.

    In scripts written without spaces, each character and its combining marks count as one word.
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    raw_bytes = data.tobytes()
    non_ascii_idx = np.flatnonzero(data > 127)
    byte_classes = np.frombuffer(raw_bytes.translate(WORDS_ONLY), np.uint8).copy()
    char_offsets = np.append(
        np.flatnonzero(data[non_ascii_idx] >= 0xC0), len(non_ascii_idx)
    )
    starts = non_ascii_idx[char_offsets[:-1]]
    sizes = np.diff(char_offsets)
    characters = from_byte_buffer(data[non_ascii_idx], char_offsets).dictionary_encode()

    def match_characters(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(
            characters.dictionary.view(pa.large_string()), pattern
        )
        return matches.to_numpy(zero_copy_only=False)[characters.indices.to_numpy()]

    byte_classes[non_ascii_idx[np.repeat(match_characters(_SEPARATOR), sizes)]] = SPACE
    is_unspaced = match_characters(_UNSPACED)
    boundaries = np.append(starts[is_unspaced], (starts + sizes)[is_unspaced])
    if len(boundaries):
        boundaries = boundaries[~np.isin(boundaries, starts[match_characters(r"\pM")])]
    return split_tokens_by_class(
        raw_bytes, offsets, byte_classes, np.append(offsets, boundaries)
    )
