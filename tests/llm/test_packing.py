import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from lauter.llm.packing import (
    VOCABULARY_FILE,
    SEQUENCE_LENGTH,
    assemble_sequences,
    pack_documents,
    pack_pieces,
    packing_layout,
    sequence_packing,
)
from lauter.llm.packing_plan import (
    integer_partitions,
    plan_packing,
    solve_repeat_counts,
)
from lauter.llm.tokenizing import (
    CachingEncoder,
    tokenize_and_chunk,
    resolve_tokenizer_path,
)
from lauter.sources import formats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    table,
    collect_tuples,
    with_clashing_columns,
)

FRAGMENTS = [*"ab Z.,!'s7\n\t\x0b\x1c\xa0́Σİ日🍺", "<|endoftext|>", " the", "'ll"]


@pytest.fixture(
    scope="module", params=[VOCABULARY_FILE, "byte_bpe_50k.json", "with a prefix space"]
)
def tokenizer_and_encoder(request):
    if request.param.endswith(".json"):
        tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
            encoding="utf-8"
        )
    else:
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
        tokenizer_json = tokenizer.to_str()
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json)


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_caching_encoder_matches_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids, counts = encoder.encode(pa.array(texts))
    assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
        map(len, expected)
    )


def test_integer_partitions_match_brute_force():
    expected = [
        sizes
        for sizes in combinations_with_replacement(range(13, -1, -1), 4)
        if sum(sizes) == 13
    ]
    assert sorted(map(tuple, integer_partitions(13, 4).tolist())) == sorted(expected)


@settings(deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=24))
def test_repeat_counts_are_optimal(counts):
    histogram = np.array([0, *counts])
    combinations = integer_partitions(len(counts), 3)
    matrix = np.array(
        [np.bincount(sizes, minlength=len(histogram))[1:] for sizes in combinations]
    )
    repeats = solve_repeat_counts(combinations, histogram)
    neg_gradient = matrix @ (
        histogram[1:] - sum(n * matrix[row] for row, n in repeats.items())
    )
    assert (
        all(n >= 0 and abs(neg_gradient[row]) < 1e-3 for row, n in repeats.items())
        and neg_gradient.max() < 1e-3
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 50, 10**11]), min_size=1, max_size=70))
def test_packing_plan_covers_histogram_exactly(counts):
    planned_counts = Counter()
    for pieces, n_sequences in plan_packing(np.array([0, *counts]), max_sizes=16):
        assert n_sequences > 0 and sum(
            length * n for length, n in pieces.items()
        ) <= len(counts)
        planned_counts.update({length: n * n_sequences for length, n in pieces.items()})
    assert planned_counts == Counter(dict(enumerate(counts, 1)))


def test_edge_case_rows_are_packed_losslessly_into_padded_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(20_000, 1)),
        (2, "a " * 31),
        *[(3, "")] * 70,
    ]
    docs = with_clashing_columns(create_corpus_df(spark, rows))
    pieces = tokenize_and_chunk(
        docs, resolve_tokenizer_path(VOCABULARY_FILE), end_id=1, window=32
    )
    packed = pack_pieces(with_clashing_columns(pieces), window=32)
    actual = packed.collect()
    assert Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids) for piece in actual
    ) == Counter(
        (doc_id, start, len(ids), ids[start : start + 32].tobytes())
        for (doc_id, _), ids in zip(
            rows, encode_texts(text for _, text in rows), strict=True
        )
        for start in range(0, len(ids), 32)
    )
    assert max(sequence_lengths(actual)) == 32

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, pad_id=7, window=32).collect()
    }
    assert all(
        sequences[piece.sequence_id].ids.startswith(piece.ids, 4 * piece.offset)
        for piece in actual
    )
    assert all(
        row.ids[4 * sum(row.lengths) :] == b"\7\0\0\0" * (32 - sum(row.lengths))
        for row in sequences.values()
    )


def test_pack_documents_writes_token_ids_once_and_matches_layout(spark, monkeypatch):
    written_columns = Counter()
    parquet_writer = formats.parquet_writer

    def counting_writer(df):
        written_columns.update(df.columns)
        return parquet_writer(df)

    monkeypatch.setattr(formats, "parquet_writer", counting_writer)
    rows = [
        *EDGE_CASE_ROWS,
        *[(1, generate_text(3_000, 1))] * 2,
        (1, generate_text(3_000, 2)),
        (None, generate_text(3_000, 3)),
    ]
    packed = pack_documents(create_corpus_df(spark, rows))
    assert written_columns["ids"] == 1
    assert Counter(collect_tuples(packed, "doc_id", "start", "ids")) == Counter(
        (doc_id, start, ids[start : start + SEQUENCE_LENGTH].tobytes())
        for (doc_id, _), ids in zip(
            rows, encode_texts(text for _, text in rows), strict=True
        )
        for start in range(0, len(ids), SEQUENCE_LENGTH)
    )
    layout_columns = "doc_id", "start", "length", "sequence_id", "offset"
    assert Counter(collect_tuples(packed, *layout_columns)) == Counter(
        collect_tuples(packing_layout(create_corpus_df(spark, rows)), *layout_columns)
    )


def test_empty_corpus_produces_no_pieces(spark):
    assert pack_pieces(
        tokenize_and_chunk(
            create_corpus_df(spark, []), resolve_tokenizer_path(VOCABULARY_FILE), 1, 32
        ),
        32,
    ).isEmpty()


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces = table(
        spark,
        [(1, 0, 33), (2, 0, None), (3, 0, 5)],
        doc_id=pa.int64(),
        start=pa.int64(),
        length=pa.int64(),
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, 32)


def test_sequence_packing_packs_every_token_once_with_little_padding(
    spark, sample_dir, sample_documents
):
    texts = dict(sample_documents)
    ids_by_doc = dict(zip(texts, encode_texts(texts.values()), strict=True))
    packed_counts = Counter()
    pieces = sorted(sequence_packing(spark, sample_dir).collect())
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
