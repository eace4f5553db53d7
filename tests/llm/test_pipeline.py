import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from lauter.llm.corpus import read_corpus_table, store
from lauter.llm.packing import EOS_TOKEN_ID, VOCABULARY_FILE, assemble_sequences
from lauter.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)

FOOTER = generate_text(12, 1000)
ITEM = generate_text(30, 1001)


def write_tables(data_dir, rows):
    documents = [(doc_id, text, text and len(text) or None) for doc_id, text in rows]
    labels = [(doc_id, 1 if doc_id in range(100) else None) for doc_id, _ in rows]
    tables = {
        "documents": (
            documents,
            {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()},
        ),
        "labels": (labels, {"doc_id": pa.int64(), "quality": pa.int32()}),
        "benchmark": ([(1, ITEM)], {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (values, types) in tables.items():
        pq.write_table(
            pa.Table.from_struct_array(pa.array(values, pa.struct(types))),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = [(n, generate_text(200, n)) for n in range(100)]
    with_footer = [(n, f"{text}\n{FOOTER}") for n, text in clean[:6]]
    # Synthetic text, deliberately corrupted for this test.
    low_quality = [
        (200 + n, generate_text(200, 200 + n).replace(" ", "$$$ ")) for n in range(15)
    ]
    duplicates = [
        (300, clean[50][1]),
        (301, replace_random_words(clean[51][1], 1, 1)),
        (903, "one"),
    ]
    contaminated = [(400, f"{generate_text(90, 400)} {ITEM} {generate_text(90, 401)}")]
    only_footer = (-1, f"{FOOTER}\n")
    rows = Counter(
        [
            only_footer,
            *with_footer,
            *clean[6:],
            *low_quality,
            *duplicates[:2],
            *contaminated,
            *EDGE_CASE_ROWS,
        ]
    )
    expected_changes = [
        (low_quality, []),
        ([only_footer, *with_footer[:5]], clean[:5]),
        (duplicates, []),
        (contaminated, []),
    ]

    data_dir = write_tables(tmp_path, list(rows.elements()))
    docs = input_docs = with_clashing_columns(
        read_corpus_table(spark, data_dir, "documents")
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), (removed, added) in zip(filters, expected_changes, strict=True):
        docs = store(stage(spark, docs, data_dir))
        rows = rows - Counter(removed) + Counter(added)
        assert docs.dtypes == input_docs.dtypes, name
        assert Counter(collect_tuples(docs, "doc_id", "text")) == rows, name

    for _, text, n_chars, *extra in docs.collect():
        assert set(extra) == {"extra"} and (n_chars or 0) == len(text or "")
    assert Counter(collect_tuples(pack(spark, docs, data_dir), "doc_id")) == Counter(
        collect_tuples(docs, "doc_id")
    )


def test_packed_sequences_contain_all_document_tokens(spark, tmp_path):
    rows = [(1, generate_text(3_000, 1)), (2, generate_text(40, 2)), (3, ""), (4, None)]
    data_dir = write_tables(tmp_path, rows)
    packed = store(
        corpus_pipeline.pack(
            spark, read_corpus_table(spark, data_dir, "documents"), data_dir
        )
    )
    sequences = dict(
        collect_tuples(assemble_sequences(packed, pad_id=0), "sequence_id", "ids")
    )

    ids_by_doc = {doc_id: [] for doc_id, _ in rows}
    for piece in sorted(packed.collect()):
        ids = sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert zlib.crc32(ids) == piece.ids_crc32
        ids_by_doc[piece.doc_id] += np.frombuffer(ids, "<u4").tolist()
    encode = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE)).encode
    assert ids_by_doc == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for doc_id, text in rows
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_tables(tmp_path, []))
    assert packed.isEmpty() and "sequence_id" in packed.columns
