from collections import Counter

import duckdb
import pyarrow.parquet as pq

from lauter.llm.line_dedup import LINE_DEDUP_SQL, drop_common_lines, line_dedup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    collect_tuples,
    with_clashing_columns,
)
from tests.support import assert_same_rows

FOOTER = "All rights reserved by the owners of this Café"


def collect_cleaned_docs(docs_df):
    return Counter(
        collect_tuples(
            drop_common_lines(docs_df), "doc_id", "text", "n_lines", "n_dropped"
        )
    )


def test_common_line_is_kept_only_in_document_with_max_id(spark):
    rows = [
        (1, f"first\n{FOOTER}\n\nlast\n"),
        (2, f" \t{FOOTER.replace('All', 'aLL')}\r\nown\n{FOOTER}"),
        (3, FOOTER),
        (3, FOOTER),
        (None, f"{FOOTER}\nno id"),
        (5, f"{FOOTER}\n{FOOTER}"),
        (6, f"{FOOTER.upper()}\n {FOOTER}"),
    ]
    expected = [
        (1, "first\n\nlast\n", 5, 1),
        (2, "own", 3, 2),
        (3, "", 1, 1),
        (3, "", 1, 1),
        (None, "no id", 2, 1),
    ]
    expected += [(*rows[5], 2, 0), (*rows[6], 2, 0)]
    assert collect_cleaned_docs(
        with_clashing_columns(create_corpus_df(spark, rows))
    ) == Counter(expected)


def test_keeps_short_lines_and_lines_with_low_document_frequency(spark):
    rows = [
        *((n, "🍺" * 39) for n in range(9)),
        *((n % 4, f"{FOOTER}\n{n}") for n in range(9)),
        *EDGE_CASE_ROWS,
    ]
    assert collect_cleaned_docs(create_corpus_df(spark, rows)) == Counter(
        (*row, (row[1] or "").count("\n") + 1, 0) for row in rows
    )


def test_preserves_line_order_in_long_document(spark):
    unique_lines = [f"line {n}" for n in range(50_000)]
    rows = [
        (0, f"\n{FOOTER}\n".join(unique_lines)),
        *((n, FOOTER) for n in range(1, 5)),
    ]
    assert (0, "\n".join(unique_lines), 99_999, 49_999) in collect_cleaned_docs(
        create_corpus_df(spark, rows)
    )
    assert collect_tuples(
        drop_common_lines(create_corpus_df(spark, rows)).where("text LIKE 'line%'"),
        "doc_id",
    ) == [(0,)]


def test_empty_corpus_returns_no_rows(spark):
    assert not collect_cleaned_docs(create_corpus_df(spark, []))


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(LINE_DEDUP_SQL).to_arrow_table().to_pylist()
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(line_dedup(spark, sample_dir), expected)
