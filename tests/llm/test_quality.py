import math
from collections import Counter

import pytest

from lauter.llm.corpus import read_corpus_table
from lauter.llm.quality import filter_labelled_good, quality_resampling, resample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)
from tests.support import read_table_rows


def test_resample_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions = dict(
        collect_tuples(
            resample(docs, filter_labelled_good(docs, labels.where("doc_id % 2 = 0"))),
            "doc_id",
            "kept",
        )
    )
    held_out = (
        row for row in read_table_rows(sample_dir, "labels") if row["doc_id"] % 2
    )
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]]) for row in held_out
    )
    assert confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]
    assert (
        confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 10
    )


def test_resample_rejects_low_quality_and_keeps_edge_case_rows(spark):
    high_quality = [(n, generate_text(200, n)) for n in range(150)]
    # Synthetic text, deliberately corrupted for this test.
    low_quality = [
        (
            200 + n,
            generate_text(200, n).replace(" ", " | ") if n % 2 else f"buy{n} " * 200,
        )
        for n in range(30)
    ]
    clean = [
        *high_quality,
        (500, " ".join(text for _, text in high_quality * 5)),
        *EDGE_CASE_ROWS,
    ]
    resampled = resample(
        with_clashing_columns(create_corpus_df(spark, clean + low_quality)),
        create_corpus_df(spark, [*high_quality[:100], (None, None)]),
    )
    rows = collect_tuples(resampled, "doc_id", "text", "kept", "log_weight", "rank")
    assert Counter(row[:3] for row in rows) == Counter(
        [*((*r, True) for r in clean), *((*r, False) for r in low_quality)]
    )
    assert {row[3] for row in rows if not row[1]} == {0}
    assert sorted(row[4] for row in set(rows)) == list(
        range(len(set(clean + low_quality)))
    )


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs = create_corpus_df(spark, [(n, "ab"[n % 2]) for n in range(20_000)])
    target = create_corpus_df(spark, [(n, "aaab"[n % 4]) for n in range(40_000)])
    sample_counts = Counter(
        collect_tuples(resample(docs, target, k=1000).where("kept"), "log_weight")
    )
    ((low_log_weight,), n_low), ((high_log_weight,), n_high) = sorted(
        sample_counts.items()
    )
    assert n_low + n_high == 1000
    assert (
        n_high / n_low
        == pytest.approx(math.exp(high_log_weight - low_log_weight), rel=0.2)
        and high_log_weight - low_log_weight > 0.9
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_empty_target_keeps_all_rows(spark, rows):
    assert collect_tuples(
        resample(create_corpus_df(spark, rows), create_corpus_df(spark, [])), "kept"
    ) == [(True,)] * len(rows)


def test_quality_resampling_ranks_all_documents(spark, sample_dir, sample_documents):
    rows = sorted(
        quality_resampling(spark, sample_dir).collect(), key=lambda row: row.rank
    )
    assert [row.rank for row in rows] == list(range(len(sample_documents)))
    assert [row.kept for row in rows] == sorted(
        (row.kept for row in rows), reverse=True
    )
