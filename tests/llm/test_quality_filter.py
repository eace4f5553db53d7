from collections import Counter

import pytest

from lauter.llm.corpus import store
from lauter.llm.quality import keep_resampled, resample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    has_shuffle,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)


@pytest.mark.parametrize("k", [None, 0, 40, 1000])
def test_filter_keeps_sampled_rows_without_shuffling_text(spark, capsys, k):
    high_quality = [(n, generate_text(200, n)) for n in range(100)]
    # Synthetic text, deliberately corrupted for this test.
    low_quality = [
        (200 + n, generate_text(200, 200 + n).replace(" ", "$$$ ")) for n in range(15)
    ]
    rows = [
        *high_quality,
        *high_quality[:10],
        *low_quality,
        (300, generate_text(50_000, 300)),
        *EDGE_CASE_ROWS,
    ]
    docs = store(with_clashing_columns(create_corpus_df(spark, rows)))
    target = create_corpus_df(spark, high_quality)

    filtered = keep_resampled(docs, target, k)
    assert filtered.dtypes == docs.dtypes and not has_shuffle(filtered, capsys)
    expected = resample(docs, target, k).where("kept")
    assert Counter(collect_tuples(filtered, "doc_id", "text")) == Counter(
        collect_tuples(expected, "doc_id", "text")
    )


def test_filter_handles_empty_corpus(spark):
    assert keep_resampled(
        create_corpus_df(spark, []), create_corpus_df(spark, [])
    ).isEmpty()
