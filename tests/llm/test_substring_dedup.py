import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lauter.llm.substring_dedup import (
    remove_repeated_substrings,
    substring_dedup,
    find_duplicate_suffixes,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_random_words,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)


def brute_force_dedup(rows, depth):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + depth]
        for data in texts
        for start in range(len(data) - depth + 1)
    )
    for (doc_id, _), data in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - depth + 1):
            if window_counts[data[start : start + depth]] > 1:
                duplicate_mask[start : start + depth] = b"x" * depth
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ), kept_bytes


def assert_matches_brute_force(spark, rows, depth, **options):
    result = remove_repeated_substrings(
        with_clashing_columns(create_corpus_df(spark, rows)), depth, **options
    )
    actual = collect_tuples(result, "doc_id", "removed", "kept_bytes")
    expected = Counter(brute_force_dedup(rows, depth))
    assert (
        Counter(
            (doc_id, tuple(map(tuple, spans)), kept_bytes)
            for doc_id, spans, kept_bytes in actual
        )
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a" * 7, b"ab", b"\xff", bytes(9)]), max_size=40).map(
        b"".join
    ),
    st.integers(8, 30),
)
def test_radix_sort_returns_duplicate_windows_in_order(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    duplicate_starts = find_duplicate_suffixes(data, np.arange(len(windows)), depth)
    assert len(set(duplicate_starts)) == len(duplicate_starts)
    assert [windows[start] for start in duplicate_starts] == sorted(
        window for window in windows if windows.count(window) > 1
    )


def test_removes_repeated_substrings_at_exact_byte_offsets(spark):
    passage = "".join(random.Random(0).choices("abcdefgh ", k=300))
    long_text = generate_text(40_000, 1)
    texts = [
        *(
            f"<{n}{passage[:length]}{n}>"
            for n, length in enumerate([199, 200, 201, 300])
        ),
        passage[100:250],
        passage[250:],
        f"ä{passage[::-1]}ä",
        f"Ĥ{passage[::-1]}ö",
        "x" * 200,
        "y" * 201,
        f"start {'ab' * 400} middle {'spam, eggs ' * 90} end",
        long_text,
        replace_random_words(long_text, 900, 2),
    ]
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            *EDGE_CASE_ROWS,
            *[(None, generate_text(80, 3)), (3, generate_text(80, 4))] * 5,
        ],
        200,
    )


@pytest.mark.parametrize(("depth", "max_runs_per_anchor"), [(8, 1000), (21, 3)])
def test_frequent_anchors_do_not_affect_result(spark, depth, max_runs_per_anchor):
    rng = random.Random(depth)
    rows = [
        (
            n,
            "".join(
                rng.choices(["a", "b", "c", "d", "e", "a shared long phrase"], k=60)
            ),
        )
        for n in range(40)
    ]
    assert_matches_brute_force(
        spark, rows, depth, max_runs_per_anchor=max_runs_per_anchor
    )


def test_dedup_handles_empty_corpus(spark):
    assert_matches_brute_force(spark, [], 200)


def test_substring_dedup_matches_brute_force(spark, sample_dir, sample_documents):
    sizes = {doc_id: len(text.encode()) for doc_id, text in sample_documents}
    assert sorted(collect_tuples(substring_dedup(spark, sample_dir), "*")) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_dedup(sample_documents, 200)
    ]
