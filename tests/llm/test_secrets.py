"""Tests for secret detection. All credentials in this file are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from lauter.llm.secrets import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    secret_scan,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)
from tests.support import get_physical_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
RANDOM_KEY = "q7Zp2LxV9sKd4WbN1yHt8RmC"


def reference_entropy(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    )
    return max(
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    )


def reference_spans(text):
    spans = [
        (match.start(), kind, match.end())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    for match in re.finditer("[A-Za-z0-9+/_-]{20,}={0,2}", text or ""):
        threshold = next(
            char_class.min_bits
            for char_class in CHARACTER_CLASSES
            if re.search(char_class.pattern, match[0])
        )
        if reference_entropy(match[0], 20) >= threshold and not any(
            re.search(allow_pattern, match[0]) for allow_pattern in ALLOW_LIST
        ):
            spans.append((match.start(), "entropy", match.end()))
    return tuple(sorted(spans, key=lambda span: span[0]))


def collect_spans(docs, **options):
    rows = collect_tuples(find_secrets(docs, **options), "doc_id", "secrets")
    return [(doc_id, tuple(map(tuple, spans))) for doc_id, spans in rows]


@pytest.mark.parametrize("window", [1, 4, 20])
def test_sliding_window_entropy_matches_reference(spark, window):
    rng = random.Random(1)
    alphabets = ("a", "ab", RANDOM_KEY + "+/=")
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (20, 21, 90)
    ]
    actual = collect_tuples(
        create_corpus_df(spark, enumerate(texts)),
        "text",
        max_window_entropy(col("text"), window),
    )
    assert dict(actual) == pytest.approx(
        {text: reference_entropy(text, window) for text in texts}, abs=1e-6
    )


def test_spans_match_reference(spark):
    texts = [
        '🍺 PassWord = \'hunter22\' é api_key":"abc.def-1" secret=short',
        "token: token: abcdefgh",
        "toKen=abcdefgh ſecret=abcdefgh",
        "AKIA" + "B7" * 8 + " AKIA" + "B" * 15 + " AKIAKIA" + "1" * 30,
        f"{'a1' * 12} {'a' * 23} token={hashlib.sha1(b'x').hexdigest()}",
        f"{RANDOM_KEY}== and {'x' * 50}{RANDOM_KEY}{'x' * 50}",
        "ab" * 150_000 + RANDOM_KEY,
        f"{generate_text(30, 1)} 🍺 token=abcdefgh " * 3000,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[3]),
        (None, texts[4]),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_spans(with_clashing_columns(create_corpus_df(spark, rows)))
    assert Counter(actual) == Counter(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_allow_list_suppresses_only_entropy_spans(spark):
    docs = create_corpus_df(
        spark,
        [
            (1, f"token={RANDOM_KEY}"),
            (2, f"sha256-{RANDOM_KEY} internationalization_guidelines"),
        ],
    )
    assert dict(collect_spans(docs)) == {
        1: ((0, "assign", 30), (6, "entropy", 30)),
        2: (),
    }
    assert dict(collect_spans(docs, allow_list=["^q7"])) == {
        1: ((0, "assign", 30),),
        2: ((0, "entropy", 31),),
    }


def test_empty_corpus_has_no_secrets(spark):
    assert collect_spans(create_corpus_df(spark, []), allow_list=[]) == []


def test_secret_scan_covers_all_documents_without_python_udfs(
    spark, sample_dir, sample_documents
):
    def build_expected_row(doc_id, text):
        spans = [f"{kind}:{start}:{end}" for start, kind, end in reference_spans(text)]
        counts = Counter(span.partition(":")[0] for span in spans)
        digest = hashlib.sha256(
            ",".join(span for span in spans if "entropy" not in span).encode()
        ).hexdigest()
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
            ",".join(spans),
            counts["entropy"],
        )

    result = secret_scan(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    assert sorted(collect_tuples(result, "*")) == [
        build_expected_row(*row) for row in sample_documents
    ]
