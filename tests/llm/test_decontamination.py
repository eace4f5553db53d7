import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lauter.llm import decontamination
from lauter.llm.corpus import store
from lauter.llm.decontamination import (
    LeakSearchConfig,
    _ItemBlock,
    benchmark_decontamination,
    common_subsequence_length,
    drop_leaks,
    find_leaks,
)
from lauter.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    _TermCounts,
    fit_latent_space,
    compute_idf,
)
from lauter.llm.quotes import NgramIndex
from lauter.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_random_words,
    has_shuffle,
    generate_text,
    table,
    collect_tuples,
    with_clashing_columns,
)
from tests.support import read_table_rows

BENCHMARK_ITEMS = [
    generate_text(n_words, 100 + n_words) for n_words in [*range(10, 70), 400]
]


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string(), answer=pa.string())


def collect_leaked_items(docs_df, items_df, **options):
    rows = collect_tuples(
        find_leaks(docs_df, items_df, **options), "doc_id", "leaks.item_id"
    )
    return Counter((doc_id, tuple(item_ids)) for doc_id, item_ids in rows)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        previous_row, row = row, [0]
        for n, right_word in enumerate(right):
            row.append(
                previous_row[n] + 1
                if left_word == right_word
                else max(row[n], previous_row[n + 1])
            )
    assert common_subsequence_length(left, right) == row[-1]


def test_randomized_svd_captures_same_energy_as_exact_svd(spark):
    rng = random.Random(1)
    topics = [[f"t{topic}w{n}" for n in range(25)] for topic in range(6)]
    texts = [" ".join(rng.sample(rng.choice(topics), 15)) for _ in range(120)]
    sample_df = create_corpus_df(spark, enumerate(texts[:60]))
    words = split_words(pa.array(texts))
    idf, n_passages = compute_idf(sample_df)
    space = fit_latent_space(
        sample_df, n_passages, split_words(pa.array(texts[60:])), idf, rank=6
    )

    terms = Passages.cut(words, PASSAGE_WORDS).terms
    matrix = (
        np.array([np.isin(np.unique(terms), passage_terms) for passage_terms in terms])
        * idf[np.unique(terms)]
    )
    exact_singular_values = np.linalg.svdvals(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )
    latent, energy = space.project(terms)
    assert (np.square(latent).sum(axis=1) / energy).sum() == pytest.approx(
        np.square(exact_singular_values[:6]).sum(), rel=0.02
    )


@pytest.mark.parametrize("n_passages", [1, 700])
@pytest.mark.parametrize(
    "n_used", [1, 3, 2_000], ids=["no terms", "dense terms", "all terms"]
)
def test_term_count_projections_match_dense_matrix_products(n_passages, n_used):
    rng = np.random.default_rng(1)
    terms = (n_used * rng.random((n_passages, PASSAGE_WORDS)) ** 4).astype(np.int32)
    matrix = np.array(
        [
            np.bincount(passage_terms[passage_terms > 0], minlength=2_000)
            for passage_terms in terms
        ]
    )
    vectors = rng.integers(-5, 6, (2_000, 7)).astype(np.float32)
    vectors[0] = 0
    counts = _TermCounts(terms, np.array([2, 1, 40]), 2_000)
    product = np.ones_like(vectors)
    latent = counts.project(vectors)
    counts.back_project(latent, product)
    assert (latent == matrix @ vectors).all() and (
        product == 1 + matrix.T @ latent
    ).all()


def test_close_windows_matches_brute_force_without_projection(monkeypatch):
    rng = np.random.default_rng(1)
    texts = [
        "",
        BENCHMARK_ITEMS[-1],
        *(
            f"{generate_text(7 * n, n)} {item}"
            for n, item in enumerate(BENCHMARK_ITEMS * 2)
        ),
        "one",
    ]
    strides = Passages.cut(split_words(pa.array(texts)), 8)
    idf = np.append(np.ones(1 << 20, np.float32), np.float32(0))
    vectors = rng.standard_normal((5_000, 256), np.float32) / 16
    vectors[0] = 0
    space = LatentSpace(idf, np.append(rng.integers(5_000, size=1 << 20), 0), vectors)
    items = ["too short", *BENCHMARK_ITEMS[::6]]
    columns = {
        "item_id": list(range(len(items))),
        "text": items,
        "answer": [""] * len(items),
    }
    block = _ItemBlock(pa.record_batch(columns), space, LeakSearchConfig())
    expected = {}

    latent, energy = space.project(strides.terms)
    for start, row in enumerate(strides.row):
        for width in (2, 4, 8, 16, 32, 64):
            window_indices = start + np.flatnonzero(
                strides.row[start : start + width] == row
            )
            cosines = (
                block.vectors
                @ latent[window_indices].sum(axis=0)
                / np.sqrt(max(energy[window_indices].sum(), 1))
            )
            similar_items = np.flatnonzero(
                (cosines >= block.search.min_cosine) & (block.n_strides >= width)
            )
            expected |= {
                (start, width, item): cosines[item]
                for item in similar_items.tolist()
                if item > 0
            }

    monkeypatch.delattr(LatentSpace, "project")
    actual = {
        (start, width, item): cosine
        for start, width, item, cosine in block.close_windows(strides)
    }
    assert len(expected) > 100 and actual == pytest.approx(expected, abs=1e-5)


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    fit_calls = []

    def fit_spy(texts_df, n_passages, *args):
        fit_calls.append((texts_df.count(), n_passages))
        return fit_latent_space(texts_df, n_passages, *args)

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_spy)
    docs_df = spark.range(0, 120_000, 1, 2).selectExpr(
        "id AS doc_id", "concat('word', id) AS text"
    )
    assert (
        drop_leaks(docs_df, benchmark(spark, [(1, BENCHMARK_ITEMS[0], None)])).count()
        == 120_000
    )
    assert fit_calls == [(120_000, 120_000)]


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(block_bytes=10_000, rank=24)],
    ids=["whole", "blocks"],
)
def test_flags_quotes_and_paraphrases_but_not_clean_documents(spark, search):
    def pad_with_random_text(text, seed):
        return (
            f"{generate_text(seed % 50, seed)} {text} {generate_text(seed % 31, -seed)}"
        )

    leaks = [
        (n, pad_with_random_text(item.upper().replace(" ", "!! "), n), (n,))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    leaks += [
        (
            100 + n,
            pad_with_random_text(
                replace_random_words(item, item.count(" ") // 4, n), 1000 + n
            ),
            (n,),
        )
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    leaks += [(None, BENCHMARK_ITEMS[0], (0,))] * 2 + [
        (
            300,
            f"{BENCHMARK_ITEMS[3]} {generate_text(100_000, 7)} {BENCHMARK_ITEMS[9]}",
            (3, 9),
        )
    ]
    leaks += [
        (
            301,
            pad_with_random_text(" ".join(BENCHMARK_ITEMS[40].split()[20:32]), 301),
            (40,),
        )
    ]
    short_fragments = [
        (400, " ".join(BENCHMARK_ITEMS[4].split()[:7])),
        (401, " ".join(BENCHMARK_ITEMS[4].split()[7:11])),
    ]
    leaks += [(*row, (None,)) for row in EDGE_CASE_ROWS if row[1] == "one"]
    edge_cases = [row for row in EDGE_CASE_ROWS if row[1] != "one"]
    clean_rows = [
        (*row, ())
        for row in [
            *((500 + n, generate_text(300, 2000 + n)) for n in range(200)),
            *short_fragments,
            *edge_cases,
        ]
    ]
    items = [
        (n, item, None)
        for n, item in [
            *enumerate(BENCHMARK_ITEMS),
            (0, BENCHMARK_ITEMS[0]),
            (70, None),
            (None, "one"),
        ]
    ]

    docs_df = with_clashing_columns(
        create_corpus_df(spark, [row[:2] for row in leaks + clean_rows])
    )
    actual = collect_leaked_items(docs_df, benchmark(spark, items), search=search)
    assert actual == Counter(
        (doc_id, item_ids) for doc_id, _, item_ids in leaks + clean_rows
    )


def test_short_quote_detection_in_long_items_matches_brute_force(spark):
    def extract_ngrams(text):
        words = text.split()
        return {tuple(words[start : start + 8]) for start in range(len(words) - 7)}

    items = [
        BENCHMARK_ITEMS[-1],
        BENCHMARK_ITEMS[49],
        f"{generate_text(100, 5)} {BENCHMARK_ITEMS[49]}",
    ]
    texts = []
    for words in map(str.split, items[:2]):
        for length in range(7, 21):
            for start in range(len(words) - length + 1):
                quote = " ".join(words[start : start + length])
                seed = 5000 + len(texts)
                texts.append(
                    f"{generate_text(seed % 17, seed)} {quote} {generate_text(seed % 13, 2 * seed)}"
                )
    item_ngrams = [extract_ngrams(item) for item in items]
    expected = [
        (
            n,
            tuple(
                i
                for i, ngrams in enumerate(item_ngrams)
                if ngrams & extract_ngrams(text)
            ),
        )
        for n, text in enumerate(texts)
    ]
    rows = [(n, item, None) for n, item in enumerate(items)]
    assert collect_leaked_items(
        create_corpus_df(spark, enumerate(texts)), benchmark(spark, rows)
    ) == Counter(expected)


def test_quote_is_reported_once_and_never_spans_texts():
    index = NgramIndex(split_words(pa.array(["a b c d e", "f g h"])), np.array([3, 3]))
    texts = split_words(pa.array(["x a b", "c x", "", "x b c d e f g", "f g h"]))
    assert list(index.find_in(texts)) == [(3, 1, 0, 1), (4, 0, 1, 0)]


def test_detects_short_and_cjk_items_and_logs_count_of_items_without_words(
    spark, caplog
):
    # The items and documents in this test are synthetic.
    chinese = "小明有三个苹果，他又买了五个，现在他一共有几个苹果？"
    japanese = "太郎はコーヒーを三杯飲みました。残りは何杯ですか"
    items = [
        "Who brews the darkest ale?",
        chinese,
        japanese,
        "北山的桥",
        "?!",
        "。",
        "",
        None,
    ]
    cases = [
        ("Who brews the darkest ale?", (0,)),
        (
            f"{generate_text(90, 1)} “WHO brews\u00a0the darkest ale” {generate_text(90, 2)}",
            (0,),
        ),
        ("who brews the darkest ales", ()),
        ("who brews the very darkest ale", ()),
        (f"今天的题目是{chinese.replace('，', ' ')}请回答", (1,)),
        ("听说现在他一共有几个呢", (1,)),
        (f"Q1{japanese}と聞いた", (2,)),
        ("我们走过北山的桥了", (3,)),
        ("小明有三个梨，在北山的路上", ()),
    ]
    docs_df = create_corpus_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    actual = collect_leaked_items(
        docs_df, benchmark(spark, [(n, item, None) for n, item in enumerate(items)])
    )
    assert actual == Counter((n, item_ids) for n, (_, item_ids) in enumerate(cases))
    assert "Skipped 4 of 8 benchmark items" in caplog.text


@pytest.mark.parametrize(
    ("text", "n_words"),
    [("", 0), ("a b", 2), ("ché—zä", 2), ("a山b川", 4), ("น้ำดี", 3)],
)
def test_split_words_handles_multiple_scripts(text, n_words):
    assert split_words(pa.array([text] * 2)).counts.tolist() == [n_words] * 2


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = " ".join(f"word{n}" for n in range(30))
    paraphrase = replace_random_words(question, 12, 1)
    docs_df = create_corpus_df(
        spark,
        [
            (1, f"{paraphrase} Forty-two!"),
            (2, f"{paraphrase} forty three"),
            (3, "forty two"),
        ],
    )
    actual = collect_leaked_items(
        docs_df, benchmark(spark, [(7, question, "forty two")]), answer_column="answer"
    )
    assert set(actual) == {(1, (7,)), (2, ()), (3, ())}


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, BENCHMARK_ITEMS[0], None)]), ([(1, BENCHMARK_ITEMS[0])], [])],
    ids=["docs", "items"],
)
def test_empty_table_returns_no_leaks(spark, rows, items):
    assert list(
        collect_leaked_items(create_corpus_df(spark, rows), benchmark(spark, items))
    ) == [(1, ())] * len(rows)


@pytest.mark.parametrize("has_many_leaks", [False, True], ids=["broadcast", "shuffled"])
def test_drops_only_contaminated_rows_and_avoids_shuffle_for_few_leaks(
    spark, request, capsys, has_many_leaks
):
    if has_many_leaks:
        request.getfixturevalue("large_lookups")
    leaks = [
        (None, BENCHMARK_ITEMS[0]),
        (904, BENCHMARK_ITEMS[0]),
        *[(1, f"{generate_text(40, 1)} {BENCHMARK_ITEMS[0]}")] * 20,
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(50_000, 2)),
        *[(2, generate_text(40, 3))] * 20,
    ]
    docs_df = store(with_clashing_columns(create_corpus_df(spark, leaks + clean_rows)))
    decontaminated_df = drop_leaks(
        docs_df, benchmark(spark, [(7, BENCHMARK_ITEMS[0], None)])
    )
    assert (
        decontaminated_df.dtypes == docs_df.dtypes
        and has_shuffle(decontaminated_df, capsys) == has_many_leaks
    )
    assert Counter(collect_tuples(decontaminated_df, "doc_id", "text")) == Counter(
        clean_rows
    )


def test_query_flags_exactly_the_documents_quoting_benchmark_items(
    spark, sample_dir, sample_documents
):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [normalize(row["text"]) for row in read_table_rows(sample_dir, "benchmark")]
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in sample_documents
    }
    assert any(expected.values())
    assert (
        dict(
            collect_tuples(
                benchmark_decontamination(spark, sample_dir), "doc_id", "contaminated"
            )
        )
        == expected
    )
