import random
from collections import Counter
from fractions import Fraction

import pytest

from lauter.llm import jaccard_join
from lauter.llm.jaccard_join import (
    group_near_duplicates,
    keep_one_per_group,
    ngram_jaccard_join,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_random_words,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)
from tests.support import find_connected_components


def brute_force_components(rows, threshold="0.8", n_words=5):
    """Yield each row's ID, distinct shingle count and component ID by comparing all pairs."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[n : n + n_words])
            for n in range(max(bool(words), len(words) - n_words + 1))
        }
        for words in tokenized_docs
    ]

    def find_neighbours(a):
        overlaps = (
            (b, len(shingle_sets[a] & other)) for b, other in enumerate(shingle_sets)
        )
        return [
            b
            for b, n in overlaps
            if n
            and denominator * n
            >= numerator * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        ]

    for component in find_connected_components(range(len(rows)), find_neighbours):
        min_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        yield from ((rows[n][0], len(shingle_sets[n]), min_id) for n in component)


def generate_borderline_duplicates(seed):
    """Yield texts of varying length with variants above and below any similarity threshold. Some share a header."""
    rng = random.Random(seed)
    for cluster in range(70):
        n_words = int(1.09**cluster) + cluster % 3
        text = f"{generate_text(12, 0)} " * (cluster % 2) + generate_text(
            n_words, seed + cluster
        )
        yield text
        for _ in range(4):
            text = replace_random_words(
                text, rng.randint(0, n_words // 30), rng.random()
            )
            yield f"{text} {generate_text(rng.randint(0, 1 + n_words // 3), rng.random())}"


def collect_duplicate_groups(docs_df, **options):
    return Counter(
        collect_tuples(
            group_near_duplicates(docs_df, **options),
            "doc_id",
            "n_shingles",
            "component_id",
        )
    )


@pytest.mark.parametrize(("threshold", "n_words"), [("0.8", 5), ("0.55", 2)])
def test_duplicate_groups_match_brute_force(spark, threshold, n_words):
    numbered_words = [f"w{n}" for n in range(104)]
    long_text = generate_text(60_000, 5)
    texts = [
        *generate_borderline_duplicates(1),
        *(" ".join(numbered_words[:n]) for n in (104, 84, 67)),
    ]
    texts += [long_text, replace_random_words(long_text, 900, 1)]
    texts += ["A b\tC", "a B c\n", "a b", "É b", "é b"]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, texts[200]),
        (200, texts[200]),
        (200, texts[300]),
    ]
    actual = collect_duplicate_groups(
        with_clashing_columns(create_corpus_df(spark, rows)),
        threshold=float(threshold),
        n_words=n_words,
    )
    assert actual == Counter(brute_force_components(rows, threshold, n_words))


def test_borderline_cluster_can_span_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_BLOCK", 2000)
    rows = [
        (n, replace_random_words(generate_text(120, 1), 1 + n % 4, n))
        for n in range(200)
    ]
    expected = Counter(brute_force_components(rows))
    assert (
        collect_duplicate_groups(create_corpus_df(spark, rows)) == expected
        and 10 < len({component for *_, component in expected}) < 190
    )


def test_large_clusters_and_boilerplate_resolve_with_one_pair_per_document(
    spark, monkeypatch
):
    find_tiles = jaccard_join._unsettled_tiles
    tile_dfs = []
    monkeypatch.setattr(
        jaccard_join,
        "_unsettled_tiles",
        lambda df: tile_dfs.append(find_tiles(df)) or tile_dfs[0],
    )
    near_duplicates = [
        (n, replace_random_words(generate_text(300, 1), 2, n)) for n in range(600)
    ]
    boilerplate_rows = [
        (1000 + n, f"{generate_text(60, 2)} {generate_text(90, 10 + n)}")
        for n in range(600)
    ]
    components = {
        doc_id: component
        for doc_id, _, component in collect_duplicate_groups(
            create_corpus_df(spark, near_duplicates + boilerplate_rows)
        )
    }
    assert components == {n: 0 for n, _ in near_duplicates} | {
        n: n for n, _ in boilerplate_rows
    }
    assert tile_dfs[0].count() < 10


def test_keeps_one_row_per_group(spark):
    first_text = generate_text(200, 1)
    second_text = generate_text(200, 2)
    rows = [
        (3, first_text),
        *[(2, replace_random_words(first_text, 1, 1))] * 2,
        (None, first_text),
        (None, second_text),
        (None, f"{second_text} x"),
    ]
    docs_df = with_clashing_columns(create_corpus_df(spark, [*rows, *EDGE_CASE_ROWS]))
    deduplicated_df = keep_one_per_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_tuples(deduplicated_df, "doc_id", "text")) in [
        Counter({rows[1], tied_row, *EDGE_CASE_ROWS}) for tied_row in rows[4:]
    ]


def test_empty_corpus_returns_no_groups(spark):
    assert not collect_duplicate_groups(create_corpus_df(spark, []))


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    actual = collect_tuples(ngram_jaccard_join(spark, sample_dir), "*")
    assert Counter(actual) == Counter(brute_force_components(sample_documents))
