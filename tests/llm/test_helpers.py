import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from lauter.llm.arrays import WHITESPACE_DELIMITED, split_tokens
from lauter.llm.numbering import add_row_numbers
from lauter.llm.postings import _choose_buckets, build_postings, find_shared_postings
from lauter.llm.sums import tree_sum
from tests.llm.support import collect_tuples


@settings(deadline=None)
@given(st.lists(st.text("aaaaaaab\x00é \n\x0b\xa0", max_size=40)))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    words = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    tokens = split_tokens(pa.array(["skipped", *texts])[1:], WHITESPACE_DELIMITED)
    assert tokens.counts.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), tokens.hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(tokens.hashes))


def test_returns_only_postings_with_shared_key(spark):
    dtype = np.dtype([("key", np.int64), ("id", np.int32)])
    df = spark.range(0, 3000, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 2000) AS key"
    )

    def emit_postings(batches):
        for batch in batches:
            yield build_postings(
                dtype, key=batch["key"].to_numpy(), id=batch["id"].to_numpy()
            )

    input_rows = collect_tuples(df, "key", "id")
    key_counts = Counter(key for key, _ in input_rows)
    actual = collect_tuples(find_shared_postings(df, emit_postings, dtype, 3000), "*")
    assert sorted(actual) == sorted(row for row in input_rows if key_counts[row[0]] > 1)


def test_hot_key_is_salted_across_buckets():
    buckets = np.concatenate(
        [_choose_buckets(np.full(1000, 7), 16, salt) for salt in range(16)]
    )
    assert np.bincount(buckets).max() < 1100


def test_tree_sum_adds_arrays_from_all_partitions(spark):
    def build_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 600, minlength=600)
            for batch in batches
        )

    assert (
        tree_sum(spark.range(0, 6000, numPartitions=7), build_histogram, (20, 30)) == 10
    ).all()


def test_rows_are_numbered_in_order_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(900).selectExpr("id", "if(id < 800, null, 'few') AS kind")
    numbered_rows = collect_tuples(
        add_row_numbers(df, "n", order=[desc("id")], within=["kind"]), "id", "n"
    )
    assert sorted(numbered_rows) == [
        (n, (799 if n < 800 else 899) - n) for n in range(900)
    ]
