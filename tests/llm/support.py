"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zä ño ché".split()
_COMMON_WORDS = "the of and to in is a that".split()

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    "text_hash",
    "position",
    "line_hash",
    "keeper",
    "N_LINES",
    "secrets",
    "shard",
    "slot",
    "node",
    "component",
    "component_id",
    "digest",
    "size",
    "rank",
    "kept",
    "log_weight",
    "start",
    "length",
    "offset",
    "ids",
    "removed",
    "leaks",
    "item_id",
    "quality",
    "count",
    "a.b",
    "with space",
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "one"),
    (903, "one"),
    (904, "the same id"),
    (904, "with another text"),
    (None, "no id at all"),
    (None, None),
    (-5, "🍺 İ ß \x00 é x"),
    (2**62, "a very large id"),
]


def generate_text(n_words, seed):
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text, n_edits, seed):
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark, rows, n_partitions=3, **column_types):
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types),
    )
    return spark.createDataFrame(arrow_table).repartition(n_partitions)


def create_corpus_df(spark, rows, n_partitions=3):
    return table(spark, rows, n_partitions, doc_id=pa.int64(), text=pa.string())


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_tuples(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def has_shuffle(df, capsys):
    """Return whether the physical plan of `df` contains a shuffle. Broadcast exchanges do not count."""
    df.explain()
    return " Exchange " in capsys.readouterr().out
