"""Detect credentials in text with regex rules and sliding-window entropy, without using Python UDFs."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    arrays_zip,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    get,
    least,
    length,
    lit,
    overlay,
    posexplode,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from lauter.llm.corpus import (
    DOC_KEY,
    join_results,
    select_keyed_texts,
    read_corpus_table,
)


class SecretRule(NamedTuple):
    """A rule that reports matches of `pattern` whose capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An entropy threshold, `min_bits` per character, for strings that match `pattern`."""

    name: str
    pattern: str
    min_bits: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# A candidate belongs to the first matching class. The thresholds assume a 20-character window.
CHARACTER_CLASSES = (
    CharacterClass("number", "^[0-9+/_=-]+$", math.inf),
    CharacterClass("hex", "^[0-9a-fA-F]+$", 3.0),
    CharacterClass("words", "^[A-Za-z/_-]+$", 4.1),
    CharacterClass("one_case", "^([a-z0-9]+|[A-Z0-9]+)=*$", 3.6),
    CharacterClass("base64", "", 3.85),
)

# High-entropy strings that are not secrets: UUIDs, integrity hashes, documentation placeholders and alphabets.
ALLOW_LIST = (
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "^sha(1|256|384|512)-",
    "(?i)example|placeholder|changeme",
    "(?i)abcdefghij|0123456789",
)

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="

# Fixed-point unit for entropy terms, so that adding and subtracting them accumulates no rounding error.
_BIT_FRACTION = 2**-30


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any `window` consecutive characters.

    For character counts c, the entropy is log2(window) - sum(c * log2(c)) / window. Each step updates
    only the counts of the incoming and outgoing characters, and thus only two terms of the sum. The
    counts are stored as character codes in a string, which, unlike an array, can be updated by position.
    """
    if not 0 < window < 256:
        raise ValueError("a window has between 1 and 255 characters")
    entropy_terms = lit(
        [
            round(count * math.log2(count or 1) / _BIT_FRACTION)
            for count in range(window + 1)
        ]
    )
    # The window is initially filled with a padding symbol, whose count is stored last.
    pad_code = len(_ALPHABET) + 1
    codes = transform(
        split(candidate, ""), lambda character: position(character, lit(_ALPHABET))
    )
    steps = arrays_zip(
        codes.alias("enters"),
        concat(array_repeat(lit(pad_code), window), codes).alias("leaves"),
    )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state.counts
        total = state.total
        delta = (step.enters != step.leaves).cast("int")
        for code, sign in ((step.enters, 1), (step.leaves, -1)):
            old_count = F.ascii(substring(state.counts, code, 1))
            new_count = old_count + sign * delta
            counts = overlay(counts, char(new_count), code)
            total = (
                total + get(entropy_terms, new_count) - get(entropy_terms, old_count)
            )
        min_total = when(step.leaves == pad_code, total).otherwise(
            least(state.lowest, total)
        )
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    initial_total = get(entropy_terms, window).cast("long")
    initial_counts = lit(chr(0) * len(_ALPHABET) + chr(window))
    initial_state = struct(
        initial_counts.alias("counts"),
        initial_total.alias("total"),
        initial_total.alias("lowest"),
    )
    min_total = aggregate(
        F.slice(steps, 1, length(candidate)), initial_state, slide_window
    ).lowest
    return math.log2(window) - min_total * (_BIT_FRACTION / window)


def _find_match_spans(texts_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the leftmost non-overlapping matches of each rule, as `rule` index, `start`, `end` and `value`.

    Spark does not return match positions, so they are computed as a cumulative sum of match lengths
    and the gaps between matches. This stays linear regardless of the number of matches in a text.
    """
    match_columns = {
        f"found_{rule_idx}": regexp_extract_all("text", lit(rule.pattern), 0)
        for rule_idx, rule in enumerate(rules)
    }

    def zip_matches_with_gaps(rule_idx: int) -> Column:
        values = col(f"found_{rule_idx}")
        gaps = transform(
            F.slice(split("text", rules[rule_idx].pattern), 1, size(values)), length
        )
        return when(
            size(values) > 0, arrays_zip(values.alias("value"), gaps.alias("gap"))
        )

    matches_by_rule = posexplode(
        array(*map(zip_matches_with_gaps, range(len(rules))))
    ).alias("rule", "matches")
    matches_df = (
        texts_df.withColumns(match_columns)
        .select(*DOC_KEY, matches_by_rule)
        .select(*DOC_KEY, "rule", posexplode("matches").alias("n", "match"))
        .select(*DOC_KEY, "rule", "n", "match.value", "match.gap")
        .distinct()
    )
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy(*DOC_KEY, "rule").orderBy("n")
    )
    return matches_df.select(
        *DOC_KEY,
        "rule",
        (end - length("value")).alias("start"),
        end.alias("end"),
        "value",
    )


def find_secrets(
    docs_df: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    window: int = 20,
    character_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a `secrets` column: an array of `(start, kind, end)` spans, sorted by start and then by rule order.

    Positions are in code points, and `end` is exclusive. A span is either a full match of a rule or has
    kind `entropy`: a run of base64 characters in which any `window` consecutive characters reach the
    threshold for the run's character class. `allow_list` patterns suppress only entropy spans.

    Null or empty texts have no spans. Duplicate rows and rows with a null id are scanned normally,
    and long texts are never truncated. An existing `secrets` column is overwritten.
    """
    value = col("value")
    min_bits = coalesce(
        *(
            when(value.rlike(char_class.pattern), char_class.min_bits)
            for char_class in character_classes
        )
    )
    is_allowed = exists(
        lit(list(allow_list)).cast("array<string>"),
        lambda pattern: regexp_like(value, pattern),
    )
    conditions = [
        length(regexp_extract(value, rule.pattern, rule.group)) >= rule.min_length
        for rule in rules
    ]
    conditions.append(~is_allowed & (max_window_entropy(value, window) >= min_bits))
    rules = [*rules, SecretRule("entropy", f"[A-Za-z0-9+/_-]{{{window},}}={{0,2}}")]

    is_secret = coalesce(
        *(
            when(col("rule") == rule_idx, condition)
            for rule_idx, condition in enumerate(conditions)
        )
    )
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        sort_array(collect_list(struct("start", "rule", "end"))),
        lambda span: struct(
            span.start.alias("start"),
            kinds[span.rule].alias("kind"),
            span.end.alias("end"),
        ),
    )
    secrets_df = (
        _find_match_spans(select_keyed_texts(docs_df), rules)
        .where(is_secret)
        .groupBy(*DOC_KEY)
        .agg(spans.alias("secrets"))
    )
    return join_results(docs_df, secrets_df).withColumn(
        "secrets", coalesce("secrets", array())
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in every document, so that they can be masked before training.

    Returns one row per document, with the match count per rule, a digest of those matches, and all
    spans as a comma-separated list of `kind:start:end`.
    """

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "entropy")), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans("entropy"),
    )
