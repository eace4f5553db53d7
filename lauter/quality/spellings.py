"""Reports on spelling variants, corrupted text and suggested repairs for names and places.

The reports aggregate by raw spelling first, so that text functions run once per distinct spelling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    left,
    length,
    lit,
    position,
    regexp_extract_all,
    regexp_replace,
    right,
    struct,
    transform,
    trim,
    when,
)

from lauter.functions.rows import pushdown_barrier
from lauter.functions.text import (
    REPLACEMENT_CHAR,
    fold_latin,
    is_ascii,
    normalize,
    redecode,
)
from lauter.operators.cleaning import clean_value
from lauter.operators.grouping import count_rows, unpivot_fields
from lauter.operators.joins import Lookup
from lauter.sources.scratch import materialize
from lauter.sources.tables import read_table
from lauter.spec import TEXT_FIELDS

# Matches up to four uncorrupted characters, starting with a non-ASCII one.
_NON_ASCII_CONTEXT_PATTERN = (
    rf"[^\p{{ASCII}}{REPLACEMENT_CHAR}][^{REPLACEMENT_CHAR}]{{0,3}}"
)


def _count_spellings(
    records: DataFrame, condition: Column, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return `(field, value, n_rows)` for the raw text values that satisfy a condition on `value`."""
    return count_rows(
        unpivot_fields(records, fields).where(condition), ["field", "value"]
    )


def _sum_spelling_counts(spellings: DataFrame) -> DataFrame:
    return spellings.groupBy("field", "value").agg(F.sum("n_rows").alias("n_rows"))


def map_spellings(records: DataFrame) -> DataFrame:
    """Map each raw spelling to its normalized form, its row count and the number of spellings sharing that form."""
    counts = _count_spellings(records, isnotnull("value"))
    spellings = materialize(
        counts.select(
            "field",
            col("value").alias("raw_value"),
            normalize("value").alias("normalized"),
            "n_rows",
        )
    )
    join_keys = ["field", "normalized"]
    variant_counts = Lookup.store(
        count_rows(spellings, join_keys, "n_spellings").where("n_spellings > 1")
    )
    return variant_counts.join_to(spellings, join_keys, "left").fillna(
        {"n_spellings": 1}
    )


def fold_record_accents(records: DataFrame) -> DataFrame:
    """Return each record's id and normalized text fields, with Latin accents removed."""
    return records.select(
        "id", *(fold_latin(normalize(field)).alias(field) for field in TEXT_FIELDS)
    )


def find_mojibake(records: DataFrame) -> DataFrame:
    """Return the raw spellings that are UTF-8 incorrectly decoded as Latin-1, along with the repaired text."""
    counts = _count_spellings(records, ~is_ascii("value")).withColumnRenamed(
        "value", "raw_value"
    )
    repaired = counts.select(
        "field", "raw_value", redecode(col("raw_value")).alias("repaired"), "n_rows"
    )
    return repaired.where("repaired IS NOT NULL")


def find_corrupted_values(records: DataFrame) -> DataFrame:
    """Find silver values that still contain replacement characters, control characters or irregular whitespace."""
    value = col("value")
    # ASCII text can only be flagged if it starts or ends with an underscore or whitespace.
    boundary_chars = concat(left(trim(value), lit(1)), right(trim(value), lit(1)))
    candidates = _count_spellings(
        records, ~is_ascii(value) | boundary_chars.rlike(r"[\s_]")
    )
    cleaned = coalesce(
        *(
            when(col("field") == field, clean_value(field, value))
            for field in TEXT_FIELDS
        )
    )
    flagged = _sum_spelling_counts(
        candidates.withColumn("value", pushdown_barrier(cleaned))
    ).select(
        "field",
        "value",
        value.contains(REPLACEMENT_CHAR).alias("undecoded"),
        value.rlike(r"[\x80-\x9F]").alias("control"),
        value.rlike(r"[ 　]|^_|_\z").alias("odd_space"),
        "n_rows",
    )
    return flagged.where("undecoded OR control OR odd_space")


def _with_corruption_patterns(intact: DataFrame, corrupt: DataFrame) -> DataFrame:
    """Pair each intact value with every corruption `pattern` that could turn it into one of the corrupt values.

    Candidates must share an ASCII mask (`outline`) and a context substring (`clue`) at the same span (`place`).
    Using only the mask as the blocking key would group all non-Latin names of the same length.
    """
    # Normalized text has no spaces, so a space is a safe placeholder for non-ASCII characters.
    ascii_mask = regexp_replace("value", r"\P{ASCII}", " ").alias("outline")
    pattern = regexp_replace("value", rf"[^\p{{ASCII}}{REPLACEMENT_CHAR}]", " ").alias(
        "pattern"
    )
    contexts = regexp_extract_all("value", lit(_NON_ASCII_CONTEXT_PATTERN), 0)
    contexts = transform(
        contexts, lambda context: struct(length(context), context.alias("text"))
    )
    with_context = corrupt.withColumn(
        "clue", coalesce(array_max(contexts).text, lit(""))
    )
    span = struct(
        position("clue", "value").alias("start"), length("clue").alias("length")
    ).alias("place")
    patterns = materialize(
        with_context.select("field", ascii_mask, span, "clue", pattern).distinct()
    )

    spans = patterns.groupBy("field", "outline").agg(
        collect_set("place").alias("places")
    )
    probes = intact.select("*", ascii_mask).join(
        materialize(spans), ["field", "outline"]
    )
    probes = probes.withColumn("place", explode("places"))
    probes = probes.withColumn(
        "clue", expr("substring(value, place.start, place.length)")
    )
    return probes.join(patterns, ["field", "outline", "place", "clue"]).select(
        *intact.columns, "pattern"
    )


def suggest_repairs(
    records: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Suggest the most frequent matching intact value for each normalized value with replacement characters.

    An intact value matches if it has a non-ASCII character in place of each replacement character and is
    otherwise identical. To avoid pairwise comparisons, the corruption patterns seen in similar values are
    applied to each intact value, and the results are matched with an equi-join.
    """
    value = col("value")
    spellings = _count_spellings(records, ~is_ascii(value), fields)
    counts = materialize(
        _sum_spelling_counts(spellings.withColumn("value", normalize(value)))
    )
    corrupt = counts.where(value.contains(REPLACEMENT_CHAR))
    intact = counts.where(~value.contains(REPLACEMENT_CHAR))
    simulated_corruption = expr(
        f"array_join(zip_with(split(value, ''), split(pattern, ''), (v, p) -> if(p = '{REPLACEMENT_CHAR}', p, v)), '')"
    )
    suggestions = (
        _with_corruption_patterns(intact, corrupt)
        .distinct()
        .groupBy("field", simulated_corruption.alias("damaged"))
        .agg(
            count("*").alias("n_candidates"),
            expr("min_by(value, (-n_rows, value)) AS suggestion"),
        )
    )
    return (
        corrupt.toDF("field", "damaged", "n_rows")
        .join(suggestions, ["field", "damaged"], "left")
        .fillna(0)
    )


def spelling_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw spelling of a name or place to its normalized form, to avoid re-reading bronze.

    Returns one row per field and raw value. No repairs are applied.
    """
    return map_spellings(read_table(spark, data_dir, "brewery_records"))


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize names and places, then remove the precomposed accents that normalization preserves.

    Returns one row per record. Precomposed and decomposed Latin letters produce the same result.
    """
    return fold_record_accents(read_table(spark, data_dir, "brewery_records"))


def redecode_misread_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover names and places whose UTF-8 bytes were decoded as Latin-1, without per-value rules.

    Returns one row per field and incorrectly decoded raw value, with the repaired text and row count.
    """
    return find_mojibake(read_table(spark, data_dir, "brewery_records"))


def damaged_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names and places that are still corrupted in silver and need a repair rule.

    Returns one row per field and silver value, with a flag for each type of corruption.
    """
    return find_corrupted_values(read_table(spark, data_dir, "brewery_records"))


def repair_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a repair for each undecodable value, based on the intact spellings in the dataset.

    Returns one row per field and corrupted value. `suggestion` is null if there is no match.
    """
    return suggest_repairs(read_table(spark, data_dir, "brewery_records"))
