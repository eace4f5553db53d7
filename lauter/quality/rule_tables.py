"""Text cleaning with a user-supplied table of literal replacements instead of the built-in repairs.

Each text field has its 'before' rules applied, is normalized, and then has its 'after' rules
applied. Within a stage, rules run in `rule_id` order. Rules for other fields or stages, and rules
with a null or empty `find_text`, are ignored.

Rules are inlined as literals in generated code. To keep that code small, a large rule table is read
and applied in several passes, with intermediate results materialized between them.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode_outer, when

from lauter.functions.text import apply_rule, normalize
from lauter.operators.grouping import count_rows
from lauter.sources.scratch import materialize
from lauter.sources.tables import read_table
from lauter.spec import TEXT_FIELDS, RepairRule

RULES_PER_PASS = 64


def _iter_stage_rules(
    rule_table: DataFrame, stage: str
) -> Iterator[tuple[int, RepairRule]]:
    is_applicable = (
        col("column_name").isin(*TEXT_FIELDS)
        & (col("stage") == stage)
        & (col("find_text") != "")
    )
    for row in rule_table.where(is_applicable).orderBy("rule_id").toLocalIterator():
        yield row.rule_id, RepairRule(
            row.column_name, row.find_text, row.replace_text, stage
        )


def _apply_rules(df: DataFrame, rules: Iterable[tuple[int, RepairRule]]) -> DataFrame:
    """Apply the rules in one projection. Each rule appends its id to `hits` if it matches, or null otherwise."""
    columns = {field: col(field) for field in TEXT_FIELDS}
    hits = []
    for rule_id, rule in rules:
        hits.append(when(columns[rule.column].contains(rule.find), rule_id))
        columns[rule.column] = apply_rule(columns[rule.column], rule)
    return df.withColumns({**columns, "hits": concat("hits", array(*hits))})


def _run_rules(
    records: DataFrame, rule_table: DataFrame, rules_per_pass: int
) -> DataFrame:
    """Return the cleaned records with a `hits` column. Spark prunes the columns that the caller does not use."""

    def apply_stage(df: DataFrame, stage: str) -> DataFrame:
        for pass_index, rules in enumerate(
            batched(_iter_stage_rules(rule_table, stage), rules_per_pass)
        ):
            df = _apply_rules(materialize(df) if pass_index else df, rules)
        return df

    preprocessed = apply_stage(
        records.withColumn("hits", array().cast("array<bigint>")), "before"
    )
    return apply_stage(
        preprocessed.withColumns({field: normalize(field) for field in TEXT_FIELDS}),
        "after",
    )


def apply_rule_table(
    records: DataFrame, rule_table: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Clean the text fields using the rule table. Empty strings are not converted to null."""
    return _run_rules(records, rule_table, rules_per_pass).drop("hits")


def count_rule_hits(
    records: DataFrame, rule_table: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Count the rows that each rule matches after the preceding rules have been applied."""
    cleaned = _run_rules(records.select(*TEXT_FIELDS), rule_table, rules_per_pass)
    # With a plain explode, Spark would evaluate all rules a second time to filter out empty arrays.
    hits = cleaned.select(explode_outer("hits").alias("rule_id")).where(
        "rule_id IS NOT NULL"
    )
    rules = rule_table.select("rule_id", "column_name", "stage")
    return rules.join(count_rows(hits, ["rule_id"]), "rule_id", "left").fillna(
        {"n_rows": 0}
    )


def repair_with_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean names and places with a table of replacements, so that new repairs need no code changes.

    Returns one row per record, with its id and its four text fields.
    """
    records = read_table(spark, data_dir, "brewery_records").select("id", *TEXT_FIELDS)
    return apply_rule_table(records, read_table(spark, data_dir, "repair_rules"))


def repair_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each rule matches, to identify rules that never match.

    Returns one row per rule. A record counts once per rule, even if it contains the search text several times.
    """
    return count_rule_hits(
        read_table(spark, data_dir, "brewery_records"),
        read_table(spark, data_dir, "repair_rules"),
    )
