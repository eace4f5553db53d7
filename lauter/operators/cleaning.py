"""Cleaning transformations that convert raw values to silver values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from lauter.functions.text import (
    empty_to_null,
    fold_latin,
    normalize,
    apply_repair_rules,
)
from lauter.spec import BREWERIES, DatasetSpec


def clean_value(field: str, raw_value: Column, spec: DatasetSpec = BREWERIES) -> Column:
    """Build the expression that cleans a raw value of `field` for the silver layer.

    Empty partition keys become null, because partition directory names cannot distinguish the two.
    """
    rules = [rule for rule in spec.repairs if rule.column == field]
    value = apply_repair_rules(
        raw_value, (rule for rule in rules if rule.stage == "before")
    )
    if field in spec.text_fields:
        value = fold_latin(normalize(value)) if spec.fold_accents else normalize(value)
    value = apply_repair_rules(value, (rule for rule in rules if rule.stage == "after"))
    return empty_to_null(value) if field in spec.partition_keys else value


def clean(df: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Clean the spec's fields that are present in `df`, in a single projection. No rows are dropped."""
    fields_to_clean = {
        *spec.text_fields,
        *spec.partition_keys,
        *(rule.column for rule in spec.repairs),
    }
    return df.withColumns(
        {
            field: clean_value(field, col(field), spec)
            for field in df.columns
            if field in fields_to_clean
        }
    )


def add_transformed_at(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add a `transformed_at` column set to `at`, defaulting to the query or micro-batch timestamp."""
    return df.withColumn("transformed_at", lit(at) if at else current_timestamp())


def count_by_cleaned_keys(
    df: DataFrame, keys: Sequence[str], output_col: str = "n_rows"
) -> DataFrame:
    """Count raw records grouped by the cleaned values of `keys`.

    Pre-aggregates on the raw values, so the text functions run once per distinct key instead of once per row.
    """
    raw_counts = df.groupBy(*keys).count()
    return clean(raw_counts).groupBy(*keys).agg(F.sum("count").alias(output_col))
