"""Aggregations that combine map-side before the shuffle, so skewed groups add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    grouping,
    max_by,
    struct,
    when,
)

from lauter.operators.joins import Lookup


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` values."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("newest")).select(*keys, "newest.*")


def latest_per_key_wide(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest_per_key`, optimized for wide, materialized rows with mostly unique keys.

    Duplicate keys are found from the key columns alone, and only their rows are shuffled. If there
    are too many to broadcast, a single shuffle of all rows is cheaper.
    """
    duplicate_keys = Lookup.store(
        count_rows(df, keys).where("n_rows > 1").select(*keys)
    )
    if not duplicate_keys.is_small:
        return latest_per_key(df, keys, order_by)
    return latest_per_key(
        duplicate_keys.join_to(df, keys, "semi"), keys, order_by
    ).unionByName(duplicate_keys.join_to(df, keys, "anti"))


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str = "unique_types"
) -> DataFrame:
    """Return the exact count of distinct non-null values per key, including null keys."""
    return df.groupBy(*keys).agg(count_distinct(value_col).alias(output_col))


def rollup_by_level(
    df: DataFrame, levels: Sequence[str], *measures: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate at every level of a hierarchy, ordered coarsest first, without a grand total.

    The `level` column names each row's finest grouping key, which distinguishes subtotals from groups with a null key.
    """
    grouping_sets = [[*levels[:depth], *also_by] for depth in range(1, len(levels) + 1)]
    level = coalesce(*(when(grouping(key) == 0, key) for key in reversed(levels)))
    totals = df.groupingSets(grouping_sets, *levels, *also_by).agg(
        level.alias("level"), *measures
    )
    return totals.select(
        "level", *(column for column in totals.columns if column != "level")
    )


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `fields` into `(field, value)` rows, so they can all be processed in one pass."""
    return df.unpivot(list(keep), list(fields), "field", "value")


def count_rows(
    df: DataFrame, keys: Sequence[str | Column], output_col: str = "n_rows"
) -> DataFrame:
    """Count rows per key, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))
