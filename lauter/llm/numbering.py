"""Assign consecutive row numbers within groups of any size.

A window function would send a whole group to one task. Instead, each task numbers one range
partition, and only the per-partition row counts go through a cumulative sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from lauter.llm.corpus import store, temp_column_name
from lauter.operators.joins import Lookup


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, a zero-based row number per `within` group, sorted by `order`. Ties get distinct numbers."""
    tiebreaker_col = temp_column_name()
    materialized_df = store(
        df.withColumn(tiebreaker_col, monotonically_increasing_id())
    )
    sort_keys = [*within, *order, tiebreaker_col]
    return add_row_numbers_presorted(
        materialized_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(tiebreaker_col),
        output_col,
        within,
    )


def add_row_numbers_presorted(
    df: DataFrame, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Like `add_row_numbers`, for input that is already sorted within and across partitions."""
    partition_col, row_id_col, min_id_col, count_col, offset_col = (
        temp_column_name() for _ in range(5)
    )
    indexed_df = store(
        df.withColumns(
            {
                partition_col: spark_partition_id(),
                row_id_col: monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = indexed_df.groupBy(*within, partition_col).agg(
        F.min(row_id_col).alias(min_id_col), count("*").alias(count_col)
    )
    n_preceding = F.sum(count_col).over(
        Window.partitionBy(*within).orderBy(partition_col)
    ) - col(count_col)
    offset_lookup = Lookup.store(
        partition_stats_df.select(
            *within, partition_col, (n_preceding - col(min_id_col)).alias(offset_col)
        )
    )
    joined_df = offset_lookup.join_to(indexed_df, [*within, partition_col])
    return joined_df.withColumn(output_col, col(row_id_col) + col(offset_col)).drop(
        partition_col, row_id_col, offset_col
    )
