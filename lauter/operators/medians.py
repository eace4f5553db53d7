"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from lauter.operators.joins import Lookup

MAX_SORTED_VALUES = 200_000
BINS = 4096


def lower_medians(
    df: DataFrame, keys: Sequence[str], max_sorted_values: int = MAX_SORTED_VALUES
) -> DataFrame:
    """Compute the lower `median` of the finite doubles in `value` for each key.

    Spark's exact percentile holds a whole group in one task. Instead, this tracks a `low` to `high`
    range per group and the median's `rank` within it, and uses histograms to narrow that range until
    the remaining values are all equal or few enough to sort.
    """
    # Numeric group IDs are far cheaper to sort and shuffle than the keys. Materializing keeps the IDs stable.
    initial_cols = {
        "group": monotonically_increasing_id(),
        "rank": expr("(n_inside + 1) div 2"),
    }
    ranges = Lookup.store(
        df.groupBy(*keys).agg(*_range_aggregates()).withColumns(initial_cols)
    )
    needs_narrowing = f"n_inside > {max_sorted_values} AND low < high"

    def filter_to_ranges(group_ranges: Lookup) -> DataFrame:
        return group_ranges.join_to(df, keys).where("value BETWEEN low AND high")

    while not ranges.rows.where(needs_narrowing).isEmpty():
        narrowed = _narrow_to_median_bins(
            filter_to_ranges(ranges.where(needs_narrowing))
        ).join(ranges.rows.select("group", *keys), "group")
        ranges = Lookup.store(
            ranges.rows.where(f"NOT ({needs_narrowing})").unionByName(narrowed)
        )

    value_at_rank = expr(
        "element_at(sort_array(collect_list(value)), int(max(rank))) AS at_rank"
    )
    medians = (
        filter_to_ranges(ranges.where("low < high")).groupBy("group").agg(value_at_rank)
    )
    return ranges.rows.join(medians, "group", "left").select(
        *keys, coalesce("at_rank", "low").alias("median")
    )


def _range_aggregates() -> list[Column]:
    return [
        count("*").alias("n_inside"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _narrow_to_median_bins(df: DataFrame) -> DataFrame:
    """Split each group's range into bins and return the bin containing the median as the new range."""
    bin_number = expr(f"floor((value - low) / (high - low) * {BINS}) AS bin")
    bins = df.groupBy("group", "rank", bin_number).agg(*_range_aggregates())
    n_below = F.sum("n_inside").over(Window.partitionBy("group").orderBy("bin")) - col(
        "n_inside"
    )
    return (
        bins.withColumn("rank", col("rank") - n_below)
        .where("rank BETWEEN 1 AND n_inside")
        .drop("bin")
    )
