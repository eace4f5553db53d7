"""Exact-size random samples that do not depend on row order or partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    ln,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lauter.functions.rows import fingerprint
from lauter.operators.joins import Lookup, join_null_safe
from lauter.session import scoped_settings


def sample_per_group(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample `size` rows per group without replacement, or all rows of smaller groups, and add `group_rows`.

    Each row gets a random score (`ticket`) hashed from its content and the seed, and the lowest scores
    are selected. Only digests are shuffled, and each task emits only its own lowest scores per group.

    Duplicate rows need separate scores, but at most `size` of them can be selected. So duplicates are
    counted, and their lowest scores are generated in ascending order as exponential order statistics:
    the spacing to the next lowest is one exponential draw divided by the number of remaining copies.
    """
    digest = fingerprint(df.columns)
    hashed_df = df.withColumns(digest)
    distinct_rows = hashed_df.groupBy(key, *digest).agg(count("*").alias("copies"))

    def draw_spacing(copy_number: Column) -> Column:
        uniform = (
            shiftrightunsigned(
                xxhash64(lit(seed).cast("long"), *digest, copy_number), 11
            )
            + 1
        ) / 2.0**53
        return -ln(uniform) / (col("copies") - copy_number + 1)

    first_copy = lit(1).cast("long")
    copy_number = col("copy")
    spacing_sum = aggregate(
        sequence(first_copy, copy_number),
        lit(0.0),
        lambda acc, n: acc + draw_spacing(n),
    )
    scored = distinct_rows.withColumn(
        "copy", explode(sequence(first_copy, least("copies", lit(size))))
    ).withColumn(
        "ticket",
        when(copy_number == first_copy, draw_spacing(first_copy)).otherwise(
            spacing_sum
        ),
    )
    rank = row_number().over(Window.partitionBy(key).orderBy("ticket", *digest))
    selected = scored.withColumn("place", rank).where(f"place <= {size}")
    selected_counts = selected.groupBy(key, *digest).agg(count("*").alias("wins"))
    group_sizes = distinct_rows.groupBy(key).agg(F.sum("copies").alias("group_rows"))
    # Above this threshold, Spark would skip the per-task group limit and sort each whole group in one task.
    with scoped_settings(
        df.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(size)}
    ):
        selected_digests = Lookup.store(
            join_null_safe(selected_counts, group_sizes, [key]).drop(key)
        )

    sample = selected_digests.join_to(hashed_df, list(digest)).distinct()
    return sample.withColumn("copy", expr("explode(sequence(1, wins))")).select(
        *df.columns, "group_rows"
    )
