"""Detection of consecutive failures (gaps and islands), without sorting a key's full history in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct


def find_failure_streaks(events: DataFrame) -> DataFrame:
    """Find the maximal failure streaks in `(key, at, id, failed)` events, ordered by `at` and `id`.

    Each streak has its `key`, the `at` and `id` of its first event, `n_failed`, `last_failed_at`, and
    `ended_at`: the time of the next event, if there is one.

    Events are range-partitioned evenly, regardless of key boundaries, and streaks are found within each
    partition. Only the partial streaks at partition boundaries are then merged across partitions.
    """
    partial_streaks = events.repartitionByRange("key", "at", "id").selectExpr(
        "key",
        "spark_partition_id() AS chunk",
        "at",
        "id",
        "bigint(failed) AS n_failed",
        "if(failed, at, null) AS last_failed_at",
        "if(failed, null, at) AS ended_at",
    )
    # Keep a partition's first segment even without failures, since it may end a streak from the previous partition.
    local_streaks = _merge_partial_streaks(partial_streaks, ["key", "chunk"]).where(
        "n_failed > 0 OR streak = 0"
    )
    # A streak fully contained in one partition gets its own group, so it is not merged with any other.
    tagged_streaks = local_streaks.withColumn(
        "whole_streak", expr("if(streak > 0 AND ended_at IS NOT NULL, id, null)")
    )
    streaks = _merge_partial_streaks(tagged_streaks, ["key", "whole_streak"]).where(
        "n_failed > 0"
    )
    return streaks.select("key", "at", "id", "n_failed", "last_failed_at", "ended_at")


def _merge_partial_streaks(
    partial_streaks: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge each open partial streak with those that follow, up to and including the first that has ended."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("at", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_streaks.withColumn("streak", count("ended_at").over(preceding_window))
        .groupBy(*group_cols, "streak")
        .agg(
            F.min(struct("at", "id")).alias("first"),
            F.sum("n_failed").alias("n_failed"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.max("ended_at").alias("ended_at"),
        )
        .select("key", "streak", "first.*", "n_failed", "last_failed_at", "ended_at")
    )
