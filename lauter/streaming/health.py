"""Hourly health metrics aggregated from the probes of all sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    floor,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from lauter.functions.responses import is_success
from lauter.sources.lake import Lake
from lauter.sources.stored_table import StoredTable
from lauter.sources.tables import stream_table
from lauter.streaming.running import start_stateful, await_queries


def _hourly_health_table(lake: Lake) -> StoredTable:
    metrics_schema = (
        "n_probes bigint, n_failed bigint, n_sources_failing bigint, max_elapsed_ms int"
    )
    return StoredTable(
        lake, "hourly_health", f"window_start timestamp, {metrics_schema}"
    )


def _first_seen_increments(probes: DataFrame, forget_after: str | None) -> DataFrame:
    """Emit hourly metric increments for each probe and failing source in the micro-batch where it first appears.

    `dropDuplicates` would shuffle all failures of a high-volume source to one task. An aggregation combines
    them before the shuffle, and a key is new if all its rows so far arrived in the same micro-batch.
    """
    hour = timestamp_seconds(floor(unix_seconds("probed_at") / 3600) * 3600)
    events = (
        probes.withColumns(
            {
                "window_start": hour,
                "failed": ~is_success(),
                "batch_time": current_timestamp(),
            }
        )
        .selectExpr("*", "stack(2, true, probe_id, false, source_id) AS (is_probe, id)")
        .where("is_probe OR failed")
    )
    if forget_after:
        events = events.withWatermark("window_start", forget_after)
    return (
        events.groupBy("window_start", "is_probe", "id", "failed")
        .agg(
            F.max("elapsed_ms").alias("max_elapsed_ms"),
            expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .where("is_new")
        .selectExpr(
            "window_start",
            "bigint(is_probe) AS n_probes",
            "bigint(is_probe AND failed) AS n_failed",
            "bigint(NOT is_probe) AS n_sources_failing",
            "max_elapsed_ms",
        )
    )


def _aggregate_hourly_metrics(metrics: DataFrame) -> DataFrame:
    totals = (
        F.sum(column).alias(column)
        for column in ("n_probes", "n_failed", "n_sources_failing")
    )
    return metrics.groupBy("window_start").agg(
        *totals, F.max("max_elapsed_ms").alias("max_elapsed_ms")
    )


def monitor_health(
    probes: DataFrame,
    lake: Lake,
    every: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Maintain a table of distinct probe, failed probe and failing source counts per UTC hour.

    State holds one small entry per probe and one per failing source and hour. It is retained indefinitely,
    so late rows are never dropped, unless `forget_after` sets a watermark delay (such as '7 days').
    """
    health_table = _hourly_health_table(lake)

    def merge_batch(increments: DataFrame, batch_id: int) -> None:
        health_table.apply_batch(
            batch_id,
            lambda existing: _aggregate_hourly_metrics(
                increments.unionByName(existing)
            ),
        )

    return start_stateful(
        _first_seen_increments(probes, forget_after),
        merge_batch,
        lake,
        "monitor_health",
        every,
    )


def hourly_health(lake: Lake) -> DataFrame:
    """Read the hourly metrics written by `monitor_health`."""
    return _hourly_health_table(lake).read()


def stream_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly health metrics across all sources, counting each probe once even if late or duplicated.

    Returns one row per UTC hour with at least one probe, read back from the metrics table.
    """
    lake = Lake.scratch(spark)
    await_queries(monitor_health(stream_table(spark, data_dir, "api_probes"), lake))
    return hourly_health(lake)
