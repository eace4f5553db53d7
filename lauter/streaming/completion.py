"""Detect when all planned pages of a run have arrived, so its bronze write can start."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from lauter.functions.json_text import count_records
from lauter.plans.metadata import (
    page_block_index,
    split_plans_into_blocks,
    get_valid_plans,
)
from lauter.plans.pages import parse_if_successful
from lauter.sources.lake import Lake
from lauter.sources.scratch import disposable_scratch, materialize
from lauter.sources.stored_table import ChangeLog
from lauter.sources.tables import stream_table
from lauter.streaming.running import start_stateful, await_queries

_BLOCK_KEY_COLUMNS = ("run_id", "block")


def _block_progress_log(lake: Lake) -> ChangeLog:
    progress_schema = (
        "total_pages int, started_at timestamp, n_received int, received_at timestamp"
    )
    schema = f"run_id bigint, block bigint, {progress_schema}, batch_id bigint"
    return ChangeLog(lake, "run_progress", schema, _BLOCK_KEY_COLUMNS, rank="batch_id")


def _block_progress(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute the number of planned pages received and the latest arrival time for each block of a run's pages.

    State holds the plan and successful response timestamps per block, which avoids skew from very large runs.
    """
    planned = split_plans_into_blocks(get_valid_plans(runs)).select(
        *_BLOCK_KEY_COLUMNS, "total_pages", "started_at"
    )
    successful = attempts.where(
        (col("page") > 0) & parse_if_successful(count_records("body")).isNotNull()
    )
    arrivals = successful.select(
        "run_id",
        page_block_index().alias("block"),
        struct("page", "logged_at").alias("arrival"),
    )
    blocks = (
        planned.unionByName(arrivals, allowMissingColumns=True)
        .groupBy(*_BLOCK_KEY_COLUMNS)
        .agg(
            F.max("total_pages").alias("total_pages"),
            F.max("started_at").alias("started_at"),
            sort_array(collect_set("arrival")).alias("arrivals"),
        )
    )
    is_first_arrival = "NOT arrival.page <=> get(arrivals, n - 1).page"
    first_arrivals = f"filter(arrivals, (arrival, n) -> arrival.page <= total_pages AND {is_first_arrival})"
    return blocks.withColumn("firsts", expr(first_arrivals)).selectExpr(
        *planned.columns,
        "size(firsts) AS n_received",
        "array_max(firsts.logged_at) AS received_at",
    )


def track_runs(
    runs: DataFrame, attempts: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Track the progress of each valid run. Pages may arrive before their run, late or more than once.

    Each micro-batch reads and writes only the page blocks for which it has new data.
    """
    progress_log = _block_progress_log(lake)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        with disposable_scratch(lake.spark):
            # The batch must be computed exactly once to commit its state, even if its output was already written.
            progress_log.append(
                materialize(updates.withColumn("batch_id", lit(batch_id).cast("long"))),
                batch_id,
            )

    return start_stateful(
        _block_progress(runs, attempts), write_batch, lake, "track_runs", every
    )


def run_progress(lake: Lake) -> DataFrame:
    """Return planned and received page counts per run, with `ready_at` set once all pages have arrived."""
    ready_at = "CASE WHEN total_pages = 0 THEN started_at WHEN sum(n_received) = total_pages THEN max(received_at) END"
    runs = (
        _block_progress_log(lake)
        .read()
        .where("total_pages IS NOT NULL")
        .groupBy("run_id", "total_pages", "started_at")
    )
    return runs.agg(
        F.sum("n_received").alias("n_received"), expr(ready_at).alias("ready_at")
    ).drop("started_at")


def stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track incoming pages against each run's plan to determine when its bronze write can start.

    Returns one row per run with valid metadata. A page counts as received at its first successful response.
    """
    lake = Lake.scratch(spark)
    runs = stream_table(spark, data_dir, "load_runs")
    attempts = stream_table(spark, data_dir, "api_pages", spread=True)
    await_queries(track_runs(runs, attempts, lake))
    return run_progress(lake)
