"""Streaming ingestion of page responses into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode
from pyspark.sql.streaming import StreamingQuery

from lauter.functions.json_text import parse_records
from lauter.functions.rows import pushdown_barrier
from lauter.operators.grouping import latest_per_key
from lauter.plans.pages import parse_if_successful
from lauter.sources.lake import Lake
from lauter.sources.stored_table import ChangeLog
from lauter.sources.tables import PAGE_KEY_COLUMNS, stream_table
from lauter.streaming.running import start, await_queries


def _latest_pages_log(lake: Lake) -> ChangeLog:
    """Return the bronze change log. It has one row per page, so a shorter or empty retry replaces the entire page."""
    schema = f"run_id bigint, page int, response_id bigint, records array<{lake.spec.bronze_schema.simpleString()}>"
    return ChangeLog(lake, "bronze_pages", schema, PAGE_KEY_COLUMNS, rank="response_id")


def land_pages(
    attempts: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert each page's latest successful response into bronze, handling late and duplicate responses."""
    pages_log = _latest_pages_log(lake)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        pages_log.append(
            latest_per_key(batch, PAGE_KEY_COLUMNS, ["response_id"]), batch_id
        )

    records = pushdown_barrier(
        parse_if_successful(parse_records("body", lake.spec.fields))
    )
    successful = attempts.select(
        *PAGE_KEY_COLUMNS, "response_id", records.alias("records")
    ).where("records IS NOT NULL")
    return start(
        successful.writeStream.foreachBatch(upsert_batch), lake, "land_pages", every
    )


def landed_records(lake: Lake) -> DataFrame:
    """Read the records written by `land_pages`, with their page key, position and response ID."""
    records = (
        _latest_pages_log(lake)
        .read()
        .select(
            *PAGE_KEY_COLUMNS,
            posexplode("records").alias("pos", "record"),
            "response_id",
        )
    )
    return records.select(*PAGE_KEY_COLUMNS, "pos", "response_id", "record.*")


def stream_pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pages into bronze, deduplicating across retries, redeliveries and restarts.

    Returns one row per record in each page's latest successful response, read back from bronze.
    """
    lake = Lake.scratch(spark)
    await_queries(
        land_pages(stream_table(spark, data_dir, "api_pages", spread=True), lake)
    )
    return landed_records(lake)
