"""Parse each run's metadata response and plan its page requests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, map_keys, sequence, size, when

from lauter.functions.json_text import missing_keys, parse_strict
from lauter.functions.responses import page_count, is_success, to_int
from lauter.functions.rows import pushdown_barrier
from lauter.sources import formats
from lauter.sources.lake import Lake, WriteReport
from lauter.sources.tables import read_table

PAGING_KEYS = ("total", "page", "per_page")
PAGES_PER_BLOCK = 10_000

_PAGING_COLUMNS = (*PAGING_KEYS, "total_pages")
_STORED_SCHEMA = "run_id bigint, source_id bigint, total int, page int, per_page int, total_pages int"


def parse_metadata(runs: DataFrame) -> DataFrame:
    """Return each run's validation `outcome` and, if it is 'ok', its pagination fields. Supports streaming input."""
    body = col("body")
    parsed_df = runs.select(
        "run_id",
        "source_id",
        "started_at",
        is_success("meta_status").alias("answered"),
        pushdown_barrier(parse_strict("meta_body", "map<string, string>")).alias(
            "body"
        ),
    ).withColumns({key: to_int(body[key]) for key in PAGING_KEYS})
    outcome = (
        when(~col("answered"), "request_failed")
        .when(body.isNull(), "malformed")
        .when(size(missing_keys(map_keys(body), PAGING_KEYS)) > 0, "missing_key")
        .when(expr("total IS NULL OR page IS NULL OR per_page IS NULL"), "not_integer")
        .when(col("per_page") < 1, "bad_page_size")
        .otherwise("ok")
    )
    validated_df = parsed_df.withColumns(
        {"outcome": outcome, "total_pages": page_count(col("total"), col("per_page"))}
    )
    paging_exprs = (
        f"if(outcome = 'ok', {column}, null) AS {column}" for column in _PAGING_COLUMNS
    )
    return validated_df.selectExpr(
        "run_id", "source_id", "started_at", "outcome", *paging_exprs
    )


def get_valid_plans(runs: DataFrame) -> DataFrame:
    """Return the runs with valid metadata, along with their pagination fields."""
    return parse_metadata(runs).where("outcome = 'ok'").drop("outcome")


def write_plans(
    plans: DataFrame, lake: Lake, at: datetime | None = None
) -> WriteReport:
    """Overwrite the lake's metadata directory with the pagination fields of the valid runs."""
    output_df = plans.select("run_id", "source_id", *_PAGING_COLUMNS)
    return lake.record_write(
        "metadata",
        formats.write_json(output_df, lake.path("metadata")),
        output_df.columns,
        at,
    )


def read_plans(lake: Lake) -> DataFrame:
    """Read the plans most recently written by `write_plans`."""
    return formats.read_json(lake.spark, lake.path("metadata"), _STORED_SCHEMA)


def split_plans_into_blocks(plans: DataFrame) -> DataFrame:
    """Explode each plan into one row per `block` of pages, spanning `first_page` to `last_page`.

    Pages are generated, joined and grouped by block, so a very large run is not skewed onto one task. A plan
    with no pages gets one empty block. The `page` field of the metadata response is ignored.
    """
    last_block = f"greatest(total_pages - 1, 0) div {PAGES_PER_BLOCK}"
    blocks = plans.drop("page").selectExpr(
        "*", f"explode(sequence(0L, {last_block})) AS block"
    )
    return blocks.selectExpr(
        "*",
        f"block * {PAGES_PER_BLOCK} + 1 AS first_page",
        f"least((block + 1) * {PAGES_PER_BLOCK}, total_pages) AS last_page",
    )


def page_block_index() -> Column:
    """Return the block index for the `page` column, as numbered by `split_plans_into_blocks`."""
    return expr(f"(page - 1L) div {PAGES_PER_BLOCK}")


def plan_requests(plans: DataFrame) -> DataFrame:
    """Return one row per planned page, with its expected record count."""
    blocks = split_plans_into_blocks(plans.where("total_pages > 0")).repartition(
        "run_id", "block"
    )
    return blocks.withColumn(
        "n", explode(sequence("first_page", "last_page"))
    ).selectExpr(
        "source_id",
        "run_id",
        "int(n) AS page",
        "per_page",
        "int(least(per_page, total - (n - 1) * per_page)) AS expected_records",
    )


def join_pages_to_plans(plans: DataFrame, pages: DataFrame) -> DataFrame:
    """Left join each plan's blocks to the `(run_id, page)` rows in their page range.

    Blocks with no matching pages get nulls. Pages outside every plan are dropped.
    """
    pages_with_block = pages.withColumn("page_block", page_block_index())
    join_condition = expr(
        "run_id = page_run_id AND block = page_block AND page BETWEEN first_page AND last_page"
    )
    joined_df = split_plans_into_blocks(plans).join(
        pages_with_block.withColumnRenamed("run_id", "page_run_id"),
        join_condition,
        "left",
    )
    return joined_df.drop("page_run_id", "page_block")


def metadata_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's pagination metadata and write the valid plans.

    Returns one row per run. `outcome` is 'ok' or the first validation error. Only 'ok' runs have pagination values.
    """
    runs = read_table(spark, data_dir, "load_runs")
    validated_df = parse_metadata(runs).drop("started_at")
    write_plans(validated_df.where("outcome = 'ok'"), Lake.scratch(spark))
    return validated_df


def page_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every run with valid metadata into its page requests.

    Returns one row per run and page. Only a run's last page may expect fewer records than the page size.
    """
    return plan_requests(
        get_valid_plans(read_table(spark, data_dir, "load_runs"))
    ).drop("source_id")
