"""Deduplicate and validate page responses, and extract their records.

A response is valid if it has a success status and its body is a JSON array containing only objects. Bodies
make up nearly all of a log's size, so they are summarized before any shuffle. When every field is needed,
only the bodies of pages with multiple responses are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count_distinct,
    expr,
    isnull,
    max_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from lauter.functions.json_text import count_records, parse_records
from lauter.functions.responses import is_success
from lauter.operators.grouping import latest_per_key, latest_per_key_wide
from lauter.plans.metadata import plan_requests, get_valid_plans
from lauter.sources.paged import PagedSource, ReplaySource
from lauter.sources.scratch import materialize_measured
from lauter.sources.tables import PAGE_KEY_COLUMNS, read_table
from lauter.spec import RECORD_FIELDS


class PageError(RuntimeError):
    """Raised when a strict scan or load cannot read a planned page."""

    def __init__(
        self,
        run_id: int,
        page: int,
        outcome: str,
        status: int | None,
        error: str | None,
    ) -> None:
        super().__init__(
            f"page {page} of run {run_id} failed: {outcome} (status {status}, error {error})"
        )
        self.run_id = run_id
        self.page = page


def parse_if_successful(parse_expr: Column) -> Column:
    """Evaluate `parse_expr`, a strict parse of `body`, only on a success status. Null means an invalid response."""
    return when(is_success(), parse_expr)


def get_latest_responses(attempts: DataFrame, **summaries: Column) -> DataFrame:
    """Return the `response_id` and the given summary columns for each page's latest attempt."""
    summary_cols = (summary.alias(name) for name, summary in summaries.items())
    return latest_per_key(
        attempts.select(*PAGE_KEY_COLUMNS, "response_id", *summary_cols),
        PAGE_KEY_COLUMNS,
        ["response_id"],
    )


def unpack_records(
    responses: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Explode each valid `body` into one row per record, with its `pos` and fields. Invalid bodies yield no rows."""
    passthrough_cols = [column for column in responses.columns if column != "body"]
    records = responses.select(
        *passthrough_cols,
        posexplode(parse_records("body", fields)).alias("pos", "record"),
    )
    return records.select(*passthrough_cols, "pos", "record.*")


def scan_pages(source: PagedSource, *, strict: bool = False) -> DataFrame:
    """Fetch every planned page of every valid run and return the outcomes.

    Failed pages are returned as rows. With `strict`, the first failure raises `PageError` instead.
    """
    requests = plan_requests(get_valid_plans(source.runs()))
    pages = evaluate_pages(requests, source.fetch(requests))
    return require_all_ok(pages) if strict else pages


def evaluate_pages(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the `outcome` of the latest attempt for each requested page."""
    response_summary = struct(
        "status", "error", parse_if_successful(count_records("body")).alias("n_records")
    )
    latest_responses = (
        attempts.select(
            *PAGE_KEY_COLUMNS, "response_id", response_summary.alias("answer")
        )
        .groupBy(*PAGE_KEY_COLUMNS)
        .agg(
            count_distinct("response_id").alias("n_attempts"),
            max_by("answer", "response_id").alias("last"),
        )
        .select(*PAGE_KEY_COLUMNS, "n_attempts", "last.*")
    )
    outcome = (
        when(isnull("n_attempts"), "no_response")
        .when(isnull("status"), "transport_error")
        .when(~is_success(), "http_error")
        .when(isnull("n_records"), "bad_body")
        .otherwise("ok")
    )
    return requests.join(latest_responses, list(PAGE_KEY_COLUMNS), "left").select(
        *PAGE_KEY_COLUMNS,
        zeroifnull("n_attempts").alias("n_attempts"),
        "status",
        "error",
        outcome.alias("outcome"),
        "n_records",
    )


def require_all_ok(pages: DataFrame) -> DataFrame:
    """Materialize and return the evaluated pages, or raise `PageError` for the first failed page."""
    first_failure = expr(
        "min(if(outcome != 'ok', struct(run_id, page, outcome, status, error), null))"
    )
    materialized_df, metrics = materialize_measured(pages, first_failure=first_failure)
    if metrics["first_failure"]:
        raise PageError(*metrics["first_failure"])
    return materialized_df


def paged_source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the runs page by page, reporting failures as rows instead of raising.

    Returns one row per planned page with the outcome of its latest attempt: 'ok', 'no_response',
    'transport_error', 'http_error' or 'bad_body'.
    """
    return scan_pages(ReplaySource(spark, data_dir))


def flatten_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid response into records, keeping the page and position for lineage.

    Returns one row per record of each distinct response, including responses superseded by a later attempt.
    """
    successful_responses = read_table(spark, data_dir, "api_pages", spread=True).where(
        is_success()
    )
    return unpack_records(
        latest_per_key_wide(
            successful_responses.select("response_id", *PAGE_KEY_COLUMNS, "body"),
            ["response_id"],
            PAGE_KEY_COLUMNS,
        )
    )
