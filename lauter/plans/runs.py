"""Validate runs and report the first failing stage: health, contract, metadata or pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from lauter.functions.json_text import count_records
from lauter.plans.gate import gate_runs
from lauter.plans.metadata import join_pages_to_plans, parse_metadata, plan_requests
from lauter.plans.pages import parse_if_successful, get_latest_responses
from lauter.sources.paged import PagedSource, ReplaySource
from lauter.sources.scratch import materialize
from lauter.sources.tables import PAGE_KEY_COLUMNS
from lauter.spec import RECORD_FIELDS


def prevalidate_runs(
    source: PagedSource, *, gated: bool, required: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Validate runs before fetching any pages, returning their pagination fields and failed `stage`, if any."""
    runs = parse_metadata(source.runs())
    if gated:
        runs = gate_runs(runs, source.probes(), required)
    gate_stage = "stage" if gated else "null"
    return runs.withColumn(
        "stage", expr(f"coalesce({gate_stage}, if(outcome = 'ok', null, 'metadata'))")
    )


def _summarize_failed_pages(plans: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the failed page count and first failed page for each run with page failures.

    A planned page fails if it has no response or its latest response is invalid.
    """
    valid_pages = get_latest_responses(
        attempts, n_records=parse_if_successful(count_records("body"))
    ).where("n_records IS NOT NULL")
    blocks = (
        join_pages_to_plans(plans, valid_pages.select(*PAGE_KEY_COLUMNS))
        .groupBy("run_id", "block", "first_page", "last_page")
        .agg(collect_list("page").alias("delivered"))
        .withColumn("n_failed", expr("last_page - first_page + 1 - size(delivered)"))
    )
    # If an incomplete block has n valid pages, its first missing page must be among the first n + 1.
    first_missing_page = expr(
        "array_min(array_except(sequence(first_page, first_page + size(delivered)), delivered))"
    )
    return (
        blocks.where("n_failed > 0")
        .groupBy("run_id")
        .agg(
            F.sum("n_failed").alias("n_failed_pages"),
            F.min(first_missing_page).cast("int").alias("first_failed_page"),
        )
    )


def evaluate_runs(
    prevalidated_runs: DataFrame, plans: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return each run's failed `stage` (null if complete), with failed page details for the 'pages' stage.

    `plans` covers the runs that passed prevalidation, and `attempts` holds the responses to their page requests.
    """
    return prevalidated_runs.join(
        _summarize_failed_pages(plans, attempts), "run_id", "left"
    ).selectExpr(
        "run_id",
        "source_id",
        "started_at",
        "total",
        "per_page",
        "total_pages",
        "if(n_failed_pages IS NULL, stage, 'pages') AS stage",
        "n_failed_pages",
        "first_failed_page",
    )


def filter_failed_runs(run_results: DataFrame) -> DataFrame:
    """Return the failed runs for alerting."""
    failed_runs = run_results.where("stage IS NOT NULL")
    return failed_runs.select(
        "run_id", "source_id", "stage", "n_failed_pages", "first_failed_page"
    )


def audit_runs(source: PagedSource) -> DataFrame:
    """Evaluate every run as a gated load would, without writing any layer."""
    prevalidated_runs = materialize(prevalidate_runs(source, gated=True))
    plans = prevalidated_runs.where("stage IS NULL")
    return evaluate_runs(prevalidated_runs, plans, source.fetch(plan_requests(plans)))


def failed_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs that need an alert, with the failed stage and the first failed page.

    Returns one row per failed run. The page columns are populated only for the 'pages' stage.
    """
    return filter_failed_runs(audit_runs(ReplaySource(spark, data_dir)))
