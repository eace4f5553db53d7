"""Bronze ingestion: load each source's latest complete run as JSON Lines with a fixed schema.

Each line also stores its source and run IDs, in lineage fields that are not part of the read schema.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, every, isnotnull, zeroifnull

from lauter.functions.responses import is_success
from lauter.operators.grouping import latest_per_key, latest_per_key_wide
from lauter.operators.joins import Lookup
from lauter.plans.metadata import plan_requests, write_plans, read_plans
from lauter.plans.pages import evaluate_pages, require_all_ok, unpack_records
from lauter.plans.runs import filter_failed_runs, evaluate_runs, prevalidate_runs
from lauter.sources import formats
from lauter.sources.lake import Lake, WriteReport, resolve_run_time
from lauter.sources.paged import PagedSource, ReplaySource
from lauter.sources.scratch import materialize, materialize_measured
from lauter.sources.tables import PAGE_KEY_COLUMNS

logger = logging.getLogger(__name__)

_LINEAGE_COLUMNS = {"source_id": "_source_id", "run_id": "_run_id"}


class RunError(RuntimeError):
    """Raised by a strict load when a run failed before any of its pages were requested."""


@dataclass(frozen=True)
class LoadReport:
    """The result of a load: writes by layer, the number of sources with a complete run, and the rejected runs."""

    writes: dict[str, WriteReport]
    n_loaded_sources: int
    failed_runs: DataFrame
    n_failed_runs: int


def write_bronze(
    records: DataFrame, lake: Lake, at: datetime | None = None, **details: object
) -> WriteReport:
    """Overwrite bronze with `records`, keeping only the fields declared in the spec."""
    return _overwrite_bronze(records.select(*lake.spec.fields), lake, at, **details)


def _overwrite_bronze(
    lines: DataFrame, lake: Lake, at: datetime | None, **details: object
) -> WriteReport:
    path = lake.path("bronze")
    old_files = (
        formats.list_data_files(lake.bronze(), path) if lake.has("bronze") else set()
    )
    n_rows = formats.overwrite_json_staged(lines, path)
    # Old files remain only if the new data is empty, or if another job wrote them.
    lake.retire("bronze", old_files)
    return lake.record_write("bronze", n_rows, list(lake.spec.fields), at, **details)


def read_bronze_with_lineage(lake: Lake) -> DataFrame:
    """Read bronze with each record's `source_id` and `run_id`, which are null unless it was loaded from a source."""
    schema = ", ".join(
        [
            *(f"{key} bigint" for key in _LINEAGE_COLUMNS.values()),
            lake.spec.bronze_schema.toDDL(),
        ]
    )
    return formats.read_json(lake.spark, lake.path("bronze"), schema).toDF(
        *_LINEAGE_COLUMNS, *lake.spec.fields
    )


def load_bronze(
    source: PagedSource,
    lake: Lake,
    at: datetime | None = None,
    *,
    gated: bool = False,
    strict: bool = False,
) -> LoadReport:
    """Overwrite the metadata and bronze directories from the source. One failed page rejects its whole run.

    With `gated`, a run must pass validation before its pages are requested, and a source without a
    complete run keeps its previously loaded records. If no run is complete, existing bronze data is
    left unchanged and the report has no bronze write. With `strict`, any failed run leaves bronze
    unchanged and raises a `PageError` with its first failed page number, or a `RunError` if no page failed.
    """
    at = resolve_run_time(at)
    prevalidated_runs = prevalidate_runs(source, gated=gated, required=lake.spec.fields)
    if gated:
        prevalidated_runs = materialize(prevalidated_runs)
    writes = {
        "metadata": write_plans(prevalidated_runs.where("stage IS NULL"), lake, at)
    }
    plans = read_plans(lake)
    attempts = source.fetch(plan_requests(plans))
    run_results, n_failed = _write_run_results(
        evaluate_runs(prevalidated_runs, plans, attempts), lake
    )
    if strict and n_failed:
        _raise_first_failure(run_results, attempts)

    latest_runs, pagination_metrics = _latest_complete_runs(run_results)
    if latest_runs.n_rows or not lake.has("bronze"):
        pages = _get_page_bodies(latest_runs, attempts, source.stops_at_success)
        records = unpack_records(
            pages.select(*_LINEAGE_COLUMNS, "body"), lake.spec.fields
        ).drop("pos")
        if gated and n_failed and lake.has("bronze"):
            records = records.unionByName(
                _read_records_of_failed_sources(run_results, lake)
            )
        writes["bronze"] = _overwrite_bronze(
            records.withColumnsRenamed(_LINEAGE_COLUMNS), lake, at, **pagination_metrics
        )
    return LoadReport(
        writes, latest_runs.n_rows, filter_failed_runs(run_results), n_failed
    )


def read_last_failed_runs(lake: Lake) -> DataFrame:
    """Read the runs rejected by the most recent load, with their failed stages and pages."""
    return filter_failed_runs(lake.spark.read.parquet(lake.path("run_verdicts")))


def _write_run_results(run_results: DataFrame, lake: Lake) -> tuple[DataFrame, int]:
    path = lake.path("run_verdicts")
    metrics = formats.write_parquet(run_results, path, n_failed=count("stage"))
    logger.info(
        "rejected %d of %d runs; %s names the stages and pages",
        metrics["n_failed"],
        metrics["n_rows"],
        path,
    )
    return (
        formats.read_parquet(lake.spark, path, run_results.schema),
        metrics["n_failed"],
    )


def _raise_first_failure(run_results: DataFrame, attempts: DataFrame) -> None:
    failed_pages = run_results.where("stage = 'pages'").selectExpr(
        "run_id", "first_failed_page AS page"
    )
    require_all_ok(evaluate_pages(failed_pages, attempts))
    run = filter_failed_runs(run_results).orderBy("run_id").first()
    raise RunError(
        f"run {run.run_id} of source {run.source_id} failed at the stage '{run.stage}'"
    )


def _latest_complete_runs(run_results: DataFrame) -> tuple[Lookup, dict[str, object]]:
    """Return each source's latest complete run, and their combined pagination metrics for the bronze report."""
    latest_runs, metrics = materialize_measured(
        latest_per_key(
            run_results.where("stage IS NULL"), ["source_id"], ["started_at", "run_id"]
        ),
        announced_records=zeroifnull(F.sum("total")),
        total_pages=zeroifnull(F.sum("total_pages")),
        min_per_page=F.min("per_page"),
        max_per_page=F.max("per_page"),
    )
    n_sources = metrics.pop("n_rows")
    return Lookup(
        latest_runs.select("run_id", "source_id", "total_pages"), n_sources
    ), {"n_sources": n_sources, **metrics}


def _get_page_bodies(
    complete_runs: Lookup, attempts: DataFrame, stops_at_success: bool
) -> DataFrame:
    """Return the latest response `body` for each planned page of the runs, with its `source_id`."""
    planned_attempts = complete_runs.join_to(attempts, ["run_id"]).where(
        "page BETWEEN 1 AND total_pages"
    )
    if stops_at_success:
        return planned_attempts.where(is_success())
    return latest_per_key_wide(
        planned_attempts.select("source_id", *PAGE_KEY_COLUMNS, "response_id", "body"),
        PAGE_KEY_COLUMNS,
        ["response_id"],
    )


def _read_records_of_failed_sources(run_results: DataFrame, lake: Lake) -> DataFrame:
    """Read the existing bronze records of sources whose runs all failed."""
    sources = run_results.groupBy("source_id").agg(
        every(isnotnull("stage")).alias("stalled")
    )
    return Lookup.store(sources.where("stalled")).join_to(
        read_bronze_with_lineage(lake), ["source_id"], "left_semi"
    )


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each source's latest complete run into bronze, so that partial extracts are never ingested.

    Returns one row per record, read back from bronze. Duplicates returned by a source are preserved.
    """
    lake = Lake.scratch(spark)
    load_bronze(ReplaySource(spark, data_dir), lake)
    return lake.bronze()
