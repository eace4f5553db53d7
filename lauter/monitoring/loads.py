"""Load quality checks: records dropped or duplicated when a source changes mid-load, and stale sources."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    posexplode_outer,
    struct,
    unix_micros,
    when,
)

from lauter.functions.json_text import parse_records
from lauter.operators.grouping import count_rows
from lauter.operators.joins import Lookup
from lauter.plans.metadata import join_pages_to_plans, get_valid_plans
from lauter.plans.pages import parse_if_successful, get_latest_responses
from lauter.plans.runs import audit_runs
from lauter.sources.paged import ReplaySource
from lauter.sources.scratch import materialize
from lauter.sources.tables import read_table


def _ids_by_page(attempts: DataFrame) -> DataFrame:
    """Return the record `ids` of each page whose latest response is successful and parseable."""
    return get_latest_responses(
        attempts, ids=parse_if_successful(parse_records("body", ["id"])["id"])
    ).where("ids IS NOT NULL")


def reconcile(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compare expected counts with the actual counts from planned pages, for each run with valid metadata."""
    return (
        join_pages_to_plans(get_valid_plans(runs), _ids_by_page(attempts))
        .select("*", posexplode_outer("ids").alias("pos", "id"))
        .groupBy("run_id", "source_id", "total", "total_pages")
        .agg(
            expr("count(page) FILTER (WHERE pos IS NULL OR pos = 0) AS n_good_pages"),
            count("pos").alias("n_records"),
            count_distinct("id").alias("n_ids"),
        )
        .withColumn(
            "balanced",
            expr("n_good_pages = total_pages AND n_records = total AND n_ids = total"),
        )
    )


def find_cross_page_duplicates(attempts: DataFrame) -> DataFrame:
    """Find ids that appear on more than one page of the same run."""
    ids = (
        _ids_by_page(attempts)
        .select("run_id", "page", explode("ids").alias("id"))
        .where("id IS NOT NULL")
    )
    return (
        count_rows(ids, ["run_id", "id", "page"], "n_records")
        .groupBy("run_id", "id")
        .agg(
            count("*").alias("n_pages"),
            F.sum("n_records").alias("n_records"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .where("n_pages > 1")
    )


def compute_freshness(run_audits: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return each source's currently loaded run and its lag in runs and hours.

    A refresh silently retains a failing source's previous data, so this report surfaces those sources.
    Hours are measured up to `now`, which defaults to the start of the latest run across all sources.
    """
    as_of_micros = (
        unix_micros(lit(now))
        if now
        else lit(run_audits.agg(unix_micros(F.max("started_at"))).first()[0])
    )
    last_complete = F.max(when(isnull("stage"), struct("started_at", "run_id")))
    loaded_runs = Lookup.store(
        run_audits.groupBy("source_id").agg(
            last_complete["run_id"].alias("loaded_run_id"),
            last_complete["started_at"].alias("loaded_at"),
        )
    )
    return (
        loaded_runs.join_to(run_audits, ["source_id"])
        .groupBy(*loaded_runs.rows.columns)
        .agg(
            expr(
                "count_if(loaded_at IS NULL OR (started_at, run_id) > (loaded_at, loaded_run_id)) AS runs_behind"
            ),
            ((as_of_micros - unix_micros("loaded_at")) / 3.6e9).alias("hours_behind"),
        )
    )


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Report the age of each source's loaded data and the number of runs that have failed since.

    Returns one row per source. Age is measured up to `now` or the latest run across all sources, so a
    source with no recent runs also shows lag. It is null if the source has never completed a run.
    """
    return compute_freshness(
        materialize(audit_runs(ReplaySource(spark, data_dir))), now
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's expected and actual record counts to detect missing or extra records.

    Returns one row per run with valid metadata. A run is `balanced` if all pages were received and
    contain exactly `total` records, all with distinct ids.
    """
    attempts = read_table(spark, data_dir, "api_pages", spread=True)
    return reconcile(read_table(spark, data_dir, "load_runs"), attempts)


def ids_repeated_across_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records served on several pages of a run, the sign of a source that changed while it was read.

    One row per run and id. Only each page's last response counts, so a retry is no repeat.
    """
    return find_cross_page_duplicates(
        read_table(spark, data_dir, "api_pages", spread=True)
    )
