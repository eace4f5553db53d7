"""Source availability and latency metrics. Duplicate log rows are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, every, isnull, percentile_approx

from lauter.functions.dates import format_yyyymmdd, utc_date
from lauter.functions.responses import is_success
from lauter.operators.streaks import find_failure_streaks
from lauter.sources.tables import read_table

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def daily_health(probes: DataFrame) -> DataFrame:
    """Count total, failed and unanswered probes per source and UTC day."""
    return (
        probes.select(
            "probe_id", "source_id", utc_date("probed_at").alias("day"), "status"
        )
        .distinct()
        .groupBy("source_id", "day")
        .agg(
            format_yyyymmdd("day").alias("check_date"),
            count("*").alias("n_probes"),
            count_if(~is_success()).alias("n_failed"),
            count_if(isnull("status")).alias("n_unanswered"),
            every(is_success()).alias("healthy"),
        )
        .drop("day")
    )


def find_outages(probes: DataFrame) -> DataFrame:
    """Return one row per source and streak of failed probes. `recovered_at` is null for an ongoing outage."""
    events = probes.select("source_id", "probed_at", "probe_id", ~is_success()).toDF(
        "key", "at", "id", "failed"
    )
    return find_failure_streaks(events.distinct()).selectExpr(
        "key AS source_id",
        "id AS first_probe_id",
        "at AS started_at",
        "last_failed_at",
        "ended_at AS recovered_at",
        "n_failed AS n_probes",
    )


def daily_latency(attempts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Aggregate latency by UTC day and request outcome. Percentiles are approximated with a mergeable sketch."""
    latencies = attempts.where("elapsed_ms IS NOT NULL").select(
        "response_id",
        utc_date("requested_at").alias("day"),
        (~is_success()).alias("failed"),
        "elapsed_ms",
    )
    quantiles = percentile_approx(
        "elapsed_ms", list(LATENCY_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        latencies.distinct()
        .groupBy("day", "failed")
        .agg(
            count("*").alias("n"),
            F.max("elapsed_ms").alias("max_ms"),
            *(quantiles[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)),
        )
    )


def source_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily availability per source to identify flaky sources.

    Returns one row per source and UTC day with at least one probe. A day is `healthy` if no probe failed.
    """
    return daily_health(read_table(spark, data_dir, "api_probes"))


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive failed probes into outages so that each outage raises a single alert.

    Returns one row per outage, spanning from its first failed probe to the next successful probe.
    """
    return find_outages(read_table(spark, data_dir, "api_probes"))


def approx_page_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily page latency percentiles for tuning timeouts and parallelism.

    Returns one row per UTC day and request outcome (failed or successful). The count and maximum are exact.
    """
    return daily_latency(read_table(spark, data_dir, "api_pages"))
