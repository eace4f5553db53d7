"""Pre-load gate: a source is loaded only if it passes the health check and returns every required key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, max_by, when

from lauter.functions.dates import format_yyyymmdd, utc_date
from lauter.functions.json_text import first_record_keys, missing_keys
from lauter.functions.responses import is_success
from lauter.operators.grouping import latest_per_key
from lauter.sources.tables import read_table
from lauter.spec import RECORD_FIELDS


def evaluate_probes(
    probes: DataFrame, required: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Run the health and contract checks on each row of a probe log.

    `missing_keys` lists the required keys absent from the first record, and is null if there is no record
    to inspect. Extra keys and null values do not fail a probe.
    """
    is_healthy = is_success()
    missing_keys_col = array_join(
        missing_keys(first_record_keys(col("body")), required), ","
    )
    checked_df = probes.select(
        "probe_id",
        "source_id",
        "run_id",
        is_healthy.alias("healthy"),
        when(is_healthy, format_yyyymmdd(utc_date("probed_at"))).alias("check_date"),
        when(is_healthy, missing_keys_col).alias("missing_keys"),
    )
    return checked_df.withColumn("passed", col("missing_keys").eqNullSafe(""))


def gate_runs(
    runs: DataFrame, probes: DataFrame, required: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Add `stage`: the check that the run's latest probe failed ('health' or 'contract'), or null if it passed.

    A run with no probes fails at 'health'.
    """
    latest_probes = (
        evaluate_probes(probes.where("run_id IS NOT NULL"), required)
        .groupBy("run_id")
        .agg(
            *(
                max_by(column, "probe_id").alias(column)
                for column in ("healthy", "passed")
            )
        )
    )
    stage = expr(
        "CASE WHEN passed THEN null WHEN healthy THEN 'contract' ELSE 'health' END"
    )
    return runs.join(latest_probes, "run_id", "left").select(
        *runs.columns, stage.alias("stage")
    )


def check_sources(
    probes: DataFrame, required: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Evaluate each source's latest probe as a standalone check, without loading any data."""
    return evaluate_probes(
        latest_per_key(probes, ["source_id"], ["probed_at", "probe_id"]), required
    )


def source_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for each probe whether its source was reachable and returned every required key.

    Returns one row per probe, with duplicate log entries removed. `passed` indicates whether a load may proceed.
    """
    return evaluate_probes(
        read_table(spark, data_dir, "api_probes", spread=True)
    ).distinct()
