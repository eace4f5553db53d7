"""Required-key validation for every record, whereas the gate checks only a probe's first record.

Keys are checked on the raw JSON: once the schema is applied, a missing key is indistinguishable
from a null value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    isnull,
    size,
    transform,
    when,
)

from lauter.functions.json_text import extra_keys, missing_keys, record_keys
from lauter.operators.grouping import count_rows
from lauter.plans.pages import parse_if_successful, get_latest_responses
from lauter.sources.tables import read_table
from lauter.spec import RECORD_FIELDS


def check_runs(
    attempts: DataFrame, required_keys: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Count each run's records with missing keys, and report whether its first record alone would have passed."""
    has_missing_key = transform(
        record_keys("body"), lambda keys: size(missing_keys(keys, required_keys)) > 0
    )
    pages = get_latest_responses(
        attempts, lacks_key=parse_if_successful(has_missing_key)
    )
    run_stats = pages.groupBy("run_id").agg(
        count("*").alias("n_pages"),
        count_if(isnull("lacks_key")).alias("n_bad_pages"),
        expr("zeroifnull(sum(array_size(lacks_key))) AS n_records"),
        expr(
            "zeroifnull(sum(array_size(array_remove(lacks_key, false)))) AS n_violations"
        ),
        expr(
            "min_by(get(lacks_key, 0), if(array_size(lacks_key) > 0, page, null)) AS first_lacks_key"
        ),
    )
    result_cols = {
        "passed": expr("n_records > 0 AND n_violations = 0 AND n_bad_pages = 0"),
        "first_record_passed": expr("first_lacks_key IS FALSE"),
    }
    return run_stats.withColumns(result_cols).drop("first_lacks_key")


def key_drift(
    runs: DataFrame, attempts: DataFrame, required_keys: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return each source's missing and extra keys, with record and run counts and first and last seen times."""

    def get_drifted_keys(keys: Column) -> Column:
        return concat(
            missing_keys(keys, required_keys), extra_keys(keys, required_keys)
        )

    pages = get_latest_responses(
        attempts,
        fields=parse_if_successful(
            flatten(transform(record_keys("body"), get_drifted_keys))
        ),
    )
    counts_by_run = count_rows(
        pages.select("run_id", explode("fields").alias("field")), ["run_id", "field"]
    )
    return (
        counts_by_run.join(runs, "run_id")
        .groupBy("source_id", "field")
        .agg(
            when(col("field").isin(*required_keys), "missing")
            .otherwise("extra")
            .alias("drift"),
            F.sum("n_rows").alias("n_records"),
            count("*").alias("n_runs"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )


def contract_check_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate required keys on every record to find violations that the gate's single-record check misses.

    Returns one row per run. `passed` is true if the run has records, no missing keys and no invalid pages.
    """
    return check_runs(read_table(spark, data_dir, "api_pages", spread=True))


def contract_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the keys each source has dropped or added, and when the change first appeared.

    Returns one row per source and key, with `drift` set to 'missing' or 'extra'. A null-valued key counts as present.
    """
    attempts = read_table(spark, data_dir, "api_pages", spread=True)
    return key_drift(read_table(spark, data_dir, "load_runs"), attempts)
