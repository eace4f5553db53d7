"""Permissive load: write records with all required keys to bronze and quarantine the rest."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, map_keys, transform

from lauter.functions.json_text import missing_keys, parse_record_maps
from lauter.functions.rows import pushdown_barrier
from lauter.operators.grouping import latest_per_key_wide
from lauter.plans.bronze import write_bronze
from lauter.plans.pages import parse_if_successful
from lauter.sources import formats
from lauter.sources.lake import Lake, WriteReport, resolve_run_time
from lauter.sources.scratch import materialize
from lauter.sources.tables import PAGE_KEY_COLUMNS, read_table

_REJECTED_SCHEMA = (
    "run_id bigint, page int, pos int, id string, missing_keys string, json string"
)


def _validate_records(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each record's fields and `missing_keys`, plus its `json` if any key is missing."""
    parsed_df = pages.select(
        *PAGE_KEY_COLUMNS,
        "body",
        pushdown_barrier(parse_if_successful(parse_record_maps("body"))).alias(
            "records"
        ),
    )
    missing_keys_col = transform(
        "records",
        lambda record: array_join(missing_keys(map_keys(record), fields), ","),
    )
    record_json_col = expr(
        "if(array_max(lacking) = '', array(), from_json(body, 'array<string>'))"
    )
    records = (
        parsed_df.withColumn("lacking", missing_keys_col)
        .withColumn("texts", record_json_col)
        .selectExpr(
            *PAGE_KEY_COLUMNS,
            "posexplode(arrays_zip(records, lacking, texts)) AS (pos, one)",
        )
    )
    return records.selectExpr(
        *PAGE_KEY_COLUMNS,
        "pos",
        *(f"one.records['{field}'] AS `{field}`" for field in fields),
        "one.lacking AS missing_keys",
        "if(one.lacking = '', null, one.texts) AS json",
    )


def load_with_quarantine(
    attempts: DataFrame, lake: Lake, at: datetime | None = None
) -> list[WriteReport]:
    """Overwrite bronze and the quarantine.

    If a page's latest response is valid, each of its records is written to exactly one of the two.
    """
    at = resolve_run_time(at)
    fields = lake.spec.fields
    pages = latest_per_key_wide(
        attempts.select(*PAGE_KEY_COLUMNS, "response_id", "status", "body"),
        PAGE_KEY_COLUMNS,
        ["response_id"],
    )
    # Materialize before the two writes so that the bodies are parsed only once.
    validated_df = materialize(_validate_records(pages, fields))
    rejected_df = validated_df.where("json IS NOT NULL").select(
        *PAGE_KEY_COLUMNS, "pos", "id", "missing_keys", "json"
    )
    n_rejected = formats.write_json(rejected_df, lake.path("rejected_records"))
    return [
        lake.record_write("rejected_records", n_rejected, rejected_df.columns, at),
        write_bronze(validated_df.where("json IS NULL"), lake, at),
    ]


def rejected_records(lake: Lake) -> DataFrame:
    """Read the quarantined records with their page, position, missing keys and JSON."""
    return formats.read_json(
        lake.spark, lake.path("rejected_records"), _REJECTED_SCHEMA
    )


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records that have every required key, quarantining the rest so that they do not block the load.

    Returns one row per quarantined record, with its page, position and missing keys.
    """
    lake = Lake.scratch(spark)
    load_with_quarantine(read_table(spark, data_dir, "api_pages", spread=True), lake)
    return rejected_records(lake).drop("json")
