"""End-to-end refresh pipelines, each running from the source to its final layer in one call."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lauter.operators.grouping import count_rows
from lauter.operators.joins import join_null_safe
from lauter.plans.bronze import LoadReport, load_bronze, write_bronze
from lauter.plans.gold import publish_gold
from lauter.plans.silver import write_silver
from lauter.sources.lake import Lake, WriteReport, resolve_run_time
from lauter.sources.paged import PagedSource, ReplaySource
from lauter.sources.tables import read_table, create_small_df


def load_silver(
    source: PagedSource,
    lake: Lake,
    at: datetime | None = None,
    *,
    gated: bool = False,
    strict: bool = False
) -> LoadReport:
    """Load bronze from the source and, if bronze was written, rebuild silver from its files."""
    at = resolve_run_time(at)
    report = load_bronze(source, lake, at, gated=gated, strict=strict)
    if "bronze" not in report.writes:
        return report
    return replace(
        report,
        writes={**report.writes, "silver": write_silver(lake.bronze(), lake, at)},
    )


def refresh(
    source: PagedSource, lake: Lake, at: datetime | None = None, *, strict: bool = False
) -> LoadReport:
    """Run the daily job: gate every source, load bronze, rebuild silver and publish gold.

    A failed source keeps its existing data. If all sources fail, the three layers are left unchanged. With
    `strict`, any source failure is raised and also leaves the layers unchanged.
    """
    at = resolve_run_time(at)
    report = load_silver(source, lake, at, gated=True, strict=strict)
    if "silver" not in report.writes:
        return report
    return replace(report, writes={**report.writes, "gold": publish_gold(lake, at)})


def write_layers(
    records: DataFrame, lake: Lake, at: datetime | None = None
) -> list[WriteReport]:
    """Overwrite bronze with the given records, then rebuild silver and gold."""
    at = resolve_run_time(at)
    return [
        write_bronze(records, lake, at),
        write_silver(lake.bronze(), lake, at),
        publish_gold(lake, at),
    ]


def describe_writes(lake: Lake, writes: Iterable[WriteReport]) -> DataFrame:
    """Return a lake's latest write reports as a DataFrame, with each layer's partition count."""

    def count_partitions(report: WriteReport) -> int:
        return (
            lake.silver().select(*lake.spec.partition_keys).distinct().count()
            if report.layer == "silver"
            else 0
        )

    return create_small_df(
        lake.spark,
        [
            (
                w.layer,
                w.num_records,
                w.output_path,
                ",".join(w.columns),
                count_partitions(w),
                w.written_at,
            )
            for w in writes
        ],
        "layer string, num_records bigint, output_path string,"
        " column_names string, n_partitions bigint, written_at timestamp",
    )


def raw_to_silver(
    spark: SparkSession, data_dir: str, at: datetime | None = None
) -> DataFrame:
    """Run the main pipeline: read the pagination metadata, fetch all pages, then write bronze and silver.

    Skips the source gate. Returns the stored silver layer, with one row per loaded record.
    """
    lake = Lake.scratch(spark)
    load_silver(ReplaySource(spark, data_dir), lake, at)
    return lake.silver()


def gated_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job, loading only runs whose source passed the gate.

    Returns gold joined with the silver row count for each country.
    """
    lake = Lake.scratch(spark)
    refresh(ReplaySource(spark, data_dir), lake)
    return join_null_safe(
        lake.gold(), count_rows(lake.silver(), ["country"], "n_records"), ["country"]
    )


def layer_write_report(
    spark: SparkSession, data_dir: str, at: datetime | None = None
) -> DataFrame:
    """Write the records to all three layers and report write metrics for a quick check of the run.

    Returns one row per layer with its row count, path, columns, partition count and write timestamp.
    """
    lake = Lake.scratch(spark)
    return describe_writes(
        lake, write_layers(read_table(spark, data_dir, "brewery_records"), lake, at)
    )
