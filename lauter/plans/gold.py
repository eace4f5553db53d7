"""Gold layer: distinct type counts per country, published as a catalog table and a single JSON file."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lauter.operators.grouping import count_distinct_by
from lauter.plans.silver import create_lake_with_silver
from lauter.sources import formats
from lauter.sources.lake import Lake, WriteReport
from lauter.sources.scratch import materialize
from lauter.spec import BREWERIES, DatasetSpec


def aggregate_gold(silver_df: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Count distinct types per country. Values are compared as stored, so 'micro' and 'Micro' count separately."""
    return count_distinct_by(silver_df, spec.partition_keys[:1], spec.category)


def write_gold(
    summary_df: DataFrame, lake: Lake, at: datetime | None = None
) -> WriteReport:
    """Overwrite the gold table, then export it to JSON so that both outputs contain the same rows."""
    table_df = formats.save_table(
        summary_df, lake.spec.gold_table, lake.path("gold_table")
    )
    n_rows = formats.export_json(table_df, lake.path("gold"))
    return lake.record_write(
        "gold", n_rows, table_df.columns, at, table=lake.spec.gold_table
    )


def publish_gold(lake: Lake, at: datetime | None = None) -> WriteReport:
    """Recompute gold from silver. If silver is incomplete, raise an error and leave gold unchanged."""
    with lake.reading_finished_silver() as silver_df:
        summary_df = materialize(aggregate_gold(silver_df, lake.spec))
    return write_gold(summary_df, lake, at)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of distinct brewery types per country, as a table and as a file.

    Builds silver from the records first. Returns the published table, including a row for the null country.
    """
    lake = create_lake_with_silver(spark, data_dir)
    publish_gold(lake)
    return spark.table(lake.spec.gold_table)
