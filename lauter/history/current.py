"""Current-state silver table with one row for every brewery ever listed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from lauter.history.snapshots import split_latest_snapshot
from lauter.operators.cleaning import clean
from lauter.sources.lake import Lake
from lauter.sources.stored_table import StoredTable
from lauter.sources.tables import read_table


def _current_table(lake: Lake) -> StoredTable:
    schema = f"{lake.spec.bronze_schema.toDDL()}, row_id bigint, first_seen date, last_seen date, listed boolean"
    return StoredTable(lake, "current", schema)


def merge_snapshots(snapshots: DataFrame, lake: Lake) -> None:
    """Upsert raw snapshot rows by id. `listed` flags the ids in the latest snapshot merged so far.

    Each stored row keeps its date and `row_id` and is only replaced by a later row. The merge is
    therefore idempotent and independent of how snapshots are ordered or batched.
    """
    table = _current_table(lake)
    fields = lake.spec.fields
    incoming_df = clean(snapshots, lake.spec).selectExpr(
        *fields, "row_id", "snapshot_date AS first_seen", "snapshot_date AS last_seen"
    )
    combined_df = incoming_df.unionByName(table.read().drop("listed"))
    # Null ids also produce one stored row, so a snapshot with only null ids still counts towards the latest date.
    latest_date = combined_df.agg(F.max("last_seen")).scalar()
    latest_row = max_by(struct(*fields, "row_id"), struct("last_seen", "row_id"))
    merged_df = combined_df.groupBy("id").agg(
        latest_row.alias("row"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    table.write(
        merged_df.select(
            "row.*",
            "first_seen",
            "last_seen",
            (col("last_seen") == latest_date).alias("listed"),
        )
    )


def current_listings(lake: Lake) -> DataFrame:
    """Return the latest silver values for each id, with `first_seen`, `last_seen` and the `listed` flag."""
    return _current_table(lake).read().where("id IS NOT NULL").drop("row_id")


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert snapshots into one current row per brewery, soft-deleting those no longer listed.

    Earlier snapshots are backfilled in a single merge, then the latest is merged as a regular daily load.
    """
    lake = Lake.scratch(spark)
    for batch_df in split_latest_snapshot(
        read_table(spark, data_dir, "brewery_snapshots")
    ):
        merge_snapshots(batch_df, lake)
    return current_listings(lake)
