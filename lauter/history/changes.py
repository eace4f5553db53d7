"""Reconstruct from raw snapshots the change history that full reloads discard.

Windows are partitioned by id over deduplicated rows, so each has at most one row per date.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lead,
    when,
)

from lauter.functions.rows import differing_fields
from lauter.history.snapshots import SnapshotCalendar, deduplicate_snapshots
from lauter.sources import formats
from lauter.sources.lake import Lake
from lauter.sources.tables import read_table
from lauter.spec import RECORD_FIELDS


def change_feed(snapshots: DataFrame) -> DataFrame:
    """Return the ids added, removed or changed in each snapshot after the first, with the changed fields."""
    calendar = SnapshotCalendar(snapshots)
    diff_df = calendar.timeline(
        deduplicate_snapshots(snapshots), ["id"], "record"
    ).select(
        "id",
        "snapshot_date",
        "gone_on",
        (isnull("previous") & calendar.before(col("snapshot_date")).isNotNull()).alias(
            "added"
        ),
        when(
            isnotnull("previous"), differing_fields("previous", "record", RECORD_FIELDS)
        ).alias("fields"),
    )
    events_df = diff_df.selectExpr(
        "id",
        """stack(2,
            snapshot_date, CASE WHEN added THEN 'added' WHEN fields != '' THEN 'changed' END, fields,
            gone_on, if(gone_on IS NULL, null, 'removed'), null
        ) AS (snapshot_date, change, changed_fields)""",
    )
    return events_df.where("change IS NOT NULL").select(
        "snapshot_date", "id", "change", "changed_fields"
    )


def version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per id and continuous unchanged period, with `valid_to` exclusive."""
    id_window = Window.partitionBy("id").orderBy("snapshot_date")
    # Only the first row of a version and the last row before a gap affect the validity interval.
    boundaries_df = (
        SnapshotCalendar(snapshots)
        .timeline(deduplicate_snapshots(snapshots), ["id"], "record")
        .withColumn("starts", expr("NOT (record <=> previous)"))
        .where("starts OR gone_on IS NOT NULL")
        .drop("previous")
    )
    next_boundary = lead(expr("if(starts, snapshot_date, gone_on)")).over(id_window)
    versions_df = boundaries_df.withColumns(
        {
            "version": count_if("starts").over(id_window).cast("int"),
            "valid_to": coalesce("gone_on", next_boundary),
        }
    )
    return versions_df.where("starts").selectExpr(
        "record.*", "version", "snapshot_date AS valid_from", "valid_to"
    )


def store_version_history(snapshots: DataFrame, lake: Lake) -> DataFrame:
    """Create or replace the version history table in the catalog and return it."""
    return formats.save_table(
        version_history(snapshots), f"{lake.spec.name}_versions", lake.path("versions")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added, removed and changed breweries from the daily snapshots.

    Returns one row per snapshot and id that differs from the previous snapshot. Raw field values are compared.
    """
    return change_feed(read_table(spark, data_dir, "brewery_snapshots"))


def brewery_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the SCD Type 2 history of every brewery for point-in-time queries.

    Returns one row per version, read back from the stored table. `valid_to` is null for current versions.
    """
    return store_version_history(
        read_table(spark, data_dir, "brewery_snapshots"), Lake.scratch(spark)
    )
