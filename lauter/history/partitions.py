"""Update partitioned silver from a new snapshot, by full overwrite or by rewriting only changed partitions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, zeroifnull

from lauter.functions.rows import fingerprint
from lauter.history.snapshots import SnapshotCalendar, get_last_two_snapshots
from lauter.operators.cleaning import clean, add_transformed_at
from lauter.operators.grouping import count_rows
from lauter.operators.joins import Lookup
from lauter.plans.silver import write_silver
from lauter.sources import formats
from lauter.sources.lake import Lake, resolve_run_time
from lauter.sources.scratch import materialize, scratch_path
from lauter.sources.tables import read_table


def replace_silver(
    records_df: DataFrame, lake: Lake, at: datetime | None = None
) -> DataFrame:
    """Overwrite all of silver and return each partition's row count before and after."""
    keys = lake.spec.partition_keys
    before_df = materialize(
        count_rows(lake.silver(missing_ok=True), keys, "rows_before")
    )
    write_silver(records_df, lake, at)
    counts_df = before_df.unionByName(
        count_rows(lake.silver(), keys, "rows_after"), allowMissingColumns=True
    )
    return counts_df.groupBy(*keys).agg(
        *(zeroifnull(F.sum(c)).alias(c) for c in ("rows_before", "rows_after"))
    )


def plan_partition_changes(
    snapshots: DataFrame, lake: Lake, calendar: SnapshotCalendar
) -> DataFrame:
    """Return the partitions each snapshot creates, rewrites or drops. The first is compared with stored silver.

    Partitions are compared by row count and sums of row digests. The sums are order-independent,
    detect duplicates and are partially aggregated within each task, so no individual rows are shuffled.
    """
    keys = lake.spec.partition_keys
    digest = fingerprint(lake.spec.fields)
    existing_df = lake.silver(missing_ok=True).drop("transformed_at")
    cleaned_df = clean(snapshots.select("snapshot_date", *lake.spec.fields), lake.spec)
    digest_sums = (
        F.sum(hash_col.cast("decimal(28, 0)")).alias(name)
        for name, hash_col in digest.items()
    )
    checksums_df = (
        cleaned_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*keys, "snapshot_date")
        .agg(struct(count("*").alias("n"), *digest_sums).alias("content"))
    )

    # Existing silver rows have a null snapshot date, so they sort before the first snapshot.
    transitions_df = calendar.timeline(checksums_df, keys, "content").selectExpr(
        *keys,
        "stack(2, snapshot_date, previous, content, gone_on, content, null) AS (day, old, new)",
    )
    return transitions_df.where("day IS NOT NULL AND NOT (old <=> new)").selectExpr(
        "day AS snapshot_date",
        *keys,
        "CASE WHEN old IS NULL THEN 'create' WHEN new IS NULL THEN 'drop' ELSE 'rewrite' END AS action",
        "zeroifnull(old.n) AS rows_before",
        "zeroifnull(new.n) AS rows_after",
    )


def sync_silver(
    snapshots: DataFrame, lake: Lake, at: datetime | None = None
) -> DataFrame:
    """Apply snapshots to silver in date order, updating only changed partitions, and return the changes.

    The last synced date is stored as a high-water mark, and older snapshots are skipped. The diff starts
    from silver's actual contents, so an interrupted job is safe to rerun. Dropped partitions are
    archived in the lake's `retired` folder.
    """
    lake.require_batch_silver()
    at = resolve_run_time(at)
    keys = lake.spec.partition_keys
    silver_path = lake.path("silver")
    if last_synced := lake.files.read_text(f"{silver_path}/_SYNCED"):
        snapshots = snapshots.where(
            col("snapshot_date") >= date.fromisoformat(last_synced)
        )
    calendar = SnapshotCalendar(snapshots)
    changes = Lookup.store(plan_partition_changes(snapshots, lake, calendar))
    staged_df = _stage_changed_rows(snapshots, changes, lake)
    totals_df = changes.rows.groupBy("snapshot_date").agg(
        F.sum("rows_after"), expr("count_if(action = 'drop')")
    )
    counts_by_date = {day: counts for day, *counts in totals_df.collect()}
    for day in calendar.dates:
        if day in counts_by_date or not lake.silver_is_finished():
            (n_rows, n_dropped), date_filter = (
                counts_by_date.get(day, (0, 0)),
                col("snapshot_date") == day,
            )
            batch_df = add_transformed_at(
                staged_df.where(date_filter).drop("snapshot_date"), at
            )
            with lake.changing_silver("sync"):
                if n_rows:
                    formats.write_partitioned(
                        formats.cluster_by(batch_df, keys),
                        silver_path,
                        keys,
                        keep_others=True,
                    )
                if n_dropped:
                    dropped = (
                        changes.rows.where(date_filter)
                        .where("action = 'drop'")
                        .select(*keys)
                        .toLocalIterator()
                    )
                    lake.retire(
                        "silver",
                        (
                            formats.partition_folder(partition.asDict())
                            for partition in dropped
                        ),
                    )
            lake.record_write(
                "silver",
                n_rows,
                batch_df.columns,
                at,
                snapshot_date=day,
                dropped_partitions=n_dropped,
            )
        lake.files.write_text(f"{silver_path}/_SYNCED", day.isoformat())
    return changes.rows


def _stage_changed_rows(snapshots: DataFrame, changes: Lookup, lake: Lake) -> DataFrame:
    """Stage the cleaned rows of all changed partitions in one scan, partitioned by date so daily reads are pruned."""
    cleaned_df = clean(snapshots.select(*lake.spec.fields, "snapshot_date"), lake.spec)
    changed_df = changes.join_to(
        cleaned_df, ["snapshot_date", *lake.spec.partition_keys], "left_semi"
    )
    path = scratch_path(lake.spark, "changed-places")
    formats.write_partitioned(changed_df, path, ["snapshot_date"])
    return formats.read_partitioned(lake.spark, path, cleaned_df.schema)


def silver_snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite silver with the latest snapshot, removing partitions that are no longer present.

    Silver is first built from the previous snapshot. Returns each partition's row count before and after.
    """
    lake = Lake.scratch(spark)
    previous_df, latest_df = get_last_two_snapshots(
        read_table(spark, data_dir, "brewery_snapshots")
    )
    write_silver(previous_df, lake)
    return replace_silver(latest_df, lake)


def silver_changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync silver with the daily snapshots by rewriting only the partitions that changed.

    Silver starts empty. Returns one row per snapshot and created, rewritten or dropped partition.
    """
    return sync_silver(
        read_table(spark, data_dir, "brewery_snapshots"), Lake.scratch(spark)
    )
