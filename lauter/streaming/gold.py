"""Republish gold whenever silver changes.

A new snapshot can also delete rows, which a streaming aggregation cannot handle. Micro-batches therefore
only signal that a write has completed, and gold is recomputed from the stored snapshot.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from lauter.history.snapshots import split_latest_snapshot
from lauter.operators.cleaning import clean, add_transformed_at
from lauter.plans.gold import publish_gold, aggregate_gold, write_gold
from lauter.plans.silver import write_silver
from lauter.sources import formats
from lauter.sources.lake import Lake, IncompleteSilverError
from lauter.sources.scratch import disposable_scratch
from lauter.sources.tables import read_table, create_small_df, stream_table
from lauter.streaming.running import start, start_appending, await_queries


def follow_silver(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Republish gold when the lake's journal shows that a batch job has finished writing silver.

    If another job is already writing silver, the refresh is deferred until that job's journal entry arrives.
    """

    def republish(journal_entries: DataFrame, _: int) -> None:
        if journal_entries.count():
            with suppress(IncompleteSilverError), disposable_scratch(lake.spark):
                publish_gold(lake)

    silver_writes = lake.spark.readStream.text(f"{lake.path('journal')}/silver-*.json")
    return start(
        silver_writes.writeStream.foreachBatch(republish), lake, "follow_silver", every
    )


def land_snapshots(
    rows: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Clean incoming snapshot rows and append them exactly once to the silver snapshots, partitioned by date."""
    cleaned = add_transformed_at(
        clean(rows.select(*lake.spec.fields, "snapshot_date"), lake.spec)
    )
    return start_appending(
        cleaned, lake, "snapshots", ["snapshot_date"], "land_snapshots", every
    )


def follow_snapshots(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Republish gold when `land_snapshots` appends to the latest snapshot or starts a newer one."""
    path = lake.path("snapshots")
    schema = lake.spec.silver_schema.add("snapshot_date", DateType())

    def republish(batch: DataFrame, _: int) -> None:
        (max_date,) = batch.agg(F.max("snapshot_date")).first()
        if max_date is None:
            return
        snapshots = formats.read_partitioned(lake.spark, path, schema)
        if snapshots.where(col("snapshot_date") > max_date).isEmpty():
            summary = aggregate_gold(
                snapshots.where(col("snapshot_date") == max_date), lake.spec
            )
            write_gold(summary.withColumn("snapshot_date", lit(max_date)), lake)

    snapshot_dates = (
        lake.spark.readStream.schema(schema).parquet(path).select("snapshot_date")
    )
    return start(
        snapshot_dates.writeStream.foreachBatch(republish),
        lake,
        "follow_snapshots",
        every,
    )


def gold_refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish gold whenever the latest silver snapshot receives rows, rather than on a schedule.

    Returns the last published gold table. Late-arriving rows for older snapshots do not affect it.
    """
    lake = Lake.scratch(spark)
    await_queries(
        land_snapshots(stream_table(spark, data_dir, "brewery_snapshots"), lake)
    )
    await_queries(follow_snapshots(lake))
    if not lake.has("gold"):
        return create_small_df(
            spark, [], "country string, unique_types bigint, snapshot_date date"
        )
    return lake.gold()


def gold_after_silver_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish gold after each batch overwrite of silver, so countries removed from silver are removed from gold.

    Silver is first written with all earlier snapshots, then with only the latest. Returns the gold JSON export.
    """
    lake = Lake.scratch(spark)
    for rows in split_latest_snapshot(read_table(spark, data_dir, "brewery_snapshots")):
        write_silver(rows, lake)
        await_queries(follow_silver(lake))
    return formats.read_json(spark, lake.path("gold"), lake.gold().schema)
