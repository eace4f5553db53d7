"""Trends in gold metrics across snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lag, struct

from lauter.history.snapshots import SnapshotCalendar
from lauter.operators.cleaning import count_by_cleaned_keys
from lauter.sources.tables import read_table


def daily_trend(snapshots: DataFrame) -> DataFrame:
    """Return zero-filled row and distinct type counts per country and snapshot date, with their deltas."""
    counts_df = count_by_cleaned_keys(
        snapshots, ["country", "snapshot_date", "brewery_type"]
    )
    metrics_df = counts_df.groupBy("country", "snapshot_date").agg(
        struct(
            F.sum("n_rows").alias("n_breweries"),
            count("brewery_type").alias("unique_types"),
        ).alias("figures")
    )
    # A country has at most one entry per date.
    metrics_by_date = expr(
        "map_from_entries(collect_list((snapshot_date, figures))) AS by_date"
    )
    countries_df = metrics_df.groupBy("country").agg(metrics_by_date)
    filled_df = countries_df.withColumn(
        "snapshot_date", explode(SnapshotCalendar(snapshots).array)
    ).selectExpr(
        "snapshot_date",
        "country",
        "zeroifnull(by_date[snapshot_date].n_breweries) AS n_breweries",
        "zeroifnull(by_date[snapshot_date].unique_types) AS unique_types",
    )
    window = Window.partitionBy("country").orderBy("snapshot_date")
    deltas = {"breweries_change": "n_breweries", "types_change": "unique_types"}
    return filled_df.withColumns(
        {
            name: col(metric) - lag(metric).over(window)
            for name, metric in deltas.items()
        }
    )


def gold_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily brewery and distinct type counts per country to detect sudden drops.

    Returns one row per snapshot and country, including snapshots where the country is absent.
    """
    return daily_trend(read_table(spark, data_dir, "brewery_snapshots"))
