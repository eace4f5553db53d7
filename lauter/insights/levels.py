"""Drill-down aggregates at the country, state and city levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

from lauter.operators.cleaning import clean, count_by_cleaned_keys
from lauter.operators.grouping import rollup_by_level
from lauter.operators.joins import join_null_safe
from lauter.sources import formats
from lauter.sources.lake import Lake
from lauter.sources.tables import read_table
from lauter.spec import PLACE_COLUMNS

# 2**14 registers give a standard error of 0.8%, in at most 8 kB per sketch.
SKETCH_PRECISION = 14

_SKETCH_SCHEMA = "snapshot_date date, country string, state string, city string, n_rows bigint, ids binary"


def count_types_by_level(records: DataFrame) -> DataFrame:
    """Count listings per type at each level, rolling up pre-aggregated city counts instead of raw rows."""
    city_counts = count_by_cleaned_keys(records, [*PLACE_COLUMNS, "brewery_type"])
    return rollup_by_level(
        city_counts, PLACE_COLUMNS, F.sum("n_rows").alias("n"), also_by=["brewery_type"]
    )


def count_distinct_by_level(records: DataFrame) -> DataFrame:
    """Compute exact distinct counts of types and ids at each level.

    The counts are aggregated separately: in a single aggregation, Spark would expand every row once per count.
    """
    city_types = count_by_cleaned_keys(records, [*PLACE_COLUMNS, "brewery_type"])
    type_counts = rollup_by_level(
        city_types, PLACE_COLUMNS, count_distinct("brewery_type").alias("unique_types")
    )
    id_counts = rollup_by_level(
        clean(records.select(*PLACE_COLUMNS, "id")),
        PLACE_COLUMNS,
        count_distinct("id").alias("n_ids"),
    )
    return join_null_safe(type_counts, id_counts, ["level", *PLACE_COLUMNS])


def store_id_sketches(snapshots: DataFrame, lake: Lake) -> None:
    """Write a row count and a HyperLogLog sketch of ids per date and city, preserving other date partitions."""
    # Hash the ids first: sketches ignore the empty string, which is a valid id.
    hashed_id = when(isnotnull("id"), xxhash64("id"))
    daily_sketches = (
        clean(snapshots.select("snapshot_date", *PLACE_COLUMNS, "id"))
        .groupBy("snapshot_date", *PLACE_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(hashed_id, SKETCH_PRECISION).alias("ids"),
        )
    )
    by_date = formats.cluster_by(daily_sketches, ["snapshot_date"])
    formats.write_partitioned(
        by_date, lake.path("id_sketches"), ["snapshot_date"], keep_others=True
    )


def estimate_ids_by_level(lake: Lake) -> DataFrame:
    """Estimate the all-time distinct id count at each level by merging the stored daily sketches."""
    sketches = formats.read_parquet(
        lake.spark, lake.path("id_sketches"), _SKETCH_SCHEMA
    )
    estimate = hll_sketch_estimate(hll_union_agg("ids"))
    return rollup_by_level(
        sketches,
        PLACE_COLUMNS,
        F.sum("n_rows").alias("n_rows"),
        estimate.alias("approx_ids"),
    )


def type_counts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by type for every country, state and city.

    Returns one row per `level`, location and type. At each level, the counts sum to the total record count.
    """
    return count_types_by_level(read_table(spark, data_dir, "brewery_records"))


def unique_types_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct types and distinct breweries for every country, state and city.

    Returns one row per `level` and location. Distinct counts are not additive, so dashboards need them per level.
    """
    return count_distinct_by_level(read_table(spark, data_dir, "brewery_records"))


def approx_breweries_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's all-time brewery count from daily sketches, which avoid rescanning old snapshots.

    Returns one row per `level` and location. `n_rows` is exact, and `approx_ids` is usually within 2%.
    """
    lake = Lake.scratch(spark)
    store_id_sketches(read_table(spark, data_dir, "brewery_snapshots"), lake)
    return estimate_ids_by_level(lake)
