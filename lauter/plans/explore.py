"""Ad hoc analysis of a lake: SQL views over its layers, location lookups and notebook samples."""

from itertools import takewhile

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lauter.operators.cleaning import clean_value
from lauter.operators.sampling import sample_per_group
from lauter.plans.silver import create_lake_with_silver
from lauter.sources.formats import partition_folder
from lauter.sources.lake import Lake
from lauter.sources.tables import read_table

MAX_NOTEBOOK_ROWS = 1_000_000


def register_views(lake: Lake) -> list[str]:
    """Register each existing layer as a temp view, such as `silver_breweries`, and return the view names."""
    readers = {"bronze": lake.bronze, "silver": lake.silver, "gold": lake.gold}
    views = {
        f"{layer}_{lake.spec.name}": read()
        for layer, read in readers.items()
        if lake.has(layer)
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def listings_in(lake: Lake, **place: str) -> DataFrame:
    """Return the silver rows for a location, such as `country="New Zealand"`. Filter values are normalized first.

    Partition pruning limits the scan to that location's files. If leading partition keys are given, file
    listing is also limited to their directory, so a lookup does not slow down as the rest of the layer grows.
    """
    cleaned_cols = (
        clean_value(key, lit(raw_value), lake.spec).alias(key)
        for key, raw_value in place.items()
    )
    filters = lake.spark.range(1).select(*cleaned_cols).first().asDict()
    if lake.has("silver") and not lake.silver_is_streamed():
        partition_prefix = {
            key: filters[key]
            for key in takewhile(filters.get, lake.spec.partition_keys)
        }
        df = lake.silver(partition_folder(partition_prefix), missing_ok=True)
    else:
        df = lake.silver()
    for key, value in filters.items():
        df = df.where(col(key) == value)
    return df


def sample_countries(
    records: DataFrame, per_country: int = 100, seed: int = 0
) -> DataFrame:
    """Randomly sample up to `per_country` raw rows per silver country, adding the country's total row count."""
    labelled_df = records.select(
        clean_value("country", col("country")).alias("silver_country"), "*"
    )
    sample_df = sample_per_group(labelled_df, "silver_country", per_country, seed)
    return sample_df.select(
        "silver_country", col("group_rows").alias("country_rows"), *records.columns
    )


def collect_to_pandas(df: DataFrame, max_rows: int = MAX_NOTEBOOK_ROWS) -> pd.DataFrame:
    """Collect `df` to a pandas DataFrame. Raise `ValueError` rather than truncate if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if len(table) > max_rows:
        raise ValueError(f"more than {max_rows} rows; aggregate or sample them first")
    return table.to_pandas()


def explore_types_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct brewery types per state using Spark SQL.

    Builds silver from the records first. Returns one row per country and state, including nulls.
    """
    register_views(create_lake_with_silver(spark, data_dir))
    return spark.sql("""
        SELECT country, state, count(DISTINCT brewery_type) AS unique_types
        FROM silver_breweries
        GROUP BY country, state
        """)


def silver_location_lookup(
    spark: SparkSession,
    data_dir: str,
    country: str = "United Marches",
    state: str = "New Halvern",
) -> DataFrame:
    """Return all listings for one state without scanning other silver partitions.

    Builds silver from the records first. `country` and `state` may be raw, unnormalized values.
    """
    return listings_in(
        create_lake_with_silver(spark, data_dir), country=country, state=state
    ).drop("transformed_at")


def exploration_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a notebook-sized stratified sample that covers every country.

    Collects up to 100 raw rows per silver country to the driver. The sample is deterministic for a given seed.
    """
    sample_df = sample_countries(
        read_table(spark, data_dir, "brewery_records"), seed=seed
    )
    return spark.createDataFrame(
        pa.Table.from_pandas(collect_to_pandas(sample_df)), sample_df.schema
    )
