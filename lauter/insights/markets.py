"""Market comparisons across states and cities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from lauter.operators.cleaning import clean, count_by_cleaned_keys
from lauter.operators.joins import join_null_safe
from lauter.sources.scratch import materialize
from lauter.sources.tables import read_table
from lauter.spec import PLACE_COLUMNS


def compare_type_mix(records: DataFrame) -> DataFrame:
    """Compare state-level and country-level shares for every brewery type present in the country."""
    keys = ["country", "state", "brewery_type"]
    counts = materialize(
        count_by_cleaned_keys(records.where("brewery_type IS NOT NULL"), keys, "n")
    )

    def sum_counts(alias: str, *group_cols: str) -> DataFrame:
        return counts.groupBy(*group_cols).agg(F.sum("n").alias(alias))

    type_totals = join_null_safe(
        sum_counts("of_type", "country", "brewery_type"),
        sum_counts("in_country", "country"),
        ["country"],
    )
    state_types = join_null_safe(
        sum_counts("in_state", "country", "state"), type_totals, ["country"]
    )
    return (
        join_null_safe(state_types, counts, keys, "left")
        .fillna({"n": 0})
        .selectExpr(
            *keys,
            "n",
            "n / in_state AS state_share",
            "of_type / in_country AS country_share",
        )
    )


def rank_cities(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` cities in each state by distinct id count, breaking ties by city name."""
    # Apply this condition inside the aggregate: as a row filter, it would make Spark clean every location twice.
    has_full_location = " AND ".join(f"{key} IS NOT NULL" for key in PLACE_COLUMNS)
    city_counts = (
        clean(records.select(*PLACE_COLUMNS, "id"))
        .groupBy(*PLACE_COLUMNS)
        .agg(expr(f"count(DISTINCT if({has_full_location}, id, null)) AS n_breweries"))
        .where("n_breweries > 0")
    )
    rank = row_number().over(
        Window.partitionBy("country", "state").orderBy(desc("n_breweries"), "city")
    )
    return city_counts.select(
        *PLACE_COLUMNS, rank.alias("position"), "n_breweries"
    ).where(col("position") <= top_n)


def type_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which brewery types are over-represented or absent in each state, relative to its country.

    Returns one row per state and type present in its country. Records with a null type are excluded.
    """
    return compare_type_mix(read_table(spark, data_dir, "brewery_records"))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three cities with the most breweries in each state, to prioritize sales markets.

    Records with a null id or an incomplete location are excluded.
    """
    return rank_cities(read_table(spark, data_dir, "brewery_records"))
