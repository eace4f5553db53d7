"""Data profiling for raw bronze fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, when

from lauter.functions.geo import coordinate_status
from lauter.functions.text import is_ascii
from lauter.operators.cleaning import count_by_cleaned_keys
from lauter.operators.grouping import count_rows, unpivot_fields
from lauter.sources.tables import read_table, create_small_df
from lauter.spec import RECORD_FIELDS


def profile_fields(
    records: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Compute completeness, exact cardinality and maximum length per field, with one scan and one large shuffle."""
    counts = count_rows(unpivot_fields(records, fields), ["field", "value"], "n")
    # Add zero counts so that an empty table still yields a row for each field.
    zero_counts = create_small_df(
        records.sparkSession,
        [(field, None, 0) for field in fields],
        counts.schema.toDDL(),
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("field")
        .agg(
            F.sum("n").alias("n_rows"),
            expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            expr("sum(if(trim(value) = '', n, 0)) AS n_blank"),
            F.sum(when(~is_ascii("value"), col("n")).otherwise(0)).alias("n_non_ascii"),
            count("value").alias("n_distinct"),
            F.max(length("value")).alias("max_length"),
        )
    )


def count_coordinate_validity(records: DataFrame) -> DataFrame:
    """Count rows by silver country and coordinate validation status."""
    status = coordinate_status(col("latitude"), col("longitude"))
    return count_by_cleaned_keys(
        records.select("country", status.alias("verdict")), ["country", "verdict"]
    )


def bronze_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field to show which are reliable enough for downstream use.

    Returns one row per field with its null, blank, non-ASCII and distinct counts, and its maximum length.
    """
    return profile_fields(read_table(spark, data_dir, "brewery_records"))


def coordinate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid coordinates and each type of validation failure per country.

    Returns one row per silver country and `verdict`; see `lauter.functions.geo.coordinate_status`.
    """
    return count_coordinate_validity(read_table(spark, data_dir, "brewery_records"))
