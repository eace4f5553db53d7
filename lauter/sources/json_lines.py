"""Ingestion of externally written bronze JSON Lines files, which may contain malformed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
)

from lauter.functions.json_text import parse_record, json_value_types
from lauter.functions.rows import pushdown_barrier
from lauter.sources.lake import Lake
from lauter.sources.tables import read_table, create_small_df
from lauter.spec import RECORD_FIELDS


def land_lines(lines: DataFrame, path: str) -> None:
    """Append the `line` column to a directory as text files."""
    lines.select("line").write.mode("append").text(path)


def parse_lines(lines: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Parse each non-blank `line` into the given fields. Supports batch and streaming DataFrames.

    A line that is not a single well-formed JSON object yields null fields, with its raw text in `corrupt_line`.
    """
    record = pushdown_barrier(parse_record("line", fields))
    parsed = lines.where("trim(line) != ''").select("line", record.alias("record"))
    return parsed.selectExpr(
        "record.*", "if(record IS NULL, line, null) AS corrupt_line"
    )


def scan_json_lines(
    spark: SparkSession, path: str, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Read a directory of JSON Lines files and parse them with `parse_lines`."""
    return parse_lines(spark.read.text(path, lineSep="\n").toDF("line"), fields)


def infer_fields(
    lines: DataFrame, declared: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return the line count, null count and JSON types of every key that is declared or occurs in a valid `line`."""
    observed = lines.select(inline(json_value_types("line")), lit(1).alias("n"))
    expected = create_small_df(
        lines.sparkSession,
        [(key, None, 0) for key in declared],
        "key string, kind string, n int",
    )
    return (
        observed.unionByName(expected)
        .groupBy(col("key").alias("field"))
        .agg(
            col("key").isin(*declared).alias("declared"),
            F.sum("n").alias("n_lines"),
            expr("sum(if(kind IS NULL, n, 0))").alias("n_null"),
            array_join(sort_array(collect_set("kind")), ",").alias("kinds"),
        )
    )


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze files with the declared schema, retaining malformed lines instead of failing on them.

    The lines are landed as files first. Returns one row per non-blank line.
    """
    path = Lake.scratch(spark).path("bronze")
    land_lines(read_table(spark, data_dir, "bronze_lines"), path)
    return scan_json_lines(spark, path)


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields observed in the bronze lines with the declared fields to detect schema drift.

    Returns one row per case-sensitive top-level key. A declared field that never occurs has an `n_lines` of 0.
    """
    return infer_fields(read_table(spark, data_dir, "bronze_lines", spread=True))
