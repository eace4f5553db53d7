"""Shared helpers for corpus operators: input tables, document keys and materialization.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Either may be null or duplicated,
so results are joined back on a composite key of the id and a hash of the text.

Every join on a potentially skewed key has materialized tables or plain scans on both sides. This plan
shape lets adaptive query execution split a skewed partition across many tasks.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from lauter.session import scoped_settings
from lauter.sources.scratch import materialize_measured
from lauter.sources.tables import repartition_if_small

DOC_KEY = ("doc_id", "text_hash")

STEP_SPARK_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text lengths vary too much for a row limit to bound the batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A finished step's shuffle files are never reread, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = True
) -> DataFrame:
    """Read `<name>.parquet`. With `spread`, repartition the table if it is too small to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    table = spark.read.parquet(path)
    return repartition_if_small(table, path) if spread else table


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def key_columns() -> list[Column]:
    """Return the expressions that derive `DOC_KEY` from a document's id and text."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and `text`, with null text replaced by the empty string."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `docs` with `results`, which must have at most one row per `DOC_KEY`.

    Result columns are null for unmatched rows and replace input columns of the same name.
    """
    doc_hash_col = temp_column_name()
    result_id_col = temp_column_name()
    result_hash_col = temp_column_name()
    results = results.withColumnsRenamed(
        {"doc_id": result_id_col, "text_hash": result_hash_col}
    )
    hashed_docs = docs.withColumn(doc_hash_col, xxhash64(text_or_empty())).drop(
        *results.columns
    )
    join_condition = col("doc_id").eqNullSafe(col(result_id_col)) & (
        col(doc_hash_col) == col(result_hash_col)
    )
    return hashed_docs.join(results, join_condition, "left").drop(
        doc_hash_col, result_id_col, result_hash_col
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Compute `rows` once into the shared folder. Returns them with `n_rows` and the given aggregates."""
    with scoped_settings(df.sparkSession, STEP_SPARK_CONF):
        return materialize_measured(df, **metrics)


def store(df: DataFrame) -> DataFrame:
    """Compute `rows` once into the shared folder, where they survive the loss of any executor."""
    return materialize_with_metrics(df)[0]


@contextmanager
def shipped[**P, R](
    spark: SparkSession, function: Callable[P, R]
) -> Iterator[Callable[P, R]]:
    """Broadcast a function that holds a model of bounded size, and yield a wrapper for tasks to call.

    Spark would otherwise keep the executors' copies of the function until garbage collection. The
    broadcast is destroyed when the context exits.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(function))
    try:
        yield lambda *args: cloudpickle.loads(broadcast.value)(*args)
    finally:
        broadcast.destroy()
