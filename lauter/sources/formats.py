"""Readers and writers for the lake's file formats. Writers collect row counts during the write."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from lauter.session import scoped_settings
from lauter.sources.files import HadoopFiles

logger = logging.getLogger(__name__)

PARQUET_OPTIONS = {
    # Most fields have high cardinality. A small limit makes Parquet abandon dictionary encoding for them early.
    "parquet.dictionary.page.size": str(32 << 10),
    # Parquet has its own checksums, so skip Hadoop's .crc sidecar files on `file:` paths.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# By default, over 32 subdirectories trigger a listing job with one task each. That only pays off for many more.
_PARALLEL_LISTING_THRESHOLD = 256

_MIN_CLUSTERS = 512

# Hive conventions for partition directories: the placeholder for null and the characters to escape.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], None], **metrics: Column
) -> dict[str, Any]:
    """Run `write_fn` and return `n_rows` and the given metrics for the written rows, without a second pass."""
    observation = Observation()
    metric_cols = [
        metric.alias(name) for name, metric in {"n_rows": count("*"), **metrics}.items()
    ]
    write_fn(rows.observe(observation, *metric_cols))
    return observation.get


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines, failing on any malformed record.

    If `schema` is omitted it is inferred, which takes an extra pass and loses fields that are always null.
    """
    return spark.read.json(
        path, schema=schema, mode="FAILFAST", recursiveFileLookup=True
    )


def write_json(rows: DataFrame, path: str) -> int:
    """Overwrite a JSON Lines directory and return the number of rows written."""
    return write_with_metrics(rows, lambda df: df.write.json(path, mode="overwrite"))[
        "n_rows"
    ]


def overwrite_json_staged(rows: DataFrame, path: str) -> int:
    """Like `write_json`, but keep the existing data until the write completes, so `rows` may be derived from it.

    Spark only supports this through dynamic partition overwrite, so all rows go to one partition, `snapshot=current`.
    """

    def write(df: DataFrame) -> None:
        writer = df.withColumn("snapshot", lit("current")).write.partitionBy("snapshot")
        writer.option("partitionOverwriteMode", "dynamic").json(path, mode="overwrite")

    return write_with_metrics(rows, write)["n_rows"]


def list_data_files(rows: DataFrame, root: str) -> set[str]:
    """Return the input files of a scan of `root` as relative paths, reusing the scan's file listing."""
    depth = len(re.split("/+", root))
    return {
        "/".join(re.split("/+", unquote(file))[depth:]) for file in rows.inputFiles()
    }


def export_json(rows: DataFrame, path: str) -> int:
    """Overwrite a single JSON Lines file, keeping null fields. Runs as one task, so it is intended for summaries."""
    files = HadoopFiles(rows.sparkSession)
    with files.temporary_folder(path.rpartition("/")[0]) as temp_dir:
        metrics = write_with_metrics(
            rows.coalesce(1), lambda df: df.write.json(temp_dir, ignoreNullFields=False)
        )
        (part_file,) = files.matching(temp_dir, "part-")
        files.publish_file(part_file, path)
    return metrics["n_rows"]


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read a Parquet directory with an explicit schema, so planning opens no files and the directory may be empty."""
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": str(
            _PARALLEL_LISTING_THRESHOLD
        ),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    with scoped_settings(spark, listing_settings):
        return spark.read.schema(schema).options(**options).parquet(path)


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer configured with the shared `PARQUET_OPTIONS`."""
    return rows.write.format("parquet").options(**PARQUET_OPTIONS)


def write_parquet(rows: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Overwrite a Parquet directory and return `n_rows` and the given metrics for the written rows."""
    return write_with_metrics(
        rows, lambda df: parquet_writer(df).save(path, mode="overwrite"), **metrics
    )


def save_table(rows: DataFrame, name: str, path: str) -> DataFrame:
    """Create or replace the catalog table `name`, stored as Parquet at `path`, and return it."""
    rows.write.saveAsTable(name, format="parquet", mode="overwrite", path=path)
    return rows.sparkSession.table(name)


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, folder: str = ""
) -> DataFrame:
    """Read partitioned Parquet in the column order of `schema`. String partition values such as 007 stay strings.

    If `folder` is given (see `partition_folder`), only that directory is listed and read.
    """
    if not folder:
        return read_parquet(spark, path, schema).select(*schema.names)
    # Spark treats paths as globs, and this is the only glob character left unescaped in partition names.
    escaped_folder = folder.replace("}", r"\}")
    return read_parquet(
        spark, f"{path}/{escaped_folder}", schema, basePath=path
    ).select(*schema.names)


def cluster_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance rows by `keys` to reduce the number of files per key. Spark splits skewed keys across tasks.

    Splitting a skewed shuffle partition also splits the small keys in it, so start with many
    partitions and let AQE coalesce the small ones.
    """
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
        logger.warning(
            "adaptive execution is off, so rows are not clustered and each task writes a file for each key"
        )
    n_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_CLUSTERS
    )
    return rows.hint("rebalance", n_partitions, *keys)


def parallelize_small_writes(spark: SparkSession) -> AbstractContextManager:
    """Let small partitioned writes use every core, since their cost depends on file count rather than data size."""
    return scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )


def write_partitioned(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    *,
    keep_others: bool = False,
    max_file_rows: int = 0,
) -> int:
    """Overwrite partitioned Parquet and return the row count. The caller is expected to cluster `rows` first.

    Existing partitions that receive no rows are deleted unless `keep_others` is set (dynamic partition overwrite).
    """

    def write(df: DataFrame) -> None:
        parquet_writer(df).save(
            path,
            mode="overwrite",
            partitionBy=list(keys),
            partitionOverwriteMode="dynamic" if keep_others else "static",
            maxRecordsPerFile=max_file_rows,
        )

    with parallelize_small_writes(rows.sparkSession):
        return write_with_metrics(rows, write)["n_rows"]


def partition_folder(values: Mapping[str, str | None]) -> str:
    """Return the relative Hive-style directory path for the given partition values."""

    def escape(value: str | None) -> str:
        return (
            _ESCAPED_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            if value
            else _NULL_PARTITION
        )

    return "/".join(f"{key}={escape(value)}" for key, value in values.items())
