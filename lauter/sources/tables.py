"""Schemas and readers for the input tables, stored as `<name>.parquet` files or directories in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.sources.files import HadoopFiles
from lauter.spec import RECORD_FIELDS

FILES_PER_BATCH = 10_000
PAGE_KEY_COLUMNS = ("run_id", "page")

_SMALL_TABLE_TASKS = 16
_RECORD_SCHEMA = ", ".join(f"{field} string" for field in RECORD_FIELDS)
_RESPONSE_SCHEMA = (
    "elapsed_ms int, status int, body string, error string, logged_at timestamp"
)

SCHEMAS = {
    "brewery_records": _RECORD_SCHEMA,
    "brewery_snapshots": f"row_id bigint, snapshot_date date, arrived_at timestamp, {_RECORD_SCHEMA}",
    "bronze_lines": "line_id bigint, file_name string, landed_at timestamp, line string",
    "load_runs": (
        "run_id bigint, source_id bigint, started_at timestamp,"
        " meta_status int, meta_body string, meta_error string"
    ),
    "api_pages": f"response_id bigint, run_id bigint, page int, requested_at timestamp, {_RESPONSE_SCHEMA}",
    "api_probes": f"probe_id bigint, source_id bigint, run_id bigint, probed_at timestamp, {_RESPONSE_SCHEMA}",
    "repair_rules": "rule_id bigint, column_name string, stage string, find_text string, replace_text string",
}


def column_names(name: str) -> list[str]:
    """Return the column names of an input table, in schema order."""
    return [column.split()[0] for column in SCHEMAS[name].split(",")]


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set `spread` for expensive per-row work such as parsing. A table too small to keep the cores busy
    is then repartitioned evenly across them; larger tables are not shuffled.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_if_small(df, path) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table as a file stream. See `read_table` for `spread`."""
    # A plain path must be a directory, but a glob pattern can also match a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    stream = (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(pattern)
    )
    return (
        repartition_if_small(stream, f"{data_dir}/{name}.parquet") if spread else stream
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` across all cores if its source files at `path` provide too little parallelism."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df
        if HadoopFiles(spark).can_occupy(path, min(n_cores // 2, _SMALL_TABLE_TASKS))
        else df.repartition(n_cores)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
