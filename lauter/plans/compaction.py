"""Compaction of small files in the silver layer into fewer files of bounded size."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, pmod, xxhash64

from lauter.operators.grouping import count_rows
from lauter.operators.joins import Lookup, join_null_safe
from lauter.sources import formats
from lauter.sources.lake import Lake, WriteReport

MAX_FILE_ROWS = 50_000
FILES_PER_SHARD = 2

_JOB = "compaction"


def compact_silver(
    lake: Lake, max_file_rows: int = MAX_FILE_ROWS, at: datetime | None = None
) -> WriteReport:
    """Compact each silver partition to at most twice its minimum file count, without changing any rows.

    Only partitions with too many or oversized files are rewritten. They are staged next to the layer and
    swapped in once all are complete. The old files move to the lake's `retired` directory, where they
    stay until the lake's owner expires them. The report counts the rewritten rows.
    """
    keys = lake.spec.partition_keys
    staging_path = f"{lake.path('silver')}.compacted"
    lake.require_batch_silver()
    if lake.silver_mark() == _JOB:
        # Finish an earlier compaction that was interrupted mid-swap.
        _swap_in_staged_partitions(staging_path, lake)

    with lake.reading_finished_silver() as silver:
        max_files = f"{FILES_PER_SHARD} * ceil(n_rows / {max_file_rows})"
        in_bounds = f"max_file_rows <= {max_file_rows} AND n_files <= {max_files}"
        partitions = Lookup.store(
            _get_partition_file_stats(silver, keys).where(f"NOT ({in_bounds})")
        )
        if not partitions.n_rows:
            return lake.record_write("silver", 0, silver.columns, at, n_partitions=0)
        shards = _shard_partitions(
            silver, partitions, keys, max_file_rows * FILES_PER_SHARD
        )
        n_written = formats.write_partitioned(
            shards, staging_path, keys, max_file_rows=max_file_rows
        )

    if n_written != (n_expected := partitions.rows.agg(F.sum("n_rows")).first()[0]):
        raise RuntimeError(
            f"compaction wrote {n_written} of {n_expected} rows; silver was left as it is"
        )
    retired_path = _swap_in_staged_partitions(staging_path, lake)
    return lake.record_write(
        "silver",
        n_written,
        silver.columns,
        at,
        n_partitions=partitions.n_rows,
        retired=retired_path,
    )


def _swap_in_staged_partitions(staging_path: str, lake: Lake) -> str:
    """Swap in each partition still in `staging_path`, and return the path the old directories were moved to."""
    staged_df = formats.read_partitioned(
        lake.spark, staging_path, lake.spec.silver_schema
    )
    partition_dirs = {
        file.rpartition("/")[0]
        for file in formats.list_data_files(staged_df, staging_path)
    }
    with lake.changing_silver(_JOB):
        retired_path = lake.retire("silver", partition_dirs)
        lake.files.move_all(partition_dirs, staging_path, lake.path("silver"))
    return retired_path


def _get_partition_file_stats(silver: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return each partition's row count, file count and maximum rows per file. Only file footers are read."""
    rows_per_file = count_rows(silver, [*keys, col("_metadata.file_name")], "file_rows")
    return rows_per_file.groupBy(*keys).agg(
        F.sum("file_rows").alias("n_rows"),
        count("*").alias("n_files"),
        F.max("file_rows").alias("max_file_rows"),
    )


def _shard_partitions(
    silver: DataFrame, partitions: Lookup, keys: tuple[str, ...], rows_per_shard: int
) -> DataFrame:
    """Split each partition into as few shards as its size allows, by hashing each row's file path and row index."""
    hashed_df = silver.withColumn(
        "position", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    shard = pmod("position", ceil(col("n_rows") / rows_per_shard))
    return (
        partitions.join_to(hashed_df, keys)
        .repartition(*keys, shard)
        .select(*silver.columns)
    )


def describe_file_layout(lake: Lake) -> DataFrame:
    """Return each silver partition's row, distinct ID and file counts, and its maximum rows per file."""
    keys = lake.spec.partition_keys
    silver = lake.silver()
    layout = _get_partition_file_stats(silver, keys)
    id_counts = silver.groupBy(*keys).agg(count_distinct("id").alias("n_ids"))
    return join_null_safe(layout, id_counts, keys).select(
        *keys, "n_rows", "n_ids", "n_files", "max_file_rows"
    )
