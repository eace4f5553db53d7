"""Silver layer: every bronze row, cleaned and timestamped, stored as Parquet partitioned by location."""

from datetime import datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from lauter.operators.cleaning import clean, add_transformed_at
from lauter.plans.bronze import write_bronze
from lauter.sources import formats
from lauter.sources.lake import Lake, WriteReport, resolve_run_time
from lauter.sources.tables import read_table
from lauter.spec import BREWERIES, DatasetSpec


def transform_to_silver(
    records: DataFrame, spec: DatasetSpec = BREWERIES, at: datetime | None = None
) -> DataFrame:
    """Clean and timestamp raw records, in batch or streaming mode. No rows are filtered or deduplicated."""
    return add_transformed_at(clean(records.select(*spec.fields), spec), at)


def write_silver(
    records: DataFrame, lake: Lake, at: datetime | None = None
) -> WriteReport:
    """Transform raw records and overwrite the whole silver layer. The report uses the same timestamp as the rows.

    Existing data is kept until all new files are complete, so a failed write loses no data. Partitions that
    are absent from the new data are moved to the lake's `retired` directory.
    """
    lake.require_batch_silver()
    lake.files.require_unicode_names(lake.path("silver"))
    at = resolve_run_time(at)
    partition_keys = lake.spec.partition_keys
    silver_df = transform_to_silver(records, lake.spec, at)
    was_finished = lake.silver_is_finished()
    old_files = lake.silver_files()
    with lake.changing_silver("rewrite"):
        try:
            clustered_df = formats.cluster_by(silver_df, partition_keys)
            n_rows = formats.write_partitioned(
                clustered_df, lake.path("silver"), partition_keys, keep_others=True
            )
        except Exception:
            if was_finished and lake.silver_files() == old_files:
                lake.mark_silver_finished()
                # Journal consumers may have skipped the previous write while this one was in progress.
                lake.record_write("silver", 0, silver_df.columns, at, abandoned=True)
            raise
        if old_files:
            lake.retire(
                "silver",
                _outermost_stale_folders(old_files, lake.silver_files() - old_files),
            )
    return lake.record_write(
        "silver", n_rows, silver_df.columns, at, partition_by=partition_keys
    )


def _outermost_stale_folders(old_files: set[str], new_files: set[str]) -> list[str]:
    """Return the outermost directories containing only old files, so a whole country is retired in one move."""

    def get_parent_dirs(files: set[str]) -> set[PurePosixPath]:
        return {
            directory
            for file in files
            for directory in PurePosixPath(file).parents[:-1]
        }

    stale_dirs = get_parent_dirs(old_files) - get_parent_dirs(new_files)
    return [
        str(directory) for directory in stale_dirs if directory.parent not in stale_dirs
    ]


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and build its silver layer from the records in `data_dir`."""
    lake = Lake.scratch(spark)
    write_silver(read_table(spark, data_dir, "brewery_records"), lake)
    return lake


def silver_refine(
    spark: SparkSession, data_dir: str, at: datetime | None = None
) -> DataFrame:
    """Normalize names and locations, and write the records partitioned by location for analysis.

    Lands the records in bronze first. Returns the stored silver layer, with one row per input record.
    """
    lake = Lake.scratch(spark)
    write_bronze(read_table(spark, data_dir, "brewery_records"), lake, at)
    write_silver(lake.bronze(), lake, at)
    return lake.silver()
