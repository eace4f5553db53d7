"""Stream new bronze files into silver and quarantine corrupt lines.

Both outputs are file sinks, whose metadata logs expose only the files of committed batches.
Replaying a batch after a restart therefore neither loses nor duplicates rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lauter.plans.silver import transform_to_silver
from lauter.sources.formats import cluster_by
from lauter.sources.json_lines import land_lines, parse_lines
from lauter.sources.lake import Lake
from lauter.sources.tables import FILES_PER_BATCH, read_table
from lauter.streaming.running import start, start_appending, await_queries


def _read_bronze_stream(lake: Lake) -> DataFrame:
    reader = lake.spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH, recursiveFileLookup=True
    )
    return reader.text(lake.path("bronze"), lineSep="\n").toDF("line")


def refine_arrivals(
    lake: Lake, every: str | None = None, at: datetime | None = None
) -> StreamingQuery:
    """Transform valid records from new bronze files and append them to silver."""
    if lake.has("silver") and not lake.silver_is_streamed():
        raise ValueError(
            f"{lake.path('silver')} was written by a batch job, and a stream's log would hide its files"
        )
    partition_keys = lake.spec.partition_keys
    valid_df = parse_lines(_read_bronze_stream(lake), lake.spec.fields).where(
        "corrupt_line IS NULL"
    )
    silver_df = cluster_by(transform_to_silver(valid_df, lake.spec, at), partition_keys)
    return start_appending(
        silver_df, lake, "silver", partition_keys, "refine_arrivals", every
    )


def quarantine_arrivals(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Append corrupt lines from new bronze files to the quarantine."""
    corrupt_df = parse_lines(_read_bronze_stream(lake), fields=()).where(
        "corrupt_line IS NOT NULL"
    )
    writer = corrupt_df.writeStream.format("text").option(
        "path", lake.path("damaged_lines")
    )
    return start(writer, lake, "quarantine_arrivals", every)


def stream_bronze_to_silver(
    spark: SparkSession, data_dir: str, at: datetime | None = None
) -> DataFrame:
    """Stream bronze files into silver, processing each file once.

    The input lines are first written as bronze files. Returns one row per valid line, read back from silver.
    """
    lake = Lake.scratch(spark)
    land_lines(read_table(spark, data_dir, "bronze_lines"), lake.path("bronze"))
    await_queries(refine_arrivals(lake, at=at), quarantine_arrivals(lake))
    return lake.silver()
