"""Helpers for starting and awaiting streaming queries.

Every streaming job returns its started query. By default it processes the available data and stops,
which suits scheduled runs. If `every` is set to a trigger interval, such as '5 minutes', it keeps running.
In both modes progress is checkpointed in the lake, and the next run resumes from that checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lauter.session import scoped_settings
from lauter.sources.formats import PARQUET_OPTIONS, parallelize_small_writes
from lauter.sources.lake import Lake

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, lake: Lake, job_name: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the lake under `job_name`."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.start(
        checkpointLocation=f"{lake.path('checkpoints')}/{job_name}"
    )


def start_stateful(
    updates_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    lake: Lake,
    job_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with a RocksDB state store, passing each micro-batch's updates and batch ID to `write_batch`."""
    with scoped_settings(lake.spark, _ROCKSDB_STATE_SETTINGS):
        return start(
            updates_df.writeStream.outputMode("update").foreachBatch(write_batch),
            lake,
            job_name,
            every,
        )


def start_appending(
    df: DataFrame,
    lake: Lake,
    dataset: str,
    partition_keys: Sequence[str],
    job_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends partitioned Parquet to a lake dataset. Readers see only committed batches."""
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_keys)
        .option("path", lake.path(dataset))
    )
    # File sinks read Hadoop options from the session, not from the writer.
    with scoped_settings(lake.spark, PARQUET_OPTIONS), parallelize_small_writes(
        lake.spark
    ):
        return start(writer, lake, job_name, every)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
