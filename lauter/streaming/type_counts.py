"""Streaming brewery counts by country and type, adjusted when a brewery's type or country changes."""

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, to_json, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lauter.operators.cleaning import clean
from lauter.sources.lake import Lake
from lauter.sources.stored_table import StoredTable
from lauter.sources.tables import stream_table
from lauter.streaming.running import start_stateful, await_queries

_GROUP_COLUMNS = ("country", "brewery_type")
_DELTA_COLUMNS = pd.Index([*_GROUP_COLUMNS, "n"])
_COUNTS_SCHEMA = "country string, brewery_type string, n bigint"
_STATE_SCHEMA = "day int, row_id bigint, country string, brewery_type string"


def _type_counts_table(lake: Lake) -> StoredTable:
    return StoredTable(lake, "type_counts", _COUNTS_SCHEMA)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest row per ID in each Arrow batch to reduce hot-key skew before the shuffle."""
    for batch in batches:
        sorted_batch = batch.sort_by([("day", "descending"), ("row_id", "descending")])
        yield sorted_batch.filter(
            ~sorted_batch["id"].to_pandas().duplicated().to_numpy()
        )


def _as_json_rows(updates: DataFrame) -> DataFrame:
    """Pack the non-ID columns into one JSON array, because Spark rebuilds every pandas column for each ID."""
    values = (
        col(column).cast("string") for column in ("day", "row_id", *_GROUP_COLUMNS)
    )
    return updates.select("id", to_json(array(*values)).alias("row"))


def _parse_json_row(row: str) -> tuple:
    day, row_id, *group_key = json.loads(row)
    return day and int(day), row_id and int(row_id), *group_key


def _update_brewery_state(
    _: tuple[str], updates: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store an ID's latest row in state. On a group change, emit -1 for the old group (if any) and +1 for the new."""
    previous_rows = [tuple(state.get)] if state.exists else []
    incoming_rows = (
        _parse_json_row(row) for pdf in updates for _, row in pdf.to_numpy()
    )
    latest_row = max(
        [*previous_rows, *incoming_rows],
        key=lambda row: [-math.inf if value is None else value for value in row[:2]],
    )
    state.update(latest_row)
    if not previous_rows or previous_rows[0][2:] != latest_row[2:]:
        deltas = [*((*row[2:], -1) for row in previous_rows), (*latest_row[2:], 1)]
        # Use object dtype to avoid pandas type inference on every column for every ID.
        yield pd.DataFrame(
            np.array(deltas, dtype=object), columns=_DELTA_COLUMNS, dtype=object
        )


def track_type_counts(
    rows: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Update the counts incrementally, keeping each ID's latest row in Spark state and applying only count deltas."""
    counts_table = _type_counts_table(lake)

    def write_batch(deltas_df: DataFrame, batch_id: int) -> None:
        def merge_deltas(stored_df: DataFrame) -> DataFrame:
            return (
                deltas_df.unionByName(stored_df)
                .groupBy(*_GROUP_COLUMNS)
                .agg(F.sum("n").alias("n"))
                .where("n > 0")
            )

        counts_table.apply_batch(batch_id, merge_deltas)

    updates_df = rows.where("id IS NOT NULL").select(
        "id", unix_date("snapshot_date").alias("day"), "row_id", *_GROUP_COLUMNS
    )
    grouped_by_id = _as_json_rows(
        clean(
            updates_df.mapInArrow(_deduplicate_within_batches, updates_df.schema),
            lake.spec,
        )
    ).groupBy("id")
    deltas_df = grouped_by_id.applyInPandasWithState(
        _update_brewery_state,
        _COUNTS_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return start_stateful(deltas_df, write_batch, lake, "track_type_counts", every)


def type_counts(lake: Lake) -> DataFrame:
    """Read the counts stored by `track_type_counts`."""
    return _type_counts_table(lake).read()


def stream_current_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts by country and type as brewery rows arrive.

    Returns one row per silver country and type. Each ID is counted once, in the group of its latest row.
    """
    lake = Lake.scratch(spark)
    await_queries(
        track_type_counts(stream_table(spark, data_dir, "brewery_snapshots"), lake)
    )
    return type_counts(lake)
