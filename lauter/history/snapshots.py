"""Helpers for snapshots: full reloads of a directory, identified by `snapshot_date`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from lauter.operators.grouping import latest_per_key
from lauter.spec import RECORD_FIELDS


class SnapshotCalendar:
    """Sorted snapshot dates. There is at most one per day, so the list is small enough to collect."""

    def __init__(self, snapshots: DataFrame) -> None:
        self.dates: list[date] = sorted(
            day for (day,) in snapshots.select("snapshot_date").distinct().collect()
        )
        self.array = lit(self.dates).cast("array<date>")

    def before(self, date_col: Column) -> Column:
        """Return the previous snapshot date, or null for the first snapshot."""
        return get(self.array, self._number(date_col) - 2)

    def after(self, date_col: Column) -> Column:
        """Return the next snapshot date, or null for the last snapshot. A null input returns the first date."""
        return get(self.array, zeroifnull(self._number(date_col)))

    def timeline(self, df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
        """Add `previous` and `gone_on` columns to a DataFrame with one row per key and `snapshot_date`.

        `previous` is the key's `value_col` in the immediately preceding snapshot, if present there.
        `gone_on` is the next snapshot's date, if the key is missing from that snapshot.
        """
        date_col = col("snapshot_date")
        window = Window.partitionBy(*keys).orderBy("snapshot_date")
        in_previous = lag(date_col).over(window).eqNullSafe(self.before(date_col))
        in_next = lead(date_col).over(window).eqNullSafe(self.after(date_col))
        return df.withColumns(
            {
                "previous": when(in_previous, lag(value_col).over(window)),
                "gone_on": when(~in_next, self.after(date_col)),
            }
        )

    def _number(self, date_col: Column) -> Column:
        return array_position(self.array, date_col).cast("int")


def get_last_two_snapshots(snapshots: DataFrame) -> list[DataFrame]:
    """Return the previous and latest snapshots. A missing snapshot is returned as an empty DataFrame."""
    dates = [None, None, *SnapshotCalendar(snapshots).dates][-2:]
    return [snapshots.where(col("snapshot_date") == day) for day in dates]


def split_latest_snapshot(snapshots: DataFrame) -> list[DataFrame]:
    """Split the rows into all earlier snapshots and the latest snapshot."""
    (max_date,) = snapshots.agg(F.max("snapshot_date")).first()
    return [
        snapshots.where(col("snapshot_date") < max_date),
        snapshots.where(col("snapshot_date") == max_date),
    ]


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return `(id, snapshot_date, record)` for the row with the highest `row_id` per non-null id and snapshot."""
    record = struct(*RECORD_FIELDS).alias("record")
    records_df = snapshots.where("id IS NOT NULL").select(
        "id", "snapshot_date", "row_id", record
    )
    return latest_per_key(records_df, ["id", "snapshot_date"], ["row_id"]).drop(
        "row_id"
    )
