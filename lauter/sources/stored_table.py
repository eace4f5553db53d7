"""Parquet tables that are updated incrementally from their previous contents.

Spark's overwrite is not atomic and, unlike the layers, these tables cannot be rebuilt from upstream data.
New data is therefore always fully written before it replaces the old.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from lauter.operators.grouping import latest_per_key_wide
from lauter.sources import formats
from lauter.sources.lake import Lake
from lauter.sources.scratch import disposable_scratch
from lauter.sources.tables import create_small_df

BATCHES_PER_MERGE = 16


class StoredTable:
    """A table overwritten in full. Writes alternate between two directories; reads use the latest committed one."""

    def __init__(self, lake: Lake, part: str, schema: str) -> None:
        self._lake = lake
        self._schema = schema
        self._folders = (f"{lake.path(part)}/even", f"{lake.path(part)}/odd")

    def version(self) -> int:
        """Return the number of committed writes."""
        return max(
            int(self._lake.files.read_text(f"{directory}/_VERSION") or 0)
            for directory in self._folders
        )

    def read(self) -> DataFrame:
        """Read the current version, which is empty before the first write."""
        return self._read(self.version())

    def write(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the current version."""
        self._write(rows, self.version() + 1)

    def apply_batch(
        self, batch_id: int, update: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `update` to the version written by the previous micro-batch and write the result.

        This is idempotent: a batch replayed after a restart reads the same version, so it is never double-counted.
        """
        self._write(update(self._read(batch_id)), batch_id + 1)

    def _read(self, version: int) -> DataFrame:
        if version:
            return formats.read_parquet(
                self._lake.spark, self._folders[version % 2], self._schema
            )
        return create_small_df(self._lake.spark, [], self._schema)

    def _write(self, rows: DataFrame, version: int) -> None:
        directory = self._folders[version % 2]
        formats.parquet_writer(rows).save(directory, mode="overwrite")
        self._lake.files.write_text(f"{directory}/_VERSION", str(version))


class ChangeLog:
    """A merge-on-read table of micro-batch changes that keeps, per key, the row with the highest `rank` column value.

    A batch normally writes only its own rows and reads nothing. To limit the file count, every 16th batch also
    compacts the previous 15, every 256th the previous 15 compactions, and so on. The active directories
    therefore correspond to the base-16 digits of the batch count, and a batch never overwrites one of them.
    """

    def __init__(
        self, lake: Lake, part: str, schema: str, keys: Sequence[str], rank: str
    ) -> None:
        self._lake = lake
        self._path = lake.path(part)
        self._schema = schema
        self._keys = keys
        self._rank = rank

    def read(self) -> DataFrame:
        """Read the latest row per key. The result is empty before the first batch."""
        segments = [
            self._part(directory) for directory in _folders_in_use(self._n_batches())
        ]
        return self._merge(
            segments or [create_small_df(self._lake.spark, [], self._schema)]
        )

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append the next batch's changes, which must have one row per key. Replaying a batch is a no-op."""
        if batch_id < self._n_batches():
            return
        dirs_before = _folders_in_use(batch_id)
        dirs_after = _folders_in_use(batch_id + 1)
        (target_dir,) = dirs_after - dirs_before
        with disposable_scratch(self._lake.spark):
            rows = self._merge([changes, *map(self._part, dirs_before - dirs_after)])
            rows = rows.hint("rebalance") if dirs_before - dirs_after else rows
            formats.parquet_writer(rows).save(
                f"{self._path}/{target_dir}", mode="overwrite"
            )
        self._lake.files.write_text(
            f"{self._path}/_BATCHES_{batch_id % 2}", str(batch_id + 1)
        )

    def _n_batches(self) -> int:
        """Return the committed batch count. It alternates between two files, so one survives an interrupted write."""
        return max(
            int(self._lake.files.read_text(f"{self._path}/_BATCHES_{slot}") or 0)
            for slot in (0, 1)
        )

    def _part(self, directory: str) -> DataFrame:
        return formats.read_parquet(
            self._lake.spark, f"{self._path}/{directory}", self._schema
        )

    def _merge(self, segments: Sequence[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, segments)
        return (
            latest_per_key_wide(rows, self._keys, [self._rank]).select(*rows.columns)
            if len(segments) > 1
            else rows
        )


def _folders_in_use(n_batches: int) -> set[str]:
    active_dirs, segment_size = set(), 1
    while segment_size <= n_batches:
        active_dirs |= {
            f"batches-of-{segment_size}/{n}"
            for n in range(n_batches // segment_size % BATCHES_PER_MERGE)
        }
        segment_size *= BATCHES_PER_MERGE
    return active_dirs
