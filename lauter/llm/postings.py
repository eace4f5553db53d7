"""Find the few duplicate keys among the many postings generated per document.

Postings far outnumber documents, and most are unique. They are therefore shuffled as packed binary
blocks, and only those that share a key are expanded into rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lauter.llm.arrays import group_member_indices, mix64, run_start_mask

# Approximate number of postings a task serializes or compares at a time.
POSTINGS_PER_BUCKET = 250_000

_BUCKETS_PER_PARTITION = 4


def build_postings(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from `fields`. The `key` field determines its length."""
    records = np.empty(len(fields["key"]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def find_shared_postings(
    df: DataFrame,
    generate_postings: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    dtype: np.dtype,
    n_expected: int,
) -> DataFrame:
    """Apply `generate_postings` to `df` and return exactly the postings whose 64-bit `key` is not unique.

    `n_expected` is the estimated posting count and only affects the number of buckets. `df` must be
    materialized or sorted, so that a retried task produces the same blocks.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        _BUCKETS_PER_PARTITION * n_partitions,
        math.ceil(n_expected / POSTINGS_PER_BUCKET),
    )

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, records in enumerate(_rebatch(generate_postings(batches))):
            yield _serialize_blocks(
                records,
                _choose_buckets(
                    records["key"],
                    n_buckets,
                    salt=TaskContext.get().partitionId() + batch_idx,
                ),
            )

    def filter_shared_postings(blocks: pa.Table) -> pa.Table:
        records = _deserialize_blocks(blocks["block"], dtype)
        sort_order, counts = _group_keys(records["key"])
        shared_records = records[sort_order[np.repeat(counts > 1, counts)]]
        return pa.table(
            {name: np.ascontiguousarray(shared_records[name]) for name in dtype.names}
        )

    schema = from_arrow_schema(
        pa.schema({name: pa.from_numpy_dtype(dtype[name]) for name in dtype.names})
    )
    return (
        df.mapInArrow(bucket_postings, "bucket long, block binary")
        .groupBy("bucket")
        .applyInArrow(filter_shared_postings, schema)
    )


def _rebatch(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for records in arrays:
        buffer.append(records)
        n_buffered += len(records)
        if n_buffered >= POSTINGS_PER_BUCKET:
            batch = np.concatenate(buffer)
            buffer = []
            n_buffered = 0
            yield batch
    if n_buffered:
        yield np.concatenate(buffer)


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys` and the count of each distinct key."""
    keys = np.ascontiguousarray(keys)
    sort_order = np.argsort(keys)
    return sort_order, np.diff(
        np.flatnonzero(run_start_mask(keys[sort_order])), append=len(keys)
    )


def _choose_buckets(keys: np.ndarray, n_buckets: int, salt: int) -> np.ndarray:
    """Hash keys to buckets, salting keys that occur more than three times to limit skew.

    Two occurrences of a hot key stay unsalted to match postings from other tasks. The rest (at least
    two) go to the same salted bucket, where they are still detected as duplicates of each other.
    """
    sort_order, counts = _group_keys(keys)
    group_idx, occurrence_idx = group_member_indices(counts)
    salted_idx = sort_order[(occurrence_idx >= 2) & (counts[group_idx] >= 4)]
    hashes = mix64(keys)
    hashes[salted_idx] += np.uint64(1 + salt)
    return (hashes % np.uint64(n_buckets)).astype(np.int64)


def _serialize_blocks(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one block per bucket, transposed into byte planes for better compression."""
    sort_order = np.argsort(buckets)
    record_bytes = records.view(np.uint8).reshape(len(records), -1)[sort_order]
    bucket_starts = np.flatnonzero(run_start_mask(buckets[sort_order]))
    blocks = [
        record_bytes[start:end].T.tobytes()
        for start, end in pairwise([*bucket_starts, len(records)])
    ]
    return pa.record_batch(
        {"bucket": buckets[sort_order[bucket_starts]], "block": blocks}
    )


def _deserialize_blocks(blocks: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(block.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for block in blocks
    ]
    return np.ascontiguousarray(np.hstack(byte_planes).T).view(dtype).ravel()
