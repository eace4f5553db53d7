"""Build a global index of web captures with an external merge sort.

Each task sorts its input captures into a run. The key space is split into range partitions of bounded
size, and each partition's task merges its slice of every run with a loser tree (Knuth, "The art of
computer programming", volume 3, section 5.4.1).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    unix_micros,
    when,
)

from lauter.llm.arrays import run_start_mask
from lauter.llm.corpus import (
    read_corpus_table,
    store,
    materialize_with_metrics,
    temp_column_name,
)
from lauter.llm.numbering import add_row_numbers_presorted
from lauter.llm.warc import read_archives, write_archives
from lauter.sources.scratch import scratch_path

CAPTURES_PER_RANGE = 250_000

# Groups: host, port, path and query.
_URL = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT-style key, so that a site's pages sort together.

    For example, `http://www.Example.com/a?y&x` becomes `com,example)/a?x&y`.
    """
    lowered = lower(coalesce(url, lit("")))
    host, port, path, query = (
        regexp_extract(lowered, _URL, group) for group in (1, 2, 3, 4)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        ),
    )


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge k sorted runs with a loser tree, using log2(k) comparisons per item. Items must not be None.

    Each internal node stores the run that lost the comparison there, so when the winning run
    advances, only the comparisons on its path to the root are replayed.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (k + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one range partition into key order. Its slice of each sorted run must be contiguous in the input."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        keys = list(
            zip(
                *(field.to_pylist() for field in table["key"].flatten()),
                range(len(table)),
                strict=True,
            )
        )
        run_boundaries = [
            *np.flatnonzero(run_start_mask(table["run"].to_numpy())),
            len(table),
        ]
        merged = merge_runs(
            [keys[start:end] for start, end in pairwise(run_boundaries)]
        )
        yield from table.take([entry[-1] for entry in merged]).to_batches()


def index_captures(
    captures: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Add `url_key`, a global `position` and a per-key `capture_number` to `captures`.

    Both numbers are zero-based and ordered by key, `captured_at` and `page_id`. A null URL is treated
    as empty, a null timestamp as the epoch, and a null id sorts last; ties still get distinct numbers.
    One key's captures may span many range partitions. Input columns with the same names as the three
    output columns are replaced.
    """
    sort_key = struct(
        "url_key",
        coalesce(unix_micros("captured_at"), lit(0)).alias("micros"),
        coalesce(col("page_id"), lit(2**63 - 1)).alias("id"),
    )
    keyed = captures.withColumn("url_key", url_key(col("url"))).select(
        sort_key.alias("key"), struct("*").alias("row")
    )
    run_columns = {"run": spark_partition_id(), "place": monotonically_increasing_id()}
    runs, metrics = materialize_with_metrics(
        keyed.sortWithinPartitions("key").withColumns(run_columns)
    )

    n_cores = captures.sparkSession.sparkContext.defaultParallelism
    ranges = runs.repartitionByRange(
        max(math.ceil(metrics["n_rows"] / captures_per_range), n_cores), "key", "place"
    )
    merged = (
        ranges.sortWithinPartitions("place")
        .mapInArrow(_merge_range, runs.schema)
        .select("row.*")
    )
    index = store(add_row_numbers_presorted(merged, "position"))
    offset_col = temp_column_name()
    key_offsets = store(
        index.groupBy("url_key").agg(F.min("position").alias(offset_col))
    )
    return (
        index.join(key_offsets, "url_key")
        .withColumn("capture_number", col("position") - col(offset_col))
        .drop(offset_col)
    )


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, read them back, and index them by URL and time.

    Returns one row per page, derived entirely from the archives: the payload size and digest, the record
    type, the page that a revisit refers to, and the capture's position in the index. The source table
    has no timestamps, so all pages are treated as a single crawl.
    """
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"), scratch_path(spark, "warc")
    )
    return index_captures(read_archives(archives, with_payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_number",
        "position",
    )
