"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted most significant digit (MSD) first, only up to the window length. The suffixes
still tied at that depth are exactly the duplicate windows (Lee et al., "Deduplicating training data
makes language models better", 2022, find the same windows with a full suffix array).

There is one suffix per byte, far too many to shuffle individually. The first pass therefore
partitions them by anchor: a substring of the window selected by the window's content. Equal windows
have equal anchors, and a run of consecutive windows sharing an anchor is shuffled as one record.
As in every later pass, a suffix that is alone in its bucket is unique and is pruned.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lauter.llm.arrays import (
    ODD_MULTIPLIER,
    uint64_windows,
    to_byte_buffer,
    group_member_indices,
    slice_batches,
    run_start_mask,
)
from lauter.llm.corpus import (
    DOC_KEY,
    join_results,
    select_keyed_texts,
    read_corpus_table,
    store,
    materialize_with_metrics,
    text_or_empty,
)
from lauter.llm.postings import build_postings, find_shared_postings

MAX_RUNS_PER_ANCHOR = 2_000

_DIGIT_BYTES = 8
_RUNS_PER_SORT = 2_000
_WINDOWS_PER_STEP = 1 << 16

# A run is `n_windows` consecutive windows sharing an anchor hash (`key`). It occurs `copies` times back to back.
_RUN_DTYPE = np.dtype(
    [
        ("key", np.int64),
        ("digest", np.int64),
        ("doc_id", np.int64),
        ("has_id", np.bool_),
        ("text_hash", np.int64),
        ("start", np.int32),
        ("n_windows", np.int32),
        ("copies", np.int32),
    ]
)


def find_duplicate_suffixes(
    data: bytes, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the positions in `suffixes` whose first `depth` bytes match another's, sorted by those bytes.

    Each pass reads the next eight bytes as one radix digit, sorts only the groups in which that digit
    varies, and drops the suffixes that become unique.
    """
    digit_at = uint64_windows(data, ">").astype(np.uint64)
    suffixes = suffixes.copy()
    is_group_start = np.arange(len(suffixes)) == 0
    for offset in [*range(0, depth - _DIGIT_BYTES, _DIGIT_BYTES), depth - _DIGIT_BYTES]:
        digits = digit_at[suffixes + offset]
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(suffixes) + 1, bool)
        needs_sort[group_ids[run_start_mask(digits) & ~is_group_start]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        sorted_idx = unsorted_idx[
            np.lexsort((digits[unsorted_idx], group_ids[unsorted_idx]))
        ]
        suffixes[unsorted_idx], digits[unsorted_idx] = (
            suffixes[sorted_idx],
            digits[sorted_idx],
        )
        is_group_start |= run_start_mask(digits)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchored_runs(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[np.ndarray]:
    """Group each text's windows into runs that share an anchor, and yield the runs as postings.

    A window's anchor is about half the window length, and begins or ends at its minimizer, the leftmost
    digit with the lowest hash (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024).
    """
    n_digits = depth - _DIGIT_BYTES + 1
    n_anchor_positions = (n_digits + 1) // 2
    positions = np.arange(_WINDOWS_PER_STEP + depth)
    position_mask = (1 << len(positions).bit_length()) - 1
    powers = np.cumprod(np.full(len(positions), ODD_MULTIPLIER))
    inverses = (
        np.cumprod(
            np.full(len(positions), pow(int(ODD_MULTIPLIER), -1, 1 << 64), np.uint64)
        )
        * ODD_MULTIPLIER
    )

    def find_runs(
        data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        prefix_sums = np.cumulative_sum(
            data * powers[: len(data)], include_initial=True
        )

        def hash_ranges(
            start: np.ndarray | slice, end: np.ndarray | slice
        ) -> np.ndarray:
            return ((prefix_sums[end] - prefix_sums[start]) * inverses[start]).view(
                np.int64
            )

        digit_hashes = hash_ranges(
            slice(len(prefix_sums) - _DIGIT_BYTES), slice(_DIGIT_BYTES, None)
        )
        minimizers = (
            _sliding_minimum(
                digit_hashes & ~position_mask | positions[: len(digit_hashes)], n_digits
            )
            & position_mask
        )
        anchors = minimizers - n_anchor_positions * (
            minimizers - positions[: len(minimizers)] >= n_anchor_positions
        )

        is_run_start = run_start_mask(anchors)
        boundaries = np.concatenate([offsets, offsets - depth + 1])
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
        start = np.flatnonzero(is_run_start)
        n_windows = np.diff(start, append=len(anchors))
        row_idx = np.searchsorted(offsets, start, "right") - 1
        in_bounds = start + depth <= offsets[row_idx + 1]
        start, n_windows, row_idx = (
            start[in_bounds],
            n_windows[in_bounds],
            row_idx[in_bounds],
        )

        digest = hash_ranges(start, start + n_windows + depth - 1) + n_windows
        # Periodic text yields a streak of identical runs. Emit two postings with the same key: the first run and the rest.
        is_streak_start = run_start_mask(digest, row_idx)
        posting_idx = np.flatnonzero(is_streak_start | np.roll(is_streak_start, 1))
        anchor_start = anchors[start[posting_idx]]
        return row_idx[posting_idx], {
            "key": hash_ranges(
                anchor_start, anchor_start + depth - n_anchor_positions + 1
            ),
            "digest": digest[posting_idx],
            "start": (start - offsets[row_idx])[posting_idx],
            "n_windows": n_windows[posting_idx],
            "copies": np.diff(posting_idx, append=len(digest)),
        }

    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        doc_fields = {
            "doc_id": batch["doc_id"].fill_null(0).to_numpy(),
            "has_id": np.asarray(batch["doc_id"].is_valid()),
            "text_hash": batch["text_hash"].to_numpy(),
        }
        for chunk_start in range(0, len(data) - depth + 1, _WINDOWS_PER_STEP):
            row_idx, fields = find_runs(
                data[chunk_start : chunk_start + _WINDOWS_PER_STEP + depth - 1],
                offsets - chunk_start,
            )
            yield build_postings(
                _RUN_DTYPE,
                **fields,
                **{name: values[row_idx] for name, values in doc_fields.items()},
            )


def _with_run_bytes(runs: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    """Add the bytes each run covers as `data`. Runs are grouped before the join so each text is copied only once."""

    def extract_run_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            data, offsets = to_byte_buffer(batch["text"])
            run_batch = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
            starts = (
                np.repeat(offsets[:-1], batch["runs"].value_lengths())
                + run_batch["start"].to_numpy()
            )
            ranges = zip(
                starts,
                starts + run_batch["n_windows"].to_numpy() + depth - 1,
                strict=True,
            )
            yield run_batch.append_column(
                "data", pa.array([data[start:end].tobytes() for start, end in ranges])
            )

    def aggregate_by_doc(df: DataFrame, agg_expr: Column) -> DataFrame:
        return df.groupBy(xxhash64("doc_id").alias("id_hash"), "text_hash").agg(
            agg_expr
        )

    runs_by_doc = aggregate_by_doc(
        runs, collect_list(struct(*runs.columns)).alias("runs")
    )
    joined = runs_by_doc.join(
        aggregate_by_doc(texts, first("text").alias("text")), ["id_hash", "text_hash"]
    )
    return joined.mapInArrow(extract_run_bytes, f"{runs.schema.toDDL()}, data binary")


def _find_spans_local(runs: DataFrame, n_runs: int, depth: int) -> DataFrame:
    """Find the spans of duplicate windows by bucketing anchors and sorting each bucket's suffixes in one task."""

    def find_bucket_spans(bucket: pa.Table) -> pa.Table:
        data, offsets = to_byte_buffer(bucket["data"].combine_chunks())
        run_idx, window_idx = group_member_indices(bucket["n_windows"].to_numpy())
        duplicates = np.sort(
            find_duplicate_suffixes(
                data.tobytes(), offsets[run_idx] + window_idx, depth
            )
        )
        first_idx = np.flatnonzero(
            run_start_mask(duplicates - np.arange(len(duplicates)))
        )
        run_idx = np.searchsorted(offsets, duplicates[first_idx], "right") - 1
        start = (
            bucket["start"].to_numpy()[run_idx]
            + duplicates[first_idx]
            - offsets[run_idx]
        )
        end = start + np.diff(first_idx, append=len(duplicates)) + depth - 1
        return pa.table(
            {
                **{name: bucket[name].take(run_idx) for name in DOC_KEY},
                "start": start,
                "end": end,
            }
        )

    n_buckets = max(
        math.ceil(n_runs / _RUNS_PER_SORT),
        int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    buckets = runs.withColumn("sort", pmod(xxhash64("key"), lit(n_buckets))).groupBy(
        "sort"
    )
    return buckets.applyInArrow(
        find_bucket_spans, "doc_id long, text_hash long, start long, end long"
    )


def _find_spans_distributed(runs: DataFrame, depth: int) -> DataFrame:
    """Find the spans of duplicate windows for skewed anchors that have too many runs for one task.

    Their suffixes go through one more shuffle, keyed by a 128-bit digest of the window.
    """
    suffixes = runs.withColumn(
        "nth", explode(sequence(lit(0), col("n_windows") - 1))
    ).selectExpr(
        *DOC_KEY,
        "copies",
        "start + nth AS start",
        f"unhex(md5(substring(data, nth + 1, {depth}))) AS digit",
    )
    duplicate_digests = store(
        suffixes.groupBy("digit").agg(count("*").alias("n")).where("n > 1")
    )
    duplicates = suffixes.where("copies = 1").join(duplicate_digests, "digit", "semi")
    return duplicates.select(*DOC_KEY, "start", (col("start") + depth).alias("end"))


def find_repeated_spans(
    docs: DataFrame, depth: int = 200, max_runs_per_anchor: int = MAX_RUNS_PER_ANCHOR
) -> DataFrame:
    """Return possibly overlapping byte ranges `[start, end)` per `DOC_KEY` that cover exactly the duplicate windows.

    Identical runs match in every window, so only one representative is sorted. `max_runs_per_anchor`
    selects between the local and distributed paths and never affects the result.
    """
    if depth < _DIGIT_BYTES:
        raise ValueError(f"windows must have at least {_DIGIT_BYTES} bytes")
    texts = select_keyed_texts(docs).where(octet_length("text") >= depth)
    n_expected_runs = (
        3 * (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // depth
    )
    shared = find_shared_postings(
        texts.sortWithinPartitions(*DOC_KEY),
        partial(_anchored_runs, depth=depth),
        _RUN_DTYPE,
        n_expected_runs,
    )
    runs = store(
        shared.withColumn("doc_id", when(col("has_id"), col("doc_id"))).drop("has_id")
    )

    representative_cols = (
        first(name).alias(name) for name in (*DOC_KEY, "start", "n_windows")
    )
    distinct_runs = store(
        runs.groupBy("key", "digest").agg(
            F.sum("copies").alias("copies"), *representative_cols
        )
    )
    duplicate_runs = runs.join(
        distinct_runs.where("copies > 1"), ["key", "digest"], "semi"
    )
    spans = duplicate_runs.selectExpr(
        *DOC_KEY, "start", f"start + copies * n_windows + {depth - 1} AS end"
    )

    anchors = distinct_runs.groupBy("key").count().where("count > 1")
    candidates = distinct_runs.join(
        store(anchors.selectExpr("key", f"count > {max_runs_per_anchor} AS is_common")),
        "key",
    )
    candidates, metrics = materialize_with_metrics(
        _with_run_bytes(candidates, texts, depth), n_common=count_if("is_common")
    )
    spans = spans.unionByName(
        _find_spans_local(candidates.where("NOT is_common"), metrics["n_rows"], depth)
    )
    return (
        spans.unionByName(_find_spans_distributed(candidates.where("is_common"), depth))
        if metrics["n_common"]
        else spans
    )


def _remove_spans(text: Column, sorted_spans: Column) -> Column:
    """Merge overlapping or adjacent spans, and return a struct of the merged spans and the remaining bytes."""

    def merge_and_remove(data: bytes, spans: list[dict] | None) -> dict:
        merged_spans, kept_segments, position = [], [], 0
        for span in spans or ():
            if span["start"] > position or not merged_spans:
                kept_segments.append(data[position : span["start"]])
                merged_spans.append(span)
            position = merged_spans[-1]["end"] = max(position, span["end"])
        return {
            "removed": merged_spans,
            "kept_bytes": b"".join([*kept_segments, data[position:]]),
        }

    @arrow_udf("removed array<struct<start: long, end: long>>, kept_bytes binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = (
            merge_and_remove(data.as_py(), doc_spans.as_py())
            for data, doc_spans in zip(texts, spans, strict=True)
        )
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.array(
            results,
            pa.struct({"removed": pa.list_(span_type), "kept_bytes": pa.binary()}),
        )

    return remove_spans_udf(text.cast("binary"), sorted_spans)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    max_runs_per_anchor: int = MAX_RUNS_PER_ANCHOR,
) -> DataFrame:
    """Add `removed` (maximal byte spans covered by duplicate substrings) and `kept_bytes` (the remainder) to `docs`.

    A substring of `min_bytes` UTF-8 bytes is a duplicate if it also starts at any other position in the
    same or another document, including overlapping matches. Every occurrence is removed, even if that
    splits a multi-byte character.

    Null text is treated as empty, and texts shorter than the window are unchanged. Rows with the same
    text are duplicates regardless of id. Existing `removed` and `kept_bytes` columns are overwritten.
    """
    spans = find_repeated_spans(docs, min_bytes, max_runs_per_anchor).groupBy(*DOC_KEY)
    spans_by_doc = store(
        spans.agg(sort_array(collect_set(struct("start", "end"))).alias("removed"))
    )
    deduplicated = join_results(docs, spans_by_doc).withColumn(
        "removed", _remove_spans(text_or_empty(), col("removed"))
    )
    return deduplicated.withColumns(
        {name: col("removed")[name] for name in ("removed", "kept_bytes")}
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated passages of 200 bytes or more from the corpus, since models memorize them.

    Returns one row per document with its size, the number of bytes and spans removed, and a digest of the remainder.
    """
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        (octet_length(text_or_empty()) - length("kept_bytes"))
        .cast("long")
        .alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
