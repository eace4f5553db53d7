"""Select documents that resemble a target corpus, using importance resampling.

Two generative bag-of-n-grams models over hashed unigrams and bigrams are fitted: one on the target and
one on all raw text. Their likelihood ratio is each document's importance weight, and Gumbel top-k
sampling gives a weighted sample without replacement (Xie et al., "Data selection for language models via
importance resampling", 2023).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lauter.llm.arrays import (
    ODD_MULTIPLIER,
    WORD,
    WORDS_AND_PUNCTUATION,
    group_member_indices,
    mix64,
    slice_batches,
    split_tokens,
)
from lauter.llm.corpus import (
    DOC_KEY,
    join_results,
    key_columns,
    select_keyed_texts,
    read_corpus_table,
    materialize_with_metrics,
    text_or_empty,
)
from lauter.llm.numbering import add_row_numbers
from lauter.llm.sums import tree_sum
from lauter.operators.joins import Lookup

N_BUCKETS = 10_000

# Log weights of longer documents are normalized to this many n-grams to avoid length bias.
EXAMPLE_NGRAMS = 256

MIN_LOG_WEIGHT = -20.0

_NOISE_DEVIATIONS = 3


def _hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram of words and punctuation.

    Any word that repeats one of the previous two tokens is mapped to a single special token, so the
    models can learn that such repetition is rare regardless of the word.
    """
    hashes, token_classes, counts = split_tokens(texts, WORDS_AND_PUNCTUATION)
    row_idx, token_idx = group_member_indices(counts)
    is_repeat = ((hashes == np.roll(hashes, 1)) & (token_idx >= 1)) | (
        (hashes == np.roll(hashes, 2)) & (token_idx >= 2)
    )
    hashes[is_repeat & (token_classes == WORD)] = 1
    bigram_ends = np.flatnonzero(token_idx)
    ngrams = np.concatenate(
        [hashes, mix64(hashes[bigram_ends - 1] * ODD_MULTIPLIER + hashes[bigram_ends])]
    )
    return np.concatenate([row_idx, row_idx[bigram_ends]]), (
        (ngrams >> 32) * np.uint64(n_buckets) >> 32
    ).view(np.int64)


def count_ngrams(docs_df: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(n_buckets)
        for batch in slice_batches(batches, "text"):
            counts += np.bincount(
                _hashed_ngrams(batch["text"], n_buckets)[1], minlength=n_buckets
            )
        return counts

    return tree_sum(docs_df.select("text").dropna(), count_partition, (n_buckets,))


def fit_log_ratios(
    raw_df: DataFrame, target_df: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    Target counts are shrunk towards the raw model by up to their sampling noise. Otherwise a small
    target corpus would penalize every document outside it.
    """
    raw_model = count_ngrams(raw_df, n_buckets) + 1
    raw_model /= raw_model.sum()
    target_counts = count_ngrams(target_df, n_buckets) + raw_model
    expected_counts = target_counts.sum() * raw_model
    noise_margin = _NOISE_DEVIATIONS * np.sqrt(
        np.maximum(target_counts, expected_counts)
    )
    target_model = np.clip(
        expected_counts, target_counts - noise_margin, target_counts + noise_margin
    )
    return np.log(target_model / target_model.sum() / raw_model)


def _log_weights(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    log_weights = [np.empty(0)]
    for batch in slice_batches([pa.record_batch({"text": texts})], "text"):
        row_idx, buckets = _hashed_ngrams(batch["text"], len(log_ratios))
        length_norm = np.maximum(
            1, np.bincount(row_idx, minlength=len(batch)) / EXAMPLE_NGRAMS
        )
        log_weights.append(
            np.bincount(row_idx, log_ratios[buckets], minlength=len(batch))
            / length_norm
        )
    return pa.array(np.concatenate(log_weights))


def _gumbel_sort_key(
    log_weight: Column, key_cols: Sequence[str | Column], seed: int
) -> Column:
    """Return the negated Gumbel-perturbed log weight, so that the lowest values are sampled first."""
    uniform = (shiftrightunsigned(xxhash64(*key_cols, lit(seed)), 12) + 0.5) / 2**52
    return log(-log(uniform)) - log_weight


def _rank(
    docs_df: DataFrame, log_ratios: np.ndarray, min_log_weight: float, seed: int
) -> tuple[DataFrame, int]:
    """Return the `log_weight` and `rank` per `DOC_KEY`, and the number of keys at or above `min_log_weight`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(DOC_KEY).append_column(
                "log_weight", _log_weights(batch["text"], log_ratios)
            )

    weights_df = (
        select_keyed_texts(docs_df)
        .mapInArrow(score_batches, "doc_id long, text_hash long, log_weight double")
        .dropDuplicates(DOC_KEY)
    )
    weights_df, metrics = materialize_with_metrics(
        weights_df, n_plausible=count_if(col("log_weight") >= min_log_weight)
    )
    return (
        add_row_numbers(
            weights_df,
            "rank",
            order=[_gumbel_sort_key(col("log_weight"), DOC_KEY, seed), *DOC_KEY],
        ),
        metrics["n_plausible"],
    )


def resample(
    docs_df: DataFrame,
    target_df: DataFrame,
    k: int | None = None,
    min_log_weight: float = MIN_LOG_WEIGHT,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `log_weight`, its zero-based sampling `rank`, and a `kept` flag for the top `k`.

    `k` defaults to the number of documents at or above `min_log_weight`, so the sample is as large as
    the part of the corpus that resembles the target, and a clean corpus is kept in full. Both models
    are fitted on all the texts provided. The noise is derived from a hash of the id, text and `seed`.

    Null or empty texts have log weight 0, as do all texts if the target is empty. Duplicate rows are
    sampled once and share the result. Existing columns with the output names are overwritten.
    """
    ranked_df, n_plausible = _rank(
        docs_df, fit_log_ratios(docs_df, target_df), min_log_weight, seed
    )
    return join_results(
        docs_df,
        ranked_df.withColumn("kept", col("rank") < (n_plausible if k is None else k)),
    )


def keep_resampled(
    docs_df: DataFrame,
    target_df: DataFrame,
    k: int | None = None,
    min_log_weight: float = MIN_LOG_WEIGHT,
    seed: int = 0,
) -> DataFrame:
    """Return exactly the rows that `resample` marks as kept, with only the input columns.

    The sort key of the first rejected document is the cutoff. Each text is rescored within its partition
    and compared with the cutoff, which avoids shuffling the texts. Ties are broken by `DOC_KEY`.
    """
    log_ratios = fit_log_ratios(docs_df, target_df)
    ranked_df, n_plausible = _rank(docs_df, log_ratios, min_log_weight, seed)
    first_rejected_df = ranked_df.where(
        col("rank") == (n_plausible if k is None else max(0, k))
    )
    cutoff = first_rejected_df.select(
        _gumbel_sort_key(col("log_weight"), DOC_KEY, seed), *DOC_KEY
    ).first()
    if cutoff is None:
        return docs_df

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return _log_weights(texts, log_ratios)

    def build_sort_key(*values: Column) -> Column:
        return struct(*values).cast(
            "struct<draw: double, doc_id: long, text_hash: long>"
        )

    # Mark the UDF nondeterministic so Spark does not push the filter below a repartition meant to parallelize it.
    log_weight = score_texts.asNondeterministic()(text_or_empty())
    return docs_df.where(
        build_sort_key(
            _gumbel_sort_key(log_weight, key_columns(), seed), *key_columns()
        )
        < build_sort_key(*map(lit, cutoff))
    )


def filter_labelled_good(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the ids and texts of documents that have a label with `quality` 1."""
    good_ids = Lookup.store(
        labels_df.where("quality = 1").select("doc_id").dropna().distinct()
    )
    return good_ids.join_to(docs_df.select("doc_id", "text"), ["doc_id"], "semi")


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus for text quality, using the documents labelled good as the target.

    Returns one row per document, with its log importance weight, sampling rank and `kept` flag.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    target_df = filter_labelled_good(
        docs_df, read_corpus_table(spark, data_dir, "labels", spread=False)
    )
    return resample(docs_df, target_df).select("doc_id", "log_weight", "rank", "kept")
