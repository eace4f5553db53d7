"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark` tables.
Every stage except the last returns the retained documents with their input columns. Empty input
produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from lauter.llm.corpus import read_corpus_table, store
from lauter.llm.decontamination import drop_leaks
from lauter.llm.jaccard_join import keep_one_per_group
from lauter.llm.line_dedup import drop_common_lines
from lauter.llm.packing import pack_documents
from lauter.llm.quality import keep_resampled, filter_labelled_good


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the full row in `document` to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target distribution.

    Null and empty texts get a neutral weight. If no document is labelled good, all are kept.
    """
    target_df = filter_labelled_good(
        docs, read_corpus_table(spark, sf_dir, "labels", spread=False)
    )
    return keep_resampled(docs, target_df)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least five documents and update `n_chars` for the affected texts.

    Documents consisting only of such lines are dropped. Texts that were already null or empty are kept.
    """
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(
            col("n_dropped") > 0, length("text").cast(docs.schema["n_chars"].dataType)
        )
        document = document.withField(
            "n_chars", n_chars.otherwise(col("document.n_chars"))
        )
    cleaned_df = drop_common_lines(_nest_document(docs)).where(
        (col("n_dropped") == 0) | col("text").rlike(r"\S")
    )
    return cleaned_df.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group.

    Texts with no words are never grouped and are all kept.
    """
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark", spread=False))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per chunk with its token ids and position.

    A null or empty text produces only the end token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", strip_common_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet to the shared folder and read by the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
