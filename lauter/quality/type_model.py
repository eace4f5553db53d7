"""Brewery type prediction from name and country.

The model is a decision list (Yarowsky, 1994). Each feature, such as the token 'orchard' or the suffix
'public house', predicts the type it most often occurs with, and a listing is classified by its most
reliable feature. Training is two aggregations and prediction is one join, so neither the vocabulary
nor the label set has to fit on one machine, and the model is a human-readable table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    spark_partition_id,
    split,
    substring,
    trim,
)

from lauter.functions.text import empty_to_null
from lauter.operators.grouping import count_rows
from lauter.operators.joins import Lookup
from lauter.sources.tables import read_table

MIN_EXAMPLES = 3
# Added to the reliability denominator, so a rare feature must be very consistent to outrank a common one.
SMOOTHING = 8
HELD_OUT_ID_ENDINGS = ("0", "1", "2")

# Every listing has this feature, so it predicts the majority class.
_BIAS_FEATURE = "any listing"


def _with_features(listings: DataFrame) -> DataFrame:
    """Explode listings to one row per feature (`clue`): name tokens, two-token suffix, country and bias."""
    tokens = split(lower(trim(coalesce("name", lit("")))), r"\s+")
    suffix = (
        "concat_ws(' ', 'ends', try_element_at(words, -2), try_element_at(words, -1))"
    )
    extra_features = f"array({suffix}, concat('in ', lower(trim(coalesce(country, '')))), '{_BIAS_FEATURE}')"
    features = expr(f"explode(array_union(words, {extra_features}))")
    return (
        listings.withColumn("words", tokens).withColumn("clue", features).drop("words")
    )


def train_type_model(examples: DataFrame) -> DataFrame:
    """Train on `(name, country, label)` rows and return `predicted_type` and `reliability` per feature (`clue`)."""
    return (
        count_rows(_with_features(examples), ["clue", "label"], "n")
        .groupBy("clue")
        .agg(
            expr("min_by(label, (-n, label)) AS predicted_type"),
            (F.max("n") / (F.sum("n") + SMOOTHING)).alias("reliability"),
            F.sum("n").alias("n_examples"),
        )
        .where((col("n_examples") >= MIN_EXAMPLES) | (col("clue") == _BIAS_FEATURE))
    )


def predict_types(listings: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_type` to rows with a `name` and a `country`. It is null only if the model is empty.

    Features are grouped by row content, since a generated row id could change when a task is
    retried. Duplicate rows are counted per task and restored after the aggregation.
    """
    return (
        Lookup.store(model)
        .join_to(
            _with_features(listings.withColumn("task", spark_partition_id())),
            ["clue"],
            "left",
        )
        .groupBy(*listings.columns, "task")
        .agg(
            expr("max_by(predicted_type, (reliability, predicted_type)) AS best"),
            count_if(col("clue") == _BIAS_FEATURE).cast("int").alias("copies"),
        )
        .select(
            *listings.columns,
            explode(array_repeat("best", "copies")).alias("predicted_type"),
        )
    )


def fill_and_evaluate(records: DataFrame) -> DataFrame:
    """Predict types for unlabeled records and for a holdout set used to measure accuracy."""
    label = empty_to_null(lower(trim("brewery_type")))
    is_held_out = (
        isnotnull("label")
        & isnotnull("id")
        & substring("id", -1, 1).isin(*HELD_OUT_ID_ENDINGS)
    )
    df = records.select("id", "name", "country", label.alias("label")).withColumn(
        "held_out", is_held_out
    )
    model = train_type_model(df.where("label IS NOT NULL AND NOT held_out"))
    return predict_types(df.where("label IS NULL OR held_out"), model).drop("country")


def brewery_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn brewery types from names and countries, to impute missing types before aggregation.

    Returns one row per unlabeled or held-out record. The last character of the id determines the holdout split.
    """
    return fill_and_evaluate(read_table(spark, data_dir, "brewery_records"))
