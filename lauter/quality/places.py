"""Data quality checks for silver partitions: spelling variants, missing states and skew."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    translate,
)

from lauter.functions.text import empty_to_null, fold_latin
from lauter.operators.cleaning import clean, count_by_cleaned_keys
from lauter.operators.grouping import count_rows
from lauter.operators.joins import Lookup, join_null_safe
from lauter.quality.spellings import suggest_repairs
from lauter.sources.scratch import materialize, materialize_measured
from lauter.sources.tables import read_table
from lauter.spec import PLACE_COLUMNS


def _loose_match_key(key: str) -> Column:
    """Build a match key by stripping accents and extra whitespace from a silver column."""
    return btrim(translate(fold_latin(col(key)), "\N{NO-BREAK SPACE}", "_"), lit("_"))


def find_place_variants(records: DataFrame) -> DataFrame:
    """Find places that differ only by accents or extra whitespace, and map each to the most frequent variant."""
    match_keys = {f"loose_{key}": _loose_match_key(key) for key in PLACE_COLUMNS}
    places = materialize(
        count_by_cleaned_keys(records, PLACE_COLUMNS).withColumns(match_keys)
    )
    most_frequent = F.min(struct(-col("n_rows"), *PLACE_COLUMNS))
    canonical_cols = [most_frequent[key].alias(f"main_{key}") for key in PLACE_COLUMNS]
    groups = places.groupBy(*match_keys).agg(
        count("*").alias("n_places"), *canonical_cols
    )
    return join_null_safe(places, groups.where("n_places > 1"), list(match_keys)).drop(
        "n_places", *match_keys
    )


def infer_missing_states(records: DataFrame) -> DataFrame:
    """For each city with missing states, return the most frequent state among its other listings."""
    only_state_missing = "state IS NULL AND country IS NOT NULL AND city IS NOT NULL"
    return (
        count_by_cleaned_keys(records, PLACE_COLUMNS)
        .groupBy("country", "city")
        .agg(
            expr(f"sum(n_rows) FILTER (WHERE {only_state_missing}) AS n_missing"),
            count("state").alias("n_candidates"),
            expr(
                "min_by(state, (-n_rows, state)) FILTER (WHERE state IS NOT NULL) AS filled_state"
            ),
            expr("max(if(state IS NULL, 0, n_rows)) AS n_support"),
        )
        .where("n_missing > 0")
    )


def consolidate_places(records: DataFrame) -> DataFrame:
    """Standardize raw records to one silver spelling per place, so `write_silver` writes one partition for each.

    Values with replacement characters are repaired from a matching intact value, if the dataset has one.
    A missing state is filled in when the city's other listings agree on one. Values that then differ
    only by accents or extra whitespace are replaced with the most frequent spelling.
    """
    raw_names = {key: f"raw_{key}" for key in PLACE_COLUMNS}
    spellings = count_rows(records, PLACE_COLUMNS).withColumns(
        {name: col(key) for key, name in raw_names.items()}
    )
    match_keys = {
        f"loose_{key}": empty_to_null(_loose_match_key(key)) for key in PLACE_COLUMNS
    }
    repaired = materialize(
        _with_suggested_repairs(clean(spellings), records).withColumns(match_keys)
    )
    places = materialize(_with_unambiguous_states(repaired))

    corrections = places.drop(*PLACE_COLUMNS)
    for depth, key in enumerate(PLACE_COLUMNS, start=1):
        join_keys = list(match_keys)[:depth]
        corrections = join_null_safe(
            corrections,
            _most_common_spellings(places, key, join_keys),
            join_keys,
            "left",
        )
    lookup = Lookup.store(corrections.select(*raw_names.values(), *PLACE_COLUMNS))
    return lookup.join_to(
        records.withColumnsRenamed(raw_names), list(raw_names.values())
    ).select(*records.columns)


def _with_suggested_repairs(places: DataFrame, records: DataFrame) -> DataFrame:
    repairs = Lookup.store(suggest_repairs(records, PLACE_COLUMNS))
    for key in PLACE_COLUMNS:
        lookup = repairs.where(f"field = '{key}'").select(
            col("damaged").alias(key), "suggestion"
        )
        places = (
            lookup.join_to(places, [key], "left")
            .withColumn(key, coalesce("suggestion", key))
            .drop("suggestion")
        )
    return places


def _with_unambiguous_states(places: DataFrame) -> DataFrame:
    city_keys = ["loose_country", "loose_city"]
    is_unambiguous = "min(loose_state) = max(loose_state) AND loose_country IS NOT NULL AND loose_city IS NOT NULL"
    states = places.groupBy(*city_keys).agg(
        expr(f"if({is_unambiguous}, min(loose_state), null) AS only_state")
    )
    state_cols = {
        "state": expr("if(loose_state IS NULL, null, state)"),
        "loose_state": coalesce("loose_state", "only_state"),
    }
    return join_null_safe(places, states, city_keys).withColumns(state_cols)


def _most_common_spellings(
    places: DataFrame, key: str, group_keys: list[str]
) -> DataFrame:
    """Return the most frequent spelling of `key` in each group, ignoring null values and null match keys."""
    non_null = places.where(f"loose_{key} IS NOT NULL AND {key} IS NOT NULL")
    counts = non_null.groupBy(*group_keys, key).agg(F.sum("n_rows").alias("n"))
    return counts.groupBy(*group_keys).agg(expr(f"min_by({key}, (-n, {key})) AS {key}"))


def find_hot_places(records: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the places that account for at least `min_percent` percent of all rows.

    Counts are exact. Place cardinality is low enough that partial aggregation is cheaper than a sketch.
    """
    places, metrics = materialize_measured(
        count_by_cleaned_keys(records, PLACE_COLUMNS, "approx_rows"),
        total=F.sum("approx_rows"),
    )
    total = lit(metrics["total"]).cast("long")
    return places.where(col("approx_rows") * 100 >= total * min_percent).withColumn(
        "total_rows", total
    )


def split_place_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that are split across partitions, and the canonical spelling to merge them into.

    Returns one row per partition of a split place, including the canonical one.
    """
    return find_place_variants(read_table(spark, data_dir, "brewery_records"))


def missing_state_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing states from other listings in the same city, to eliminate null-state partitions.

    Returns one row per city with missing states. `n_candidates` and `n_support` indicate confidence.
    """
    return infer_missing_states(read_table(spark, data_dir, "brewery_records"))


def consolidated_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign listings in split and null-state partitions to the canonical spelling of their place.

    Returns one row per record. Only country, state and city are modified.
    """
    return consolidate_places(read_table(spark, data_dir, "brewery_records"))


def approx_hot_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the cities that would skew a partitioned write, before running it.

    Returns one row per place with at least 1% of all rows.
    """
    return find_hot_places(read_table(spark, data_dir, "brewery_records"))
