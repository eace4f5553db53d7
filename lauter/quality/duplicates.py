"""Detect duplicate ids and businesses listed under multiple ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from lauter.functions.text import empty_to_null, normalize
from lauter.operators.components import connected_components
from lauter.operators.grouping import count_rows
from lauter.operators.joins import Lookup
from lauter.sources.scratch import materialize
from lauter.sources.tables import read_table
from lauter.spec import RECORD_FIELDS


def audit_duplicate_ids(
    records: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return the row count, distinct version count and differing fields for each duplicate id.

    Ids are counted first so that full rows are compared only for the few duplicates.
    """
    duplicate_ids = Lookup.store(
        count_rows(records.where("id IS NOT NULL"), ["id"])
        .where("n_rows > 1")
        .select("id")
    )
    versions = count_rows(
        duplicate_ids.join_to(records, ["id"], "left_semi"), fields, "copies"
    )
    differing_fields_sql = ", ".join(
        f"if(min({field}) != max({field}) OR count({field}) NOT IN (0, count(*)), '{field}', null)"
        for field in fields
        if field != "id"
    )
    return versions.groupBy("id").agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_versions"),
        expr(f"concat_ws(',', {differing_fields_sql}) AS differing_fields"),
    )


def _extract_match_keys(records: DataFrame) -> DataFrame:
    """Return `(id, mark)` rows, where `mark` is a match key.

    A match key is either the phone number's digits or the normalized name and street joined by a space.
    """
    phone_key = when(
        col("phone").rlike("[1-9]"), regexp_replace("phone", "[^0-9]+", "")
    )
    name_street_key = concat(
        empty_to_null(normalize("name")), lit(" "), empty_to_null(normalize("street"))
    )
    match_keys = records.select(
        "id", phone_key.alias("digits"), name_street_key.alias("address")
    )
    return match_keys.select(
        "id", explode(array("digits", "address")).alias("mark")
    ).where("mark IS NOT NULL")


def _build_edges(records: DataFrame) -> DataFrame:
    """Build an `(a, b)` edge from each id to the minimum id for each of its shared match keys.

    This keeps the edge count linear: a phone number on a million listings yields only a million edges. Most
    match keys are unique, and counting their hashes filters those out before any strings are shuffled.
    """
    match_keys = materialize(_extract_match_keys(records)).withColumn(
        "hash", xxhash64("mark")
    )
    duplicate_hashes = Lookup.store(
        count_rows(match_keys, ["hash"]).where("n_rows > 1").select("hash")
    )
    candidates = materialize(
        duplicate_hashes.join_to(match_keys, ["hash"], "left_semi").drop("hash")
    )
    min_id_per_key = Lookup.store(
        candidates.groupBy("mark").agg(F.min("id").alias("b"))
    )
    return min_id_per_key.join_to(candidates, ["mark"]).selectExpr("id AS a", "b")


def group_listings(records: DataFrame) -> DataFrame:
    """Group ids transitively linked by match keys, returning each id with its group's minimum id and size."""
    records_with_id = records.where("id IS NOT NULL")
    members = connected_components(_build_edges(records_with_id)).withColumnRenamed(
        "node", "id"
    )
    groups = Lookup.store(
        members.groupBy("component").agg(
            F.min("id").alias("group_id"), count("*").alias("n")
        )
    )
    return (
        records_with_id.select("id")
        .distinct()
        .join(groups.join_to(members, ["component"]), "id", "left")
        .selectExpr(
            "id", "coalesce(group_id, id) AS group_id", "coalesce(n, 1) AS group_size"
        )
    )


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and distinguish exact duplicates from conflicting versions.

    Returns one row per duplicate id. Values are compared as stored, and null differs from the empty string.
    """
    return audit_duplicate_ids(read_table(spark, data_dir, "brewery_records"))


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same business, so that it can be counted once.

    Ids are grouped if they are transitively linked by a shared phone number or a shared name and street.
    Returns one row per id.
    """
    return group_listings(read_table(spark, data_dir, "brewery_records"))
