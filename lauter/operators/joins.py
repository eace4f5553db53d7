"""Null-safe joins, and lookup joins that handle large tables and skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from lauter.sources.scratch import materialize, materialize_measured

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 1_000_000
MAX_HOT_KEYS = 100_000

_ROW_OVERHEAD_BYTES = 48
_SAMPLED_ROWS_PER_TASK = 100


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. The join keys appear once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A flat lookup table with a known size bound and about one row per key, for joining to larger tables.

    Small lookups are broadcast. Otherwise both sides are shuffled, and hot keys are salted
    to spread them across several tasks.
    """

    rows: DataFrame
    n_rows: int
    text_bytes: int = 0

    @classmethod
    def store(cls, rows: DataFrame) -> Self:
        """Compute `rows` once into the shared folder, measuring them on the way."""
        lengths = [
            f"coalesce(octet_length(`{name}`), 0)"
            for name, dtype in rows.dtypes
            if dtype == "string"
        ]
        text_bytes = expr(f"coalesce(sum({' + '.join(['0L', *lengths])}), 0)")
        materialized, metrics = materialize_measured(rows, text_bytes=text_bytes)
        return cls(materialized, **metrics)

    @property
    def n_bytes(self) -> int:
        return (
            self.n_rows * (_ROW_OVERHEAD_BYTES + 8 * len(self.rows.columns))
            + self.text_bytes
        )

    @property
    def is_small(self) -> bool:
        """Whether this table is small enough to broadcast, which avoids shuffling the other side."""
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def select(self, *columns: str | Column) -> Self:
        """Select and optionally rename columns. The measured size remains an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: str) -> Self:
        """Filter rows by `condition`. The measured size remains an upper bound."""
        return replace(self, rows=self.rows.where(condition))

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Perform a null-safe join with `rows` on the left and this table on the right."""
        if self.is_small:
            return join_null_safe(rows, broadcast(self.rows), keys, how)
        return salted_join(rows, self.rows, keys, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join that salts the hot keys of `rows` and replicates only their `lookup` rows.

    The number of salt buckets per key is estimated from a sample, which affects load balance but never the result.
    The salt comes from the input partition ID, so it spreads identical rows and is stable across retries.
    """
    key_hash = xxhash64(*keys)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK)
    hot_keys = materialize(
        rows.sample(fraction, seed=0)
        .groupBy(key_hash.alias("_key_hash"))
        .agg(ceil(count("*") / (fraction * ROWS_PER_TASK)).cast("int").alias("_splits"))
        .where("_splits > 1")
        .orderBy(desc("_splits"))
        .limit(MAX_HOT_KEYS)
    )

    def add_split_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )

    splits = coalesce("_splits", lit(1))
    left = add_split_counts(rows).select(
        *rows.columns, pmod(spark_partition_id(), splits).alias("_salt")
    )
    right = add_split_counts(lookup).select(
        *lookup.columns, explode(sequence(lit(0), splits - 1)).alias("_salt")
    )
    return join_null_safe(left, right.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
