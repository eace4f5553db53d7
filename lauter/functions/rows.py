"""Row-level column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Hash the columns into a 128-bit digest (`digest_high`, `digest_low`) to shuffle instead of the full values.

    Spark's hash functions skip nulls, so each value is hashed together with a null flag.
    """
    hash_args = ", ".join(f"isnull(`{column}`), `{column}`" for column in columns)
    return {
        name: expr(f"xxhash64('{name}', {hash_args})")
        for name in ("digest_high", "digest_low")
    }


def differing_fields(left: str, right: str, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs, using null-safe equality."""
    diff_exprs = ", ".join(
        f"if({left}.`{field}` <=> {right}.`{field}`, null, '{field}')"
        for field in fields
    )
    return expr(f"concat_ws(',', {diff_exprs})")


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` so that predicate pushdown cannot inline it into downstream filters."""
    return explode(array(value))
