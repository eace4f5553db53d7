"""Strict JSON parsing.

By default, `from_json` accepts single quotes, ignores trailing content, returns partial results for
corrupt input and reformats numbers. None of these is acceptable during ingestion.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    concat,
    element_at,
    equal_null,
    forall,
    from_json,
    get,
    isnotnull,
    json_object_keys,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substring,
    transform,
    transform_values,
    when,
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_END_MARKER = uuid4().hex
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Numbers that round-trip through Spark unchanged: integers and short decimals of moderate magnitude.
_ROUND_TRIP_NUMBER = r"0|-?[1-9]\d*|-?(?:0\.(?!000)|[1-9]\d{0,6}\.)(?:\d{0,7}[1-9]|0)"
_NUMBER_MARKER = uuid4().hex
# From the previous match, consume strings, round-trip numbers and other tokens, then one number Spark would reformat.
_UP_TO_REFORMATTED_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?:{_ROUND_TRIP_NUMBER})(?![\d.eE]))*+)({_NUMBER})(?=\s*+[,}}\]])'
# Maps the first character of a JSON value to its type. A space indicates a string.
_JSON_TYPES = {
    " ": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}
_JSON_TYPES |= dict.fromkeys("-0123456789", "number")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all references in `body`. Aggregating an empty array binds it without a copy."""
    return aggregate(array(), value, lambda acc, _: acc, lambda bound: body(bound))


def parse_strict(text: Column | str, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null unless it is exactly one well-formed JSON value of that type.

    The text is wrapped in an envelope whose end marker is the second key only if there is no trailing content.
    """
    envelope = from_json(
        concat(lit('{"parts":{"value":'), text, lit(f',"{_END_MARKER}":null}}}}')),
        f"parts map<string, {data_type}>, damage string",
        _STRICT_OPTIONS,
    )
    return _let(
        envelope,
        lambda e: when(
            e.damage.isNull() & (get(map_keys(e.parts), 1) == _END_MARKER),
            e.parts["value"],
        ),
    )


def _parse_preserving_numbers(
    text: Column | str,
    parse: Callable[[Column], Column],
    restore: Callable[[Column], Column],
) -> Column:
    """Apply `parse` while preventing Spark from reformatting numbers, such as -0.0007 to -7.0E-4.

    Affected numbers at any depth are parsed as marker-prefixed strings, and `restore` converts them back.
    """

    def parse_marked(marked: Column) -> Column:
        has_markers = octet_length(marked) > octet_length(text)
        return _let(
            parse(marked),
            lambda value: when(
                has_markers & value.isNotNull(), restore(value)
            ).otherwise(value),
        )

    return _let(
        regexp_replace(text, _UP_TO_REFORMATTED_NUMBER, f'$1"{_NUMBER_MARKER}$2"'),
        parse_marked,
    )


def _restore_numbers(value: Column) -> Column:
    restored = regexp_replace(
        value, f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
    )
    return when(value.contains(_NUMBER_MARKER), restored).otherwise(value)


def _restore_numbers_in_fields(record: Column, fields: Sequence[str]) -> Column:
    return struct(*(_restore_numbers(record[field]).alias(field) for field in fields))


def _string_struct_ddl(fields: Sequence[str]) -> str:
    return f"struct<{', '.join(f'`{field}`: string' for field in fields)}>"


def _parse_object_array(text: Column | str, object_type: str) -> Column:
    parsed = parse_strict(text, f"array<{object_type}>")
    return _let(parsed, lambda objects: when(forall(objects, isnotnull), objects))


def parse_record(text: Column | str, fields: Sequence[str]) -> Column:
    """Parse a JSON object into a struct of string fields. Return null for any other input.

    Keys are case-sensitive. Missing keys become null, extra keys are dropped, and non-string values
    are returned as JSON text.
    """
    return _parse_preserving_numbers(
        text,
        lambda marked: parse_strict(marked, _string_struct_ddl(fields)),
        lambda record: _restore_numbers_in_fields(record, fields),
    )


def parse_records(text: Column | str, fields: Sequence[str]) -> Column:
    """Parse a JSON array of objects, each as in `parse_record`. Return null for any other input."""
    return _parse_preserving_numbers(
        text,
        lambda marked: _parse_object_array(marked, _string_struct_ddl(fields)),
        lambda records: transform(
            records, lambda record: _restore_numbers_in_fields(record, fields)
        ),
    )


def count_records(text: Column | str) -> Column:
    """Return the length of a JSON array of objects without materializing values, or null for any other input."""
    return array_size(_parse_object_array(text, _string_struct_ddl(())))


def parse_record_maps(text: Column | str) -> Column:
    """Parse like `parse_records`, but return maps so that missing keys can be distinguished from null values."""
    return _parse_preserving_numbers(
        text,
        lambda marked: _parse_object_array(marked, "map<string, string>"),
        lambda records: transform(
            records,
            lambda record: transform_values(
                record, lambda _, value: _restore_numbers(value)
            ),
        ),
    )


def record_keys(text: Column | str) -> Column:
    """Return the top-level keys of each element in a JSON array of objects, or null for any other input."""
    return transform(_parse_object_array(text, "map<string, string>"), map_keys)


def first_record_keys(text: Column) -> Column:
    """Return the top-level keys of a JSON array's first element if it is an object, otherwise null."""
    first_record = get(parse_strict(text, "array<string>"), 0)
    return when(text.rlike(r"^\s*\[\s*\{"), json_object_keys(first_record))


def _key_difference(keys: Column | str, other_keys: Column | str) -> Column:
    """Apply `array_except` with a fast path for equal arrays, as most records have exactly the required keys in order."""
    return when(equal_null(keys, other_keys), array().cast("array<string>")).otherwise(
        array_except(keys, other_keys)
    )


def missing_keys(keys: Column | str, required: Sequence[str]) -> Column:
    """Return the required keys missing from `keys`, in the order of `required`."""
    return _key_difference(lit(list(required)), keys)


def extra_keys(keys: Column | str, required: Sequence[str]) -> Column:
    """Return the distinct `keys` that are not in `required`."""
    return _key_difference(keys, lit(list(required)))


def json_value_types(text: Column | str) -> Column:
    """Return a `(key, kind)` struct per top-level key of a JSON object, or null for any other input.

    `kind` is 'array', 'boolean', 'number', 'object' or 'string', or null for a JSON null.
    """
    # Adding a space after every quote doesn't affect JSON validity and makes strings the only values with a leading space.
    values = map_values(
        parse_strict(replace(text, lit('"'), lit('" ')), "map<string, string>")
    )
    type_lookup = map_from_arrays(
        lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
    )

    def infer_types(record: Column) -> Column:
        def build_entry(key: Column) -> Column:
            value = element_at(
                record["values"], array_position(record["keys"], key).cast("int")
            )
            return struct(
                key.alias("key"), type_lookup[substring(value, 1, 1)].alias("kind")
            )

        return when(
            record["values"].isNotNull(),
            transform(array_distinct(record["keys"]), build_entry),
        )

    return _let(
        struct(json_object_keys(text).alias("keys"), values.alias("values")),
        infer_types,
    )
