"""Tests for strict JSON parsing. The malformed documents are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import map_from_entries

from lauter.functions import json_text
from tests.test_text import apply_to_texts

NOT_ARRAYS_OF_OBJECTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        "{}",
        '{"id":"a"}',
        "<html>",
        "[",
        '[{"id":"a"}',
        '[{"id":"a"},{"id"',
    ),
    *("[{}] x", "[{}]]", '[{1.50: "a"}]', "[1.50]"),
    *(
        "[{}],[{}]",
        "[{}][{}]",
        "[{},]",
        '[{"id":"a",}]',
        "[{'id':'a'}]",
        "[{id:1}]",
        '[{"x":NaN}]',
        '[{"id":01}]',
    ),
    *(
        '[{"id":1.}]',
        '[{"id":1.50.2}]',
        '[{"id":-}]',
        '[{"x":"a\tb"}]',
        '[{"x":"\\q"}]',
        "[{}] // note",
        "[null]",
    ),
    *(
        "[{},null]",
        "[{},1]",
        "[1,{}]",
        "[{},[]]",
        "[[{}]]",
        '[""]',
        '["{}"]',
        "[true]",
        '[{}]],"x":[1',
    ),
]


@pytest.mark.parametrize(
    "parse",
    [
        json_text.count_records,
        json_text.record_keys,
        lambda text: json_text.parse_records(text, ["id"]),
    ],
)
def test_accepts_only_valid_arrays_of_objects(spark, parse):
    parsed = apply_to_texts(
        spark, parse, [*NOT_ARRAYS_OF_OBJECTS, "[]", ' [ {} ,\n{"id": null} ] ']
    )
    assert {text for text, value in parsed.items() if value is not None} == {
        "[]",
        ' [ {} ,\n{"id": null} ] ',
    }


def test_parses_values_as_strings(spark):
    expected = {
        '{"id": "\\u00e9\\n\\"\\ud83c\\udf7a"}': 'é\n"🍺',
        '{"id": true}': "true",
        '{"id": null}': None,
        '{"ID": "a", "inner": {"id": "b"}}': None,
        '{"id": {"a": [1, 2.5, null], "id": 7.25}}': '{"a":[1,2.5,null],"id":7.25}',
        '{"id": "says \\"id\\": 1.50, twice"}': 'says "id": 1.50, twice',
        '{"id" :\n-97.10 }': "-97.10",
        '{"id": {"id": 45.123456789, "b": [-0.0007, "1.50"]}}': '{"id":45.123456789,"b":[-0.0007,"1.50"]}',
        '{"\\u0069d": -0.0007}': "-0.0007",
        '{"id"' + " " * 100 + ": -0.0007}": "-0.0007",
        '{"a": "\\\\", "b": 1.50, "id": ": 1.50, "}': ": 1.50, ",
        '{"a": [' + '"\\n", 1, ' * 50_000 + '2], "id": 1e3}': "1e3",
    }
    assert (
        apply_to_texts(
            spark, lambda text: json_text.parse_record(text, ["id"])["id"], expected
        )
        == expected
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(
            r"-?(0|[1-9][0-9]{0,22})(\.0{0,4}[0-9]{1,12})?([eE][+-]?[0-9]{1,3})?",
            fullmatch=True,
        ),
        min_size=30,
    )
)
def test_preserves_number_formatting(spark, numbers):
    expected = {
        f'[{{"id":{number}}}]': [number]
        for number in [*numbers, "-0", "-0.0007886", "12345678.5", "50.0"]
    }
    assert (
        apply_to_texts(
            spark, lambda text: json_text.parse_records(text, ["id"])["id"], expected
        )
        == expected
    )


def test_first_record_keys_requires_valid_array_starting_with_object(spark):
    expected = {' [ {"a": null, "b": {"c": 1}}, 7]': ["a", "b"], "[{}]": []}
    expected |= dict.fromkeys(
        [
            None,
            "[]",
            '{"a": 1}',
            '["{\\"a\\": 1}"]',
            '[null, {"a": 1}]',
            '[{"a": 1}, {"a"',
        ]
    )
    assert apply_to_texts(spark, json_text.first_record_keys, expected) == expected


def test_detects_json_value_types(spark):
    line = '{"a": "[1]", "b": [1], "c": "7", "d": -7e1, "e": false, "f": {"g": 1, "g": 2}, "h\\"": null, "": ""}'
    expected_types = {
        "a": "string",
        "b": "array",
        "c": "string",
        "d": "number",
        "e": "boolean",
        "f": "object",
    }
    expected_types |= {'h"': None, "": "string"}
    actual = apply_to_texts(
        spark,
        lambda text: map_from_entries(json_text.json_value_types(text)),
        [line, line[:-1], "[]"],
    )
    assert actual == {line: expected_types, line[:-1]: None, "[]": None}
