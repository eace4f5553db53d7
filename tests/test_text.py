"""Tests for normalizing and repairing names and locations. The corrupted spellings are synthetic."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lauter.functions.text import fold_latin, normalize, redecode
from lauter.operators.cleaning import clean, clean_value
from lauter.sources.tables import create_small_df
from lauter.spec import BREWERIES, RepairRule
from tests.support import normalized


def apply_to_texts(spark, transform, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", transform(col("text"))).collect())


def test_normalize(spark):
    expected = {
        "  New   South Wales ": "new_south_wales",
        "\tCork\n": "_cork_",
        "a\vb": "a_b",
        "\xa0a\xa0b": "\xa0a\xa0b",
        "Köln": "köln",
        "Köln": "koln",
        "a ̈ b": "a_b",
        "İzmir": "izmir",
        "ΟΔΟΣ": "οδος",
        "St. John's": "st._john's",
        "   ": "",
        None: None,
    }
    assert apply_to_texts(spark, normalize, expected) == expected


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text("aZ_-   \t\n\x1f\x85\xa0Éİß́ाЖ🍺", max_size=8),
        min_size=50,
        max_size=100,
    )
)
def test_normalize_matches_python_reference(spark, texts):
    assert apply_to_texts(spark, normalize, texts) == {
        text: normalized(text) for text in texts
    }


def test_accent_folding_changes_only_decomposable_latin_letters(spark):
    expected = {"crème_brûlée": "creme_brulee", "việt": "viet", "ǿǽ": "øæ"}
    expected |= {text: text for text in ("ßłøæ", "йά�", "", None)}
    assert apply_to_texts(spark, fold_latin, expected) == expected


def test_redecode_requires_strictly_valid_utf8(spark):
    double_mojibake = "é".encode().decode("latin-1").encode().decode("latin-1")
    expected = {"KÃ¶ln": "Köln", double_mojibake: "Ã©", "ð\x9f\x8dº": "🍺"}
    expected |= dict.fromkeys(
        ["plain", "Köln", "Ã", "À\x80", "í\xa0\x80", "ô\x90\x80\x80", "Ã©€", None]
    )
    assert apply_to_texts(spark, redecode, expected) == expected


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        (
            "state",
            {"K�rnten": "karnten", "Nieder�sterreich": "niederosterreich", " ": None},
        ),
        (
            "city",
            {
                "Klagenfurt-am-W�rthersee": "klagenfurt-am-worthersee",
                "Château": "château",
            },
        ),
        ("city", {"Klagenfurt am W�rthersee": "klagenfurt_am_w�rthersee"}),
        ("name", {"Château ÂÂ": "ch-teau_--", " ": ""}),
    ],
)
def test_built_in_repairs_apply_per_field_after_normalization(spark, field, expected):
    assert (
        apply_to_texts(spark, lambda text: clean_value(field, text), expected)
        == expected
    )


def test_spec_supports_accent_folding_and_custom_repair_rules(spark):
    rules = (
        RepairRule("name", "cafe_", "$1\\"),
        RepairRule("name", "Caf?", "Café", stage="before"),
        RepairRule("phone", r"\D+(\d)", "$1", regex=True),
    )
    df = create_small_df(
        spark,
        [("Caf? Über", "(1) 2", "As Is")],
        "name string, phone string, street string",
    )
    cleaned_df = clean(df, replace(BREWERIES, repairs=rules, fold_accents=True))
    assert tuple(cleaned_df.first()) == ("$1\\uber", "12", "As Is")


def test_rejects_unknown_partition_key_and_repair_stage():
    with pytest.raises(ValueError, match="county"):
        replace(BREWERIES, partition_keys=("county",))
    with pytest.raises(ValueError, match="during"):
        RepairRule("name", "a", "b", stage="during")
