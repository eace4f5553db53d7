"""Tests for data quality audits and repairs that have no reference SQL, using plain Python implementations."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lauter.quality import rule_tables, spellings
from lauter.quality.duplicates import duplicate_listing_groups
from lauter.quality.places import approx_hot_partitions, consolidate_places
from lauter.quality.type_model import (
    brewery_type_prediction,
    fill_and_evaluate,
    predict_types,
    train_type_model,
)
from lauter.sources.tables import read_table, create_small_df
from lauter.spec import TEXT_FIELDS
from tests.support import (
    assert_same_rows,
    to_multiset,
    create_df,
    find_connected_components,
    normalized,
    place_of,
    record,
    collect_rows,
    read_table_rows,
    drop_keys,
)


def apply_reference_rules(data_dir):
    """Apply the repair rules in plain Python and return the cleaned rows and per-rule hit counts."""
    rules = sorted(
        read_table_rows(data_dir, "repair_rules"), key=lambda rule: rule["rule_id"]
    )
    hits = Counter()

    def apply_stage(stage, field, value):
        for rule in rules:
            if (
                (rule["stage"], rule["column_name"]) == (stage, field)
                and rule["find_text"]
                and value is not None
            ):
                hits[rule["rule_id"]] += rule["find_text"] in value
                value = value.replace(rule["find_text"], rule["replace_text"])
        return value

    cleaned_rows = [
        {
            "id": row["id"],
            **{
                f: apply_stage("after", f, normalized(apply_stage("before", f, row[f])))
                for f in TEXT_FIELDS
            },
        }
        for row in read_table_rows(data_dir, "brewery_records")
    ]
    return cleaned_rows, [
        drop_keys(rule, "find_text", "replace_text") | {"n_rows": hits[rule["rule_id"]]}
        for rule in rules
    ]


def test_rule_table_repairs_and_hit_counts_match_reference(spark, data_dir):
    expected_rows, expected_hits = apply_reference_rules(data_dir)
    assert_same_rows(rule_tables.repair_with_rule_table(spark, data_dir), expected_rows)
    assert_same_rows(rule_tables.repair_rule_hits(spark, data_dir), expected_hits)


@pytest.mark.parametrize("rules_per_pass", [1, 2, 3])
def test_rule_table_supports_multiple_passes(spark, awkward_dir, rules_per_pass):
    records_df = read_table(spark, awkward_dir, "brewery_records").select(
        "id", *TEXT_FIELDS
    )
    rules_df = read_table(spark, awkward_dir, "repair_rules")
    expected_rows, expected_hits = apply_reference_rules(awkward_dir)
    assert_same_rows(
        rule_tables.apply_rule_table(records_df, rules_df, rules_per_pass),
        expected_rows,
    )
    assert_same_rows(
        rule_tables.count_rule_hits(records_df, rules_df, rules_per_pass), expected_hits
    )


def test_duplicate_groups_match_connected_components(spark, data_dir, final_edges):
    keys_by_id = defaultdict(set)
    ids_by_key = defaultdict(set)
    for row in read_table_rows(data_dir, "brewery_records"):
        if row["id"] is not None:
            digits = re.sub("[^0-9]", "", row["phone"] or "")
            address = (normalized(row["name"]), normalized(row["street"]))
            match_keys = [
                key
                for key, is_valid in [
                    (digits, digits.strip("0")),
                    (address, all(address)),
                ]
                if is_valid
            ]
            keys_by_id[row["id"]].update(match_keys)
            for key in match_keys:
                ids_by_key[key].add(row["id"])

    groups = find_connected_components(
        keys_by_id,
        lambda id: (other_id for key in keys_by_id[id] for other_id in ids_by_key[key]),
    )
    expected = [
        {"id": id, "group_id": min(group), "group_size": len(group)}
        for group in groups
        for id in group
    ]
    assert_same_rows(duplicate_listing_groups(spark, data_dir), expected)


def test_hot_partitions_have_at_least_one_percent_of_rows(spark, data_dir):
    sizes = Counter(map(place_of, read_table_rows(data_dir, "brewery_records")))
    expected = Counter(
        (*partition, n, sizes.total())
        for partition, n in sizes.items()
        if 100 * n >= sizes.total()
    )
    assert (
        Counter(map(tuple, approx_hot_partitions(spark, data_dir).collect()))
        == expected
    )


def test_consolidation_merges_spellings_and_fills_only_unambiguous_states(spark):
    records = [
        *[record("usual", country="Ostrévia", city="Köln")] * 2,
        record("unaccented", country="Ostrevia", city="\tKoln"),
        record("stateless", country="Ostrévia", state=None, city="Koln"),
        *(
            record(f"twin in {state}", state=state, city="Twin")
            for state in ("North", "South", None)
        ),
    ]
    consolidated_df = consolidate_places(create_df(spark, "brewery_records", records))
    assert {
        row.id: (row.country, row.state, row.city) for row in consolidated_df.collect()
    } == {
        **dict.fromkeys(
            ["usual", "unaccented", "stateless"], ("ostrévia", "north", "köln")
        ),
        "twin in North": ("aland", "north", "twin"),
        "twin in South": ("aland", "south", "twin"),
        "twin in None": ("aland", None, "twin"),
    }


def test_null_state_and_corrupted_records_count_towards_most_common_spelling(spark):
    # The corrupted spellings are synthetic.
    records = [
        *[record(state=None, city="Köln")] * 3,
        *[record(city="K\ufffdln")] * 2,
        *[record(city="Koln")] * 4,
    ]
    consolidated_df = consolidate_places(
        create_df(spark, "brewery_records", [*records, record(city="Unkn\ufffdwn")])
    )
    location_counts = Counter(
        (row.state, row.city) for row in consolidated_df.collect()
    )
    assert location_counts == {("north", "köln"): 9, ("north", "unkn\ufffdwn"): 1}


def test_corrupted_names_of_same_shape_produce_few_candidate_pairs(spark):
    # The names and their corruption are synthetic.
    rng = random.Random(1)
    names = ["".join(rng.choices("абвгдежзиклмнопрстуф", k=16)) for _ in range(3000)]
    corrupted = {
        "".join("\ufffd" if rng.random() < 0.3 else letter for letter in name): name
        for name in names
    }
    corrupted = {value: name for value, name in corrupted.items() if value != name}
    schema = "field string, value string"
    input_dfs = (
        create_small_df(spark, [("name", value) for value in values], schema)
        for values in (names, corrupted)
    )
    assert spellings._with_corruption_patterns(*input_dfs).count() < 0.002 * len(
        names
    ) * len(corrupted)

    records_df = create_df(
        spark, "brewery_records", [record(name=name) for name in [*names, *corrupted]]
    )
    assert {
        row.damaged: row.suggestion
        for row in spellings.suggest_repairs(records_df).collect()
    } == corrupted


def read_labelled_records(data_dir):
    for row in read_table_rows(data_dir, "brewery_records"):
        label = (row["brewery_type"] or "").strip(" ").lower() or None
        held_out = bool(label and row["id"] and row["id"][-1] in "012")
        yield {
            "id": row["id"],
            "name": row["name"],
            "label": label,
            "held_out": held_out,
        }


def test_predicts_known_type_for_every_unlabelled_or_held_out_row(spark, data_dir):
    rows = list(read_labelled_records(data_dir))
    predictions = collect_rows(brewery_type_prediction(spark, data_dir))
    assert to_multiset(
        drop_keys(row, "predicted_type") for row in predictions
    ) == to_multiset(row for row in rows if row["held_out"] or not row["label"])
    known_types = {row["label"] for row in rows if not row["held_out"]} - {None}
    assert {row["predicted_type"] for row in predictions} <= known_types


def test_model_beats_majority_class_baseline_on_held_out_rows(spark, sample_dir):
    label_counts = Counter(
        row["label"]
        for row in read_labelled_records(sample_dir)
        if row["label"] and not row["held_out"]
    )
    ((majority_class, _),) = label_counts.most_common(1)
    held_out = brewery_type_prediction(spark, sample_dir).where("held_out").collect()
    accuracy_gain = sum(
        (row.predicted_type == row.label) - (majority_class == row.label)
        for row in held_out
    ) / len(held_out)
    assert len(held_out) >= 500 and accuracy_gain >= 0.3


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out = [record("id-0", brewery_type="secret")] * 20
    predictions = fill_and_evaluate(
        create_df(spark, "brewery_records", held_out)
    ).collect()
    assert [row.predicted_type for row in predictions] == [None] * 20
    predictions = fill_and_evaluate(
        create_df(spark, "brewery_records", [*held_out, record("id-9", name=None)])
    ).collect()
    assert [row.predicted_type for row in predictions] == ["micro"] * 20


def test_model_retains_rare_feature_in_large_training_set(spark):
    training_df = spark.range(600_005).selectExpr(
        "if(id < 5, 'orchard', 'plain') AS name",
        "'x' AS country",
        "if(id < 5, 'cidery', string(id % 5)) AS label",
    )
    unlabelled_df = create_small_df(
        spark, [("Old Orchard", "x")], "name string, country string"
    )
    assert (
        predict_types(unlabelled_df, train_type_model(training_df))
        .first()
        .predicted_type
        == "cidery"
    )
