"""Check queries against hand-computed results on small inputs. All rows, including corrupt ones, are synthetic."""

import pytest

from lauter.catalog import discover_queries
from lauter.spec import RECORD_FIELDS
from tests.support import (
    assert_same_rows,
    day,
    at_minute,
    probe,
    record,
    response,
    run,
    snapshot_rows,
    drop_keys,
    write_tables,
)

DAY = 24 * 60

LISTING_TABLES = {
    "brewery_records": [
        *[record("a", name="Ale", city="Köln", latitude="0.3", longitude="-0.05")] * 2,
        record(
            "b",
            name="ALE ",
            city="Koln",
            brewery_type="Micro",
            latitude="0.39",
            longitude="-0.1",
        ),
        record(
            "b",
            name="Ale",
            city="K�ln",
            brewery_type="Micro",
            latitude="91",
            longitude="-0.1",
        ),
        record(
            "c", name="Ale\t", state=" ", city="Köln", latitude="0", longitude="0.0"
        ),
        record(
            "d",
            name=None,
            city="Köln",
            brewery_type=None,
            latitude="1,5",
            longitude="2",
        ),
        record(
            None,
            name=None,
            country=None,
            state=None,
            city=None,
            brewery_type=None,
            latitude="",
        ),
    ]
}
POPULATED_FIELD_PROFILES = {
    "id": (7, 1, 0, 0, 4, 1),
    "name": (7, 2, 0, 0, 3, 4),
    "brewery_type": (7, 2, 0, 0, 2, 5),
    "city": (7, 1, 0, 5, 3, 4),
    "country": (7, 1, 0, 0, 1, 5),
    "state": (7, 1, 1, 0, 2, 5),
    "latitude": (7, 0, 1, 0, 6, 4),
    "longitude": (7, 1, 0, 0, 4, 5),
}
EXPECTED_FROM_LISTINGS = {
    "explore_types_by_state": [
        ("aland", "north", 2),
        ("aland", None, 1),
        (None, None, 0),
    ],
    "bronze_field_profile": [
        (field, *POPULATED_FIELD_PROFILES.get(field, (7, 7, 0, 0, 0, None)))
        for field in RECORD_FIELDS
    ],
    "duplicate_id_audit": [("a", 2, 1, ""), ("b", 2, 2, "name,city,latitude")],
    "coordinate_validation": [
        ("aland", "ok", 3),
        ("aland", "out_of_range", 1),
        ("aland", "zero", 1),
        ("aland", "malformed", 1),
        (None, "missing", 1),
    ],
    "spelling_lookup": [
        ("name", "Ale", "ale", 3, 2),
        ("name", "ALE ", "ale", 1, 2),
        ("name", "Ale\t", "ale_", 1, 1),
        ("city", "Köln", "köln", 4, 1),
        ("city", "Koln", "koln", 1, 1),
        ("city", "K�ln", "k�ln", 1, 1),
        ("state", "North", "north", 5, 1),
        ("state", " ", "", 1, 1),
        ("country", "Aland", "aland", 6, 1),
    ],
    "damaged_text_audit": [
        ("name", "ale_", False, False, True, 1),
        ("city", "k�ln", True, False, False, 1),
    ],
    "repair_rule_suggestions": [("city", "k�ln", 1, 1, "köln")],
    "split_place_partitions": [
        ("aland", "north", "köln", 3, "aland", "north", "köln"),
        ("aland", "north", "koln", 1, "aland", "north", "köln"),
    ],
    "missing_state_fill": [("aland", "köln", 1, 1, "north", 3)],
    "type_counts_by_level": [
        ("country", "aland", None, None, "micro", 3),
        ("country", "aland", None, None, "Micro", 2),
        ("country", "aland", None, None, None, 1),
        ("state", "aland", "north", None, "micro", 2),
        ("state", "aland", "north", None, "Micro", 2),
        ("state", "aland", "north", None, None, 1),
        ("state", "aland", None, None, "micro", 1),
        ("city", "aland", "north", "köln", "micro", 2),
        ("city", "aland", "north", "köln", None, 1),
        ("city", "aland", "north", "koln", "Micro", 1),
        ("city", "aland", "north", "k�ln", "Micro", 1),
        ("city", "aland", None, "köln", "micro", 1),
        *((level, None, None, None, None, 1) for level in ("country", "state", "city")),
    ],
    "unique_types_by_level": [
        ("country", "aland", None, None, 2, 4),
        ("state", "aland", "north", None, 2, 3),
        ("state", "aland", None, None, 1, 1),
        ("city", "aland", "north", "köln", 1, 2),
        ("city", "aland", "north", "koln", 1, 1),
        ("city", "aland", "north", "k�ln", 1, 1),
        ("city", "aland", None, "köln", 1, 1),
        *((level, None, None, None, 0, 0) for level in ("country", "state", "city")),
    ],
    "type_mix_by_state": [
        ("aland", "north", "micro", 2, 0.5, 0.6),
        ("aland", "north", "Micro", 2, 0.5, 0.4),
        ("aland", None, "micro", 1, 1.0, 0.6),
        ("aland", None, "Micro", 0, 0.0, 0.4),
    ],
    "top_cities_per_state": [
        ("aland", "north", "köln", 1, 2),
        ("aland", "north", "koln", 2, 1),
        ("aland", "north", "k�ln", 3, 1),
    ],
    "geo_grid_density": [(3, -1, 3, 2)],
}

DRIFTED_RECORD = drop_keys(record("b"), "phone") | {"Phone": "1"}
LOG_TABLES = {
    "load_runs": [
        run(1, total=3, per_page=2),
        run(2, source_id=2, total=2, at=60),
        run(
            3,
            source_id=2,
            at=5 * DAY,
            body={"total": " +00 ", "page": 9, "per_page": "5"},
        ),
        run(4, source_id=3, status=None),
        run(5, source_id=3, body="[1]"),
        run(6, source_id=3, body={"Total": 1, "page": 1, "per_page": 1}),
        run(7, source_id=3, body={"total": 2**31, "page": 1, "per_page": 1}),
        run(8, source_id=3, per_page=0),
    ],
    "api_pages": [
        response(1, 1, 1, [record("replaced")], at=1),
        *[response(2, 1, 1, [record("a"), DRIFTED_RECORD], at=9)] * 2,
        response(3, 1, 2, [record("a")], at=3),
        response(4, 2, 1, [record("c")], at=61),
        response(5, 2, 1, [record("refused")], status=500, at=62),
        response(6, 2, 2, "[{", at=63),
    ],
    "api_probes": [
        *[probe(1, run_id=1)] * 2,
        probe(2, status=None, at=DAY - 1),
        probe(3, status=404, at=DAY),
        probe(4, source_id=2, run_id=3, at=5 * DAY),
    ],
}
METADATA_FAILURES = {
    4: "request_failed",
    5: "malformed",
    6: "missing_key",
    7: "not_integer",
    8: "bad_page_size",
}
EXPECTED_FROM_LOGS = {
    "metadata_ingest": [
        (1, 1, "ok", 3, 1, 2, 2),
        (2, 2, "ok", 2, 1, 1, 2),
        (3, 2, "ok", 0, 9, 5, 0),
        *(
            (run_id, 3, failure_reason, None, None, None, None)
            for run_id, failure_reason in METADATA_FAILURES.items()
        ),
    ],
    "load_reconciliation": [
        (1, 1, 3, 2, 2, 3, 2, False),
        (2, 2, 2, 2, 0, 0, 0, False),
        (3, 2, 0, 0, 0, 0, 0, True),
    ],
    "ids_repeated_across_pages": [(1, "a", 2, 2, 1, 2)],
    "source_freshness": [
        (1, 1, at_minute(0), 0, 120.0),
        (2, 3, at_minute(5 * DAY), 0, 0.0),
        (3, None, None, 5, None),
    ],
    "source_health_daily": [
        (1, "20260301", 2, 1, 1, False),
        (1, "20260302", 1, 1, 0, False),
        (2, "20260306", 1, 0, 0, True),
    ],
    "contract_check_all_records": [
        (1, 2, 0, 3, 1, False, True),
        (2, 2, 2, 0, 0, False, False),
    ],
    "contract_key_drift": [
        (1, "phone", "missing", 1, 1, at_minute(0), at_minute(0)),
        (1, "Phone", "extra", 1, 1, at_minute(0), at_minute(0)),
    ],
    "stream_pages_to_bronze": [
        (1, 1, 0, 2, *record("a").values()),
        (1, 1, 1, 2, *record("b").values()),
        (1, 2, 0, 3, *record("a").values()),
        (2, 1, 0, 4, *record("c").values()),
    ],
    "stream_run_completion": [
        (1, 2, 2, at_minute(3)),
        (2, 2, 1, None),
        (3, 0, 0, at_minute(5 * DAY)),
    ],
}

MOVED_RECORD = record("a", country="Bland", brewery_type="nano")
SNAPSHOT_TABLES = {
    "brewery_snapshots": snapshot_rows(
        {
            5: [record("a"), record("b", brewery_type="large")],
            1: [record("a"), record("b"), record(None)],
            2: [record("a"), MOVED_RECORD, record("c", brewery_type=None)],
        }
    )
}
EXPECTED_FROM_SNAPSHOTS = {
    "silver_snapshot_overwrite": [
        ("aland", "north", "port", 2, 2),
        ("bland", "north", "port", 1, 0),
    ],
    "snapshot_changes": [
        (day(2), "a", "changed", "brewery_type,country"),
        (day(2), "b", "removed", None),
        (day(2), "c", "added", None),
        (day(5), "a", "changed", "brewery_type,country"),
        (day(5), "b", "added", None),
        (day(5), "c", "removed", None),
    ],
    "brewery_version_history": [
        (*record("a").values(), 1, day(1), day(2)),
        (*MOVED_RECORD.values(), 2, day(2), day(5)),
        (*record("a").values(), 3, day(5), None),
        (*record("b").values(), 1, day(1), day(2)),
        (*record("b", brewery_type="large").values(), 2, day(5), None),
        (*record("c", brewery_type=None).values(), 1, day(2), day(5)),
    ],
    "gold_daily_trend": [
        (day(1), "aland", 3, 1, None, None),
        (day(2), "aland", 2, 1, -1, 0),
        (day(5), "aland", 2, 2, 0, 1),
        (day(1), "bland", 0, 0, None, None),
        (day(2), "bland", 1, 1, 1, 1),
        (day(5), "bland", 0, 0, -1, -1),
    ],
    "stream_current_type_counts": [
        ("aland", "micro", 1),
        ("aland", "large", 1),
        ("aland", None, 1),
    ],
}

EXAMPLES = {
    name: (tables, rows)
    for tables, results in [
        (LISTING_TABLES, EXPECTED_FROM_LISTINGS),
        (LOG_TABLES, EXPECTED_FROM_LOGS),
        (SNAPSHOT_TABLES, EXPECTED_FROM_SNAPSHOTS),
    ]
    for name, rows in results.items()
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected_rows = EXAMPLES[name]
    result_df = discover_queries()[name](spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in expected_rows],
    )
