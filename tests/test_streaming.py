"""Check that streaming results match batch results regardless of row order, micro-batch boundaries or restarts."""

import json
import random
import re

import pytest

from lauter.plans.explore import listings_in
from lauter.plans.silver import write_silver
from lauter.sources.json_lines import bronze_json_scan, land_lines
from lauter.sources.tables import SCHEMAS, stream_table
from lauter.sql_checks import expected_sql
from lauter.streaming import completion, gold, health, pages, silver
from lauter.streaming.running import await_queries
from lauter.streaming.type_counts import (
    stream_current_type_counts,
    track_type_counts,
    type_counts,
)
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    day,
    get_file_mtimes,
    create_df,
    local,
    probe,
    record,
    run_sql,
    snapshot_rows,
    timestamped_silver_rows,
    read_table_rows,
    write_tables,
)


def split_valid_and_corrupt(data_dir):
    """Return the expected silver rows for valid lines and the expected quarantine rows for corrupt lines."""
    rows = run_sql(expected_sql(bronze_json_scan), data_dir).to_pylist()
    valid_rows = [row for row in rows if row["corrupt_line"] is None]
    return timestamped_silver_rows(valid_rows), [
        {"value": row["corrupt_line"]} for row in rows if row["corrupt_line"]
    ]


def split_into_deliveries(data_dir):
    """Shuffle the rows of each input table and split them into three deliveries."""
    tables = {name: read_table_rows(data_dir, name) for name in SCHEMAS}
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    return [{name: rows[n::3] for name, rows in tables.items()} for n in range(3)]


def remove_last_batch_commit(lake):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in local(lake.path("checkpoints")).glob("*/commits"):
        latest_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("query", "job", "inputs", "read"),
    [
        (
            pages.stream_pages_to_bronze,
            pages.land_pages,
            ["api_pages"],
            pages.landed_records,
        ),
        (
            health.stream_health_windows,
            health.monitor_health,
            ["api_probes"],
            health.hourly_health,
        ),
        (
            completion.stream_run_completion,
            completion.track_runs,
            ["load_runs", "api_pages"],
            completion.run_progress,
        ),
        (
            stream_current_type_counts,
            track_type_counts,
            ["brewery_snapshots"],
            type_counts,
        ),
    ],
    ids=["pages", "health", "completion", "type_counts"],
)
def test_streams_are_idempotent_across_restarts_and_batch_replays(
    spark, lake, awkward_dir, tmp_path, query, job, inputs, read
):
    for delivery in split_into_deliveries(awkward_dir):
        input_dir = write_tables(tmp_path / "inbox", **delivery)
        await_queries(
            job(*(stream_table(spark, input_dir, name) for name in inputs), lake)
        )
        remove_last_batch_commit(lake)
    assert_matches_sql(read(lake), expected_sql(query), awkward_dir)


def update(id, row_id, on=1, **fields):
    return dict(
        row_id=row_id,
        snapshot_date=on and day(on),
        arrived_at=START,
        **record(id, **fields),
    )


def run_type_counts_batch(lake, base_dir, *files):
    """Process the files as one micro-batch and return the finished type counts query."""
    for rows in files:
        input_dir = write_tables(base_dir / "inbox", brewery_snapshots=rows)
    query = track_type_counts(
        stream_table(lake.spark, input_dir, "brewery_snapshots"), lake
    )
    await_queries(query)
    return query


def collect_type_counts(lake):
    return {
        (country, brewery_type): n
        for country, brewery_type, n in type_counts(lake).collect()
    }


def test_type_counts_pass_two_columns_to_pandas_and_update_only_batch_ids(
    lake, tmp_path, capsys
):
    run_type_counts_batch(lake, tmp_path, [update(f"b-{n}", n) for n in range(50)])
    query = run_type_counts_batch(
        lake, tmp_path, [update("b-1", 50, brewery_type="large")]
    )
    assert collect_type_counts(lake) == {("aland", "micro"): 49, ("aland", "large"): 1}
    assert [
        (state.numRowsUpdated, state.numRowsTotal)
        for state in query.lastProgress.stateOperators
    ] == [(1, 50)]

    query.explain()
    (udf_columns,) = re.findall(
        r"FlatMapGroupsInPandasWithState \w+\((.*?)\)", capsys.readouterr().out
    )
    assert len(udf_columns.split(", ")) == 2


def test_type_counts_handle_special_values_and_ordering_edge_cases(lake, tmp_path):
    # Synthetic brewery types that resemble other data types or need escaping.
    brewery_types = [
        None,
        "",
        " ",
        "null",
        "NaN",
        "007",
        "1e3",
        "true",
        '["a", "b"]',
        "\\u0041\\",
        "\0\t\n",
        "é 🍺",
    ]
    special_type_rows = [
        update(f"t-{n}", n, country=" ", brewery_type=brewery_type)
        for n, brewery_type in enumerate(brewery_types)
    ]
    newer_rows = [
        update("", 20, on=2),
        update("huge", 2**63 - 1),
        update("dated", 21),
        update("numbered", -1),
    ]
    older_rows = [
        update("", 22),
        update("huge", 2**63 - 2),
        update("dated", 23, on=None),
        update("numbered", None),
    ]
    older_rows = [row | {"country": "Gone"} for row in older_rows]
    rows_with_nulls = [update(None, 24), update("alone", None, on=None, country=None)]
    expected = {(None, brewery_type): 1 for brewery_type in [*brewery_types, "micro"]}

    run_type_counts_batch(
        lake, tmp_path, special_type_rows * 2, older_rows + newer_rows, rows_with_nulls
    )
    assert collect_type_counts(lake) == expected | {("aland", "micro"): 4}
    run_type_counts_batch(lake, tmp_path, special_type_rows, older_rows)
    assert collect_type_counts(lake) == expected | {("aland", "micro"): 4}
    run_type_counts_batch(
        lake,
        tmp_path,
        [],
        [
            update(row["id"], 30 + n, on=3, country="Bland")
            for n, row in enumerate(newer_rows)
        ],
    )
    assert collect_type_counts(lake) == expected | {("bland", "micro"): 4}


def test_stream_writes_valid_bronze_lines_to_silver(spark, data_dir):
    silver_rows, _ = split_valid_and_corrupt(data_dir)
    assert_same_rows(
        silver.stream_bronze_to_silver(spark, data_dir, at=START), silver_rows
    )


def test_lines_reach_silver_or_quarantine_exactly_once_across_restarts(
    spark, lake, awkward_dir
):
    for delivery in split_into_deliveries(awkward_dir):
        land_lines(
            create_df(spark, "bronze_lines", delivery["bronze_lines"]),
            lake.path("bronze"),
        )
        await_queries(
            silver.refine_arrivals(lake, at=START), silver.quarantine_arrivals(lake)
        )
        remove_last_batch_commit(lake)
    silver_rows, corrupt_rows = split_valid_and_corrupt(awkward_dir)
    assert_same_rows(lake.silver(), silver_rows)
    assert_same_rows(spark.read.text(lake.path("damaged_lines")), corrupt_rows)
    country_rows = [row for row in silver_rows if row["country"] == "united_marches"]
    assert_same_rows(listings_in(lake, country="United Marches"), country_rows)


def read_gold_export(lake):
    lines = local(lake.path("gold")).read_text().splitlines()
    return {row["country"]: row["unique_types"] for row in map(json.loads, lines)}


def test_gold_refreshes_only_when_latest_snapshot_changes(spark, lake, tmp_path):
    def ingest_and_refresh(listings_by_day):
        input_dir = write_tables(
            tmp_path / "inbox", brewery_snapshots=snapshot_rows(listings_by_day)
        )
        await_queries(
            gold.land_snapshots(
                stream_table(spark, input_dir, "brewery_snapshots"), lake
            )
        )
        await_queries(gold.follow_snapshots(lake))
        return get_file_mtimes(f"{lake.root}/gold")

    ingest_and_refresh({1: [record(), record(country="Gone")]})
    assert read_gold_export(lake) == {"aland": 1, "gone": 1}
    ingest_and_refresh({2: [record()]})
    assert read_gold_export(lake) == {"aland": 1}
    gold_mtimes = ingest_and_refresh({2: [record(brewery_type="late")]})
    assert read_gold_export(lake) == {"aland": 2}
    assert ingest_and_refresh({1: [record(brewery_type="too late")]}) == gold_mtimes
    assert ingest_and_refresh({}) == gold_mtimes


def test_gold_refreshes_after_silver_overwrites_including_empty(spark, lake):
    await_queries(gold.follow_silver(lake))
    assert not lake.has("gold")
    for countries in (["a", "b"], ["b"], []):
        write_silver(
            create_df(
                spark,
                "brewery_records",
                [record(country=country) for country in countries],
            ),
            lake,
        )
        await_queries(gold.follow_silver(lake))
        assert (
            read_gold_export(lake)
            == dict(spark.table("breweries_by_country").collect())
            == dict.fromkeys(countries, 1)
        )

    gold_mtimes = get_file_mtimes(f"{lake.root}/gold")
    await_queries(gold.follow_silver(lake))
    assert get_file_mtimes(f"{lake.root}/gold") == gold_mtimes


def test_gold_ignores_failed_or_in_progress_silver_overwrite(spark, lake):
    write_silver(create_df(spark, "brewery_records", [record(country="a")]), lake)
    with pytest.raises(Exception, match="xxx"):
        write_silver(
            create_df(spark, "brewery_records", [record(country="b", city="x" * 300)]),
            lake,
        )
    await_queries(gold.follow_silver(lake))
    assert read_gold_export(lake) == {"a": 1}

    write_silver(create_df(spark, "brewery_records", [record(country="c")]), lake)
    with lake.changing_silver("another job"):
        await_queries(gold.follow_silver(lake))
    assert read_gold_export(lake) == {"a": 1}


def test_health_monitor_drops_probes_older_than_watermark(spark, lake, tmp_path):
    input_dir = write_tables(
        tmp_path / "inbox", api_probes=[probe(1), probe(2, at=600)]
    )
    query = health.monitor_health(
        stream_table(spark, input_dir, "api_probes"),
        lake,
        "1 second",
        forget_after="2 hours",
    )
    try:
        query.processAllAvailable()
        write_tables(
            tmp_path / "inbox",
            api_probes=[probe(3), probe(2, at=600), probe(4, at=601)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        row.n_probes
        for row in health.hourly_health(lake).orderBy("window_start").collect()
    ] == [1, 2]
