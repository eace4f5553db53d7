"""Tests for tables that are incrementally updated from daily snapshots."""

import random

from lauter.history.current import current_listings, merge_snapshots, silver_upsert
from lauter.history.partitions import sync_silver
from lauter.sources.tables import read_table
from lauter.sql_checks import expected_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    create_df,
    local,
    record,
    silver_row,
    snapshot_rows,
    read_table_rows,
)


def snapshots(spark, listings_by_day):
    return create_df(spark, "brewery_snapshots", snapshot_rows(listings_by_day))


def test_merge_handles_out_of_order_partial_and_replayed_batches(
    spark, lake, awkward_dir
):
    rows = read_table_rows(awkward_dir, "brewery_snapshots")
    random.Random(1).shuffle(rows)
    for batch in (rows[:50], rows[50:], rows[:80]):
        merge_snapshots(create_df(spark, "brewery_snapshots", batch), lake)
    assert_matches_sql(current_listings(lake), expected_sql(silver_upsert), awkward_dir)


def test_latest_snapshot_with_only_null_ids_marks_all_rows_unlisted(spark, lake):
    merge_snapshots(snapshots(spark, {3: [record(None)]}), lake)
    merge_snapshots(snapshots(spark, {1: [record("a")]}), lake)
    assert [(row.id, row.listed) for row in current_listings(lake).collect()] == [
        ("a", False)
    ]


def test_silver_matches_latest_snapshot_after_sync(spark, lake, awkward_dir):
    rows = read_table_rows(awkward_dir, "brewery_snapshots")
    sync_silver(read_table(spark, awkward_dir, "brewery_snapshots"), lake)
    latest_date = max(row["snapshot_date"] for row in rows)
    expected = [silver_row(row) for row in rows if row["snapshot_date"] == latest_date]
    assert_same_rows(lake.silver().drop("transformed_at"), expected)

    files_before = lake.silver_files()
    assert sync_silver(
        read_table(spark, awkward_dir, "brewery_snapshots"), lake
    ).isEmpty()
    assert lake.silver_files() == files_before


def test_sync_does_not_rescan_input_for_each_day(spark, lake):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    history = snapshots(spark, {n: [record(name=f"day {n}")] for n in range(1, 8)})
    assert (
        sync_silver(history.mapInArrow(count_rows, history.schema), lake).count() == 7
    )
    assert rows_read.value == 3 * 7


def test_daily_sync_updates_only_changed_partitions(spark, lake):
    shifted_listing = record(city="shifted", address_1="x")
    day1_listings = [
        record(city="same"),
        record(city="doubled"),
        record(city="a/b"),
        record(city=None),
        shifted_listing,
    ]
    day2_listings = [
        record(city=" SAME"),
        *[record(city="doubled")] * 2,
        record(city="new"),
    ]
    day2_listings.append(shifted_listing | {"address_1": None, "address_2": "x"})
    sync_silver(snapshots(spark, {1: day1_listings}), lake)
    state_dir = f"{lake.path('silver')}/country=aland/state=north"
    mtimes_before = get_file_mtimes(f"{state_dir}/city=same")

    changes = sync_silver(snapshots(spark, {2: day2_listings}), lake)
    expected_actions = {
        "doubled": "rewrite",
        "shifted": "rewrite",
        "new": "create",
        "a/b": "drop",
        None: "drop",
    }
    assert {row.city: row.action for row in changes.collect()} == expected_actions
    assert get_file_mtimes(f"{state_dir}/city=same") == mtimes_before
    assert {path.name for path in local(state_dir).iterdir()} == {
        "city=same",
        "city=doubled",
        "city=shifted",
        "city=new",
    }
    assert_same_rows(
        lake.silver().drop("transformed_at"), map(silver_row, day2_listings)
    )
    assert sync_silver(snapshots(spark, {2: day2_listings}), lake).isEmpty()
