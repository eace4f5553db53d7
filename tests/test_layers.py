"""Tests for the bronze, silver and gold layers written by the batch jobs."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, raise_error

from lauter.plans import compaction, explore
from lauter.plans.bronze import bronze_load, write_bronze
from lauter.plans.gold import publish_gold
from lauter.plans.refresh import layer_write_report, raw_to_silver, write_layers
from lauter.plans.restart import ResumableRefresh, refresh_restart
from lauter.plans.silver import transform_to_silver, silver_refine, write_silver
from lauter.sources import formats
from lauter.sources.files import HadoopFiles
from lauter.sources.lake import Lake, IncompleteSilverError
from lauter.spec import PLACE_COLUMNS, RECORD_FIELDS, DatasetSpec
from lauter.sql_checks import expected_sql
from tests.support import (
    START,
    assert_same_rows,
    to_multiset,
    get_file_mtimes,
    create_df,
    local,
    place_of,
    record,
    collect_rows,
    run_sql,
    timestamped_silver_rows,
    read_table_rows,
    drop_keys,
    write_tables,
)


def create_listings_df(spark, *records):
    return create_df(spark, "brewery_records", records)


def test_silver_cleans_and_timestamps_every_record(spark, data_dir):
    expected = timestamped_silver_rows(read_table_rows(data_dir, "brewery_records"))
    assert_same_rows(silver_refine(spark, data_dir, at=START), expected)


def test_raw_to_silver_transforms_all_loaded_records(spark, data_dir):
    bronze_rows = run_sql(expected_sql(bronze_load), data_dir).to_pylist()
    assert_same_rows(
        raw_to_silver(spark, data_dir, at=START), timestamped_silver_rows(bronze_rows)
    )


def test_write_reports_match_written_data(spark, data_dir):
    locations = [place_of(row) for row in read_table_rows(data_dir, "brewery_records")]
    countries = {location[0] for location in locations}
    fields = ",".join(RECORD_FIELDS)
    assert [
        tuple(row.values())
        for row in collect_rows(layer_write_report(spark, data_dir, at=START))
    ] == [
        ("bronze", len(locations), "raw/breweries/api/", fields, 0, START),
        (
            "silver",
            len(locations),
            "silver/breweries/",
            f"{fields},transformed_at",
            len(set(locations)),
            START,
        ),
        (
            "gold",
            len(countries),
            "gold/breweries/by_location.json",
            "country,unique_types",
            0,
            START,
        ),
    ]


def test_report_timestamp_matches_stored_timestamp(spark, lake):
    report = write_silver(
        create_listings_df(spark, record(city="a"), record(city="b")), lake
    )
    assert {row["transformed_at"] for row in collect_rows(lake.silver())} == {
        report.written_at
    }


def test_second_refresh_overwrites_all_layers(spark, lake):
    write_layers(create_listings_df(spark, record(country="Gone")), lake)
    write_layers(
        create_listings_df(spark, record(country=" ", brewery_type=None)), lake
    )

    export_path = local(lake.path("gold"))
    assert list(map(json.loads, export_path.read_text().splitlines())) == [
        {"country": None, "unique_types": 0}
    ]
    assert collect_rows(spark.table("breweries_by_country")) == [
        {"country": None, "unique_types": 0}
    ]
    assert [folder.parents[1] for folder in local(lake.root).rglob("country=gone")] == [
        local(lake.path("retired"))
    ]
    assert not list(local(lake.root).rglob("_temporary*"))
    assert lake.bronze().count() == 1


def test_failed_writes_leave_existing_layers_readable(spark, lake):
    write_layers(create_listings_df(spark, record("old")), lake)
    with pytest.raises(Exception, match="executor lost"):
        write_bronze(
            lake.bronze().withColumn(
                "id", raise_error(lit("executor lost")).cast("string")
            ),
            lake,
        )
    with pytest.raises(Exception, match="xxx"):
        write_silver(
            create_listings_df(
                spark, record("new"), record("unnameable", city="x" * 300)
            ),
            lake,
        )
    assert [
        [row.id for row in layer_df.collect()]
        for layer_df in (lake.bronze(), lake.silver())
    ] == [["old"], ["old"]]
    assert publish_gold(lake).num_records == 1

    write_layers(create_listings_df(spark), lake)
    assert lake.bronze().isEmpty() and lake.silver().isEmpty()


def test_gold_is_not_published_during_concurrent_silver_write(spark, lake):
    write_layers(create_listings_df(spark, record()), lake)
    gold_mtimes = get_file_mtimes(f"{lake.root}/gold")
    with lake.changing_silver("another job"), pytest.raises(IncompleteSilverError):
        publish_gold(lake)
    assert get_file_mtimes(f"{lake.root}/gold") == gold_mtimes
    with pytest.raises(
        IncompleteSilverError, match="changed while"
    ), lake.reading_finished_silver():
        write_silver(create_listings_df(spark, record()), lake)


def test_non_utf8_locale_fails_before_silver_is_overwritten(spark, lake):
    write_silver(create_listings_df(spark, record()), lake)
    system = spark._jvm.System
    original_encoding = system.setProperty("sun.jnu.encoding", "US-ASCII")
    try:
        with pytest.raises(OSError, match="UTF-8 locale"):
            write_silver(create_listings_df(spark, record(city="Köln")), lake)
    finally:
        system.setProperty("sun.jnu.encoding", original_encoding)
    assert lake.silver().first().city == "port"


def test_write_layers_supports_custom_dataset_spec(spark, tmp_path):
    spec = DatasetSpec(
        "shops",
        ("shop", "region", "trade"),
        ("region",),
        ("region",),
        "trade",
        "shops_by_region",
    )
    lake = Lake(spark, str(tmp_path), spec)
    write_layers(
        spark.createDataFrame(
            [("a", "Far East", "tea"), ("b", "far east ", "ink")], list(spec.fields)
        ),
        lake,
    )
    assert collect_rows(spark.table("shops_by_region")) == [
        {"region": "far_east", "unique_types": 2}
    ]
    assert (tmp_path / "silver/shops/region=far_east").is_dir()


def test_all_null_columns_require_explicit_schema(spark, lake):
    write_layers(create_listings_df(spark, record()), lake)
    assert "address_3" in lake.bronze().columns
    assert "address_3" not in formats.read_json(spark, lake.path("bronze")).columns


def test_lookup_prunes_other_state_partitions(spark, lake):
    write_silver(
        create_listings_df(
            spark,
            record("in", state="New Moor", city=None),
            record("out", state="Old Moor"),
        ),
        lake,
    )
    for file in local(lake.path("silver")).glob("*/state=old_moor/*/*.parquet"):
        file.write_text("deliberately not Parquet")
    assert [
        row.id
        for row in explore.listings_in(
            lake, country=" ALAND", state="new  moor"
        ).collect()
    ] == ["in"]


def test_lookup_lists_only_matching_partition(spark, lake):
    countries = [
        "a",
        "a/b",
        "[a]",
        "{a,b}",
        "a}",
        "*",
        "a\\",
        "x=y%41:'",
        "007",
        "é 🍺",
    ]
    write_silver(
        create_listings_df(
            spark, *(record(country, country=country) for country in countries)
        ),
        lake,
    )
    for country in countries:
        result_df = explore.listings_in(lake, country=country, city="Port")
        assert [(row.id, row.country) for row in result_df.collect()] == [
            (country, country.replace(" ", "_"))
        ]
        assert len(result_df.inputFiles()) == 1


@pytest.mark.parametrize(
    ("place", "ids"),
    [
        ({"city": "PORT"}, ["a", "b"]),
        ({"country": "Nowhere"}, []),
        ({"country": " "}, []),
        ({}, ["a", "b"]),
    ],
)
def test_lookup_handles_partial_filters_and_no_matches(spark, lake, place, ids):
    write_silver(
        create_listings_df(spark, record("a"), record("b", country=None)), lake
    )
    assert sorted(row.id for row in explore.listings_in(lake, **place).collect()) == ids


def test_all_layers_can_be_queried_in_sql(spark, lake):
    write_layers(create_listings_df(spark, record()), lake)
    views = explore.register_views(lake)
    assert [spark.sql(f"SELECT country FROM {view}").first()[0] for view in views] == [
        "Aland",
        "aland",
        "aland",
    ]


def test_exploration_sample_takes_up_to_100_rows_per_country(spark, data_dir):
    records = read_table_rows(data_dir, "brewery_records")
    sample = collect_rows(explore.exploration_sample(spark, data_dir))
    country_counts = Counter(place_of(row)[0] for row in records)
    sample_counts = Counter(
        (row["silver_country"], row["country_rows"]) for row in sample
    )
    assert sample_counts == {
        (country, n): min(n, 100) for country, n in country_counts.items()
    }
    assert all(row["silver_country"] == place_of(row)[0] for row in sample)
    assert not to_multiset(
        drop_keys(row, "silver_country", "country_rows") for row in sample
    ) - to_multiset(records)


def test_collect_to_pandas_raises_above_max_rows(spark):
    with pytest.raises(ValueError, match="more than 5 rows"):
        explore.collect_to_pandas(spark.range(6), max_rows=5)


def test_resumed_refresh_reuses_bronze_and_rewrites_partial_silver(spark, lake):
    records_df = create_listings_df(spark, record("a"), record("b", country="Bland"))
    unreadable_df = records_df.withColumn(
        "id", raise_error(lit("the source is gone")).cast("string")
    )
    ResumableRefresh(lake, "monday").run(records_df, attempt=1, stop_after="bronze")
    write_silver(records_df.where("id = 'a'"), lake)
    bronze_mtimes = get_file_mtimes(lake.path("bronze"))

    assert [
        write.layer
        for write in ResumableRefresh(lake, "monday").run(unreadable_df, attempt=2)
    ] == ["silver", "gold"]
    assert (
        get_file_mtimes(lake.path("bronze")) == bronze_mtimes
        and lake.silver().count() == 2
    )

    lake_mtimes = get_file_mtimes(lake.root)
    assert ResumableRefresh(lake, "monday").run(unreadable_df, attempt=3) == []
    assert get_file_mtimes(lake.root) == lake_mtimes


def test_finished_excludes_layers_from_another_refresh(spark, lake):
    records_df = create_listings_df(spark, record())
    ResumableRefresh(lake, "monday").run(records_df)
    ResumableRefresh(lake, "tuesday").run(records_df, stop_after="bronze")
    assert list(ResumableRefresh(lake, "tuesday").finished()) == ["bronze"]
    assert not ResumableRefresh(lake, "monday").finished()


@pytest.mark.parametrize(
    ("countries", "counts"),
    [
        (
            ["007", "7", "a/b", "A/B ", "é 🍺", "null", "", " ", None],
            [(27, 8), (27, 5), (6, 5)],
        ),
        ([None], [(3, 0), (3, 0), (1, 0)]),
        ([], [(0, 0), (0, 0), (0, 0)]),
    ],
    ids=["odd", "null", "empty"],
)
def test_resumed_refresh_counts_duplicates_and_unusual_partition_values(
    spark, tmp_path, countries, counts
):
    records = [
        record(None, country=country, city=city)
        for country in countries
        for city in ("Port", "Port", None)
    ]
    report = refresh_restart(
        spark, write_tables(tmp_path, brewery_records=records)
    ).collect()
    assert [row[:2] for row in report] == [("bronze", 1), ("silver", 2), ("gold", 2)]
    assert [row[2:] for row in report] == counts


def test_completion_markers_are_validated_against_existing_scans_without_relisting(
    spark, lake, monkeypatch
):
    refresh = ResumableRefresh(lake, "monday")
    refresh.run(create_listings_df(spark, record()))
    transform_to_silver(create_listings_df(spark, record())).write.parquet(
        lake.path("silver"), mode="append", partitionBy=list(PLACE_COLUMNS)
    )
    scans = {"bronze": lake.bronze(), "silver": lake.silver(), "gold": lake.gold()}
    for layer in scans:
        monkeypatch.setattr(
            lake, layer, lambda: pytest.fail("a layer was listed again")
        )
    assert list(refresh.finished(scans)) == ["bronze"]


@pytest.fixture
def fragmented(spark, lake):
    """Write a silver layer with many small files per partition and return its rows."""
    records = [record("copy")] * 230 + [
        record(str(n), city=city) for city in ("a/b", None) for n in range(10)
    ]
    formats.write_partitioned(
        transform_to_silver(create_listings_df(spark, *records), at=START).repartition(
            6
        ),
        lake.path("silver"),
        PLACE_COLUMNS,
    )
    return collect_rows(lake.silver())


def test_compaction_bounds_file_size_and_preserves_rows(lake, fragmented):
    report = compaction.compact_silver(lake, max_file_rows=10)
    assert_same_rows(lake.silver(), fragmented)
    assert (
        lake.spark.read.parquet(report.details["retired"]).count()
        == report.num_records
        == 250
    )

    ids_by_city = defaultdict(list)
    for row in fragmented:
        ids_by_city[row["city"]].append(row["id"])
    layout = compaction.describe_file_layout(lake).collect()
    assert {row.city: (row.n_rows, row.n_ids) for row in layout} == {
        city: (len(ids), len(set(ids))) for city, ids in ids_by_city.items()
    }
    assert all(
        row.n_rows / 10 <= row.n_files <= row.n_rows / 5 and row.max_file_rows <= 10
        for row in layout
    )
    assert sum(row.n_files for row in layout) == len(
        list(local(lake.path("silver")).rglob("*.parquet"))
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, lake, fragmented):
    compact_df = transform_to_silver(
        create_listings_df(spark, record(country="Tidy é")), at=START
    )
    formats.write_partitioned(
        compact_df, lake.path("silver"), PLACE_COLUMNS, keep_others=True
    )
    files_before = lake.silver_files()
    assert compaction.compact_silver(lake).details["n_partitions"] == 3
    files_after = lake.silver_files()
    assert [file.partition("/")[0] for file in files_before & files_after] == [
        "country=tidy_é"
    ]
    assert (
        compaction.compact_silver(lake).num_records == 0
        and lake.silver_files() == files_after
    )


def test_compaction_interrupted_between_moves_recovers_without_data_loss(
    lake, fragmented, monkeypatch
):
    def fail_on_second_move(source, target):
        if target.startswith(lake.path("silver")):
            raise OSError("stopped")
        HadoopFiles.move(lake.files, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(lake.files, "move", fail_on_second_move)
        compaction.compact_silver(lake)
    compaction.compact_silver(lake)
    assert_same_rows(lake.silver(), fragmented)
