"""Scalability checks on physical plans: shuffles, column pruning, pushdown and data skew."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from lauter.monitoring.loads import find_cross_page_duplicates, reconcile
from lauter.monitoring.required_keys import check_runs, key_drift
from lauter.operators import joins
from lauter.plans import bronze, restart
from lauter.plans.gate import gate_runs
from lauter.plans.gold import aggregate_gold
from lauter.plans.pages import flatten_page_records
from lauter.plans.silver import transform_to_silver, write_silver
from lauter.sources.lake import Lake
from lauter.sources.tables import read_table
from lauter.spec import RECORD_FIELDS
from tests.support import (
    create_df,
    local,
    get_physical_plan,
    probe,
    record,
    response,
    run,
    write_tables,
)


def test_silver_transform_has_no_shuffle_or_python_udf(spark, sample_dir):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_physical_plan(
            transform_to_silver(read_table(spark, sample_dir, "brewery_records"))
        ),
    )


def test_gold_prunes_silver_scan_to_one_column(spark, lake):
    write_silver(create_df(spark, "brewery_records", [record()]), lake)
    assert re.findall(
        "ReadSchema: (.*)", get_physical_plan(aggregate_gold(lake.silver()))
    ) == ["struct<brewery_type:string>"]


def test_rerunning_completed_refresh_triggers_no_spark_jobs(spark, lake):
    sc = spark.sparkContext
    records_df = create_df(spark, "brewery_records", [record()])

    def get_job_ids():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return set(sc.statusTracker().getJobIdsForGroup())

    restart.ResumableRefresh(lake, "monday").run(records_df)
    job_ids_before = get_job_ids()
    assert restart.ResumableRefresh(lake, "monday").run(records_df, attempt=2) == []
    assert job_ids_before and not get_job_ids() - job_ids_before


def test_layer_counts_are_combined_and_silver_count_is_pushed_down(
    spark, tmp_path, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    restart.refresh_restart(
        spark, write_tables(tmp_path, brewery_records=[record()] * 3)
    ).collect()

    plan = "".join(plans)
    assert "PushedAggregation: [COUNT(*)]" in plan
    assert len(re.findall(r"\) Exchange\n", plan)) == 3
    assert spark.conf.get("spark.sql.sources.useV1SourceList", None) is None


def test_log_reports_do_not_shuffle_response_bodies(spark, sample_dir):
    runs_df, pages_df, probes_df = (
        read_table(spark, sample_dir, name)
        for name in ("load_runs", "api_pages", "api_probes")
    )
    reports = [
        check_runs(pages_df),
        key_drift(runs_df, pages_df),
        reconcile(runs_df, pages_df),
        find_cross_page_duplicates(pages_df),
    ]
    for report_df in [*reports, gate_runs(runs_df, probes_df)]:
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput (.*)", get_physical_plan(report_df)
        )
        assert shuffle_inputs and not any(
            re.search(r"\bbody#", columns) for columns in shuffle_inputs
        )


def test_loads_shuffle_bodies_only_for_pages_with_multiple_responses(
    spark, tmp_path, monkeypatch
):
    for page in [*range(1, 17), 1]:
        input_dir = write_tables(
            tmp_path, api_pages=[response(page, 1, page, [record()])]
        )
    write_tables(tmp_path, load_runs=[run(1, total=16)])
    original_unpack = bronze.unpack_records
    captured_dfs = []
    monkeypatch.setattr(
        bronze,
        "unpack_records",
        lambda pages, fields: captured_dfs.append(pages)
        or original_unpack(pages, fields),
    )
    bronze.bronze_load(spark, input_dir)

    for result_df in (*captured_dfs, flatten_page_records(spark, input_dir)):
        plan = get_physical_plan(result_df)
        assert len(re.findall(r"\) Exchange\n", plan)) == 1
        assert re.search(
            r"(?s)- Exchange.*LeftSemi.*LeftAnti", plan.partition("\n\n")[0]
        )
        assert result_df.count() == 16


def test_read_table_skips_repartition_when_table_has_many_files(spark, tmp_path):
    for n in range(16):
        input_dir = write_tables(tmp_path, api_probes=[probe(n)])
    assert "Exchange" not in get_physical_plan(
        read_table(spark, input_dir, "api_probes", spread=True)
    )


def test_silver_write_splits_skewed_partition_but_not_small_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    city_expr = "CASE WHEN id % 3 = 0 THEN 'huge' WHEN id % 1000 = 1 THEN 'small' ELSE 'other' END"
    column_exprs = dict.fromkeys(RECORD_FIELDS, "'x'") | {
        "id": "md5(string(id))",
        "city": city_expr,
    }
    records_df = session.range(0, 60_000, numPartitions=8).selectExpr(
        *(f"{sql} AS {field}" for field, sql in column_exprs.items())
    )
    lake = Lake(session, str(tmp_path))
    write_silver(records_df, lake)

    def count_files(city):
        return len(list(local(lake.path("silver")).glob(f"*/*/city={city}/*.parquet")))

    assert count_files("huge") > 2 and count_files("small") == 1


@pytest.mark.parametrize("hot_key", ["0L", "null"])
def test_skewed_join_key_is_distributed_across_tasks(spark, monkeypatch, hot_key):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(0, 60_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup = joins.Lookup.store(skewed_df.distinct().selectExpr("key", "-key AS value"))

    joined_df = lookup.join_to(skewed_df, ["key"])
    rows_per_task = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task) == 60_000
        and len(rows_per_task) == 32
        and max(rows_per_task) < 6_000
    )
