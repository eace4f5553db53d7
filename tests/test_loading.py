"""Tests for source validation, page checks and the bronze load, using synthetic request logs."""

import json

import pytest

from lauter.plans import metadata
from lauter.plans.bronze import RunError, load_bronze
from lauter.plans.pages import PageError, scan_pages
from lauter.plans.quarantine import load_with_quarantine, rejected_records
from lauter.plans.refresh import load_silver, refresh
from lauter.plans.runs import audit_runs, filter_failed_runs
from lauter.sources.paged import ReplaySource
from tests.support import (
    get_file_mtimes,
    create_df,
    local,
    probe,
    record,
    response,
    collect_rows,
    run,
    drop_keys,
    write_tables,
)


@pytest.fixture
def replay(spark, tmp_path_factory):
    def build_source(runs, pages, probes=()):
        log_dir = tmp_path_factory.mktemp("logs")
        return ReplaySource(
            spark,
            write_tables(log_dir, load_runs=runs, api_pages=pages, api_probes=probes),
        )

    return build_source


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_page_rejects_run_and_is_reported(lake, replay):
    pages = [
        response(1, 1, 1, [record("old"), record("old")]),
        response(2, 1, 2, [record("past the total")]),
        *(response(10 + page, 2, page, [record("new")]) for page in (1, 2, 3)),
        response(20, 2, 2, [record("new")], status=503),
    ]
    report = load_bronze(
        replay([run(1, total=3, per_page=5), run(2, total=4, at=60)], pages), lake
    )

    assert ids(lake.bronze()) == ["old", "old"]
    assert [tuple(row) for row in report.failed_runs.collect()] == [
        (2, 1, "pages", 2, 2)
    ]
    assert (report.n_loaded_sources, report.n_failed_runs) == (1, 1)
    assert {layer: write.num_records for layer, write in report.writes.items()} == {
        "metadata": 2,
        "bronze": 2,
    }
    expected_details = {
        "n_sources": 1,
        "announced_records": 3,
        "total_pages": 1,
        "min_per_page": 5,
        "max_per_page": 5,
    }
    assert report.writes["bronze"].details == expected_details


def test_audit_handles_huge_total_without_planning_every_page(replay):
    source = replay(
        [run(1, total=2**31 - 1)], [response(1, 1, 1, [record()])], [probe(1, run_id=1)]
    )
    assert [tuple(row) for row in filter_failed_runs(audit_runs(source)).collect()] == [
        (1, 1, "pages", 2**31 - 2, 2)
    ]


def test_request_plan_covers_all_pages_across_blocks(spark):
    total = 2 * (2 * metadata.PAGES_PER_BLOCK) + 1
    runs_df = create_df(spark, "load_runs", [run(1, total=total, per_page=2)])
    requests_df = metadata.plan_requests(metadata.get_valid_plans(runs_df))
    planned = sorted(
        (row["page"], row["expected_records"]) for row in collect_rows(requests_df)
    )
    assert planned == [
        *((page, 2) for page in range(1, total // 2 + 1)),
        (total // 2 + 1, 1),
    ]


def test_audit_detects_failed_pages_in_any_block(replay, monkeypatch):
    monkeypatch.setattr(metadata, "PAGES_PER_BLOCK", 3)
    missing = {1: [], 2: [3], 3: [4], 4: [4, 5, 6, 10], 5: [10]}
    pages = [
        response(100 * n + page, n, page, [])
        for n in missing
        for page in range(-1, 13)
        if page not in missing[n]
    ]
    source = replay(
        [run(n, total=10) for n in missing],
        pages,
        [probe(n, run_id=n) for n in missing],
    )
    actual = {
        row.run_id: (row.n_failed_pages, row.first_failed_page)
        for row in filter_failed_runs(audit_runs(source)).collect()
    }
    assert actual == {
        n: (len(pages), pages[0]) for n, pages in missing.items() if pages
    }


def test_strict_scan_raises_on_first_failed_page(replay):
    pages = [
        response(1, 1, 1, []),
        response(2, 1, 2, "[{"),
        response(3, 1, 3, None, status=None),
    ]
    with pytest.raises(PageError, match="page 2 of run 1 failed: bad_body"):
        scan_pages(replay([run(1, total=3)], pages), strict=True)
    assert [
        row.outcome
        for row in scan_pages(replay([run(1)], pages), strict=True).collect()
    ] == ["ok"]


def test_strict_load_raises_and_leaves_bronze_unchanged(lake, replay):
    pages = [
        response(1, 1, 1, [record("first")]),
        response(2, 1, 2, "gone", status=404),
    ]
    load_bronze(replay([run(1)], pages), lake, strict=True)
    with pytest.raises(
        PageError, match="page 2 of run 1 failed: http_error .status 404"
    ):
        load_bronze(
            replay([run(1, total=3), run(2, 2, total=0)], pages), lake, strict=True
        )
    with pytest.raises(RunError, match="'metadata'"):
        load_bronze(
            replay([run(1, status=500), run(2, 2, total=0)], pages), lake, strict=True
        )
    assert ids(lake.bronze()) == ["first"]


@pytest.mark.parametrize("first_load", [refresh, load_silver])
def test_failed_sources_retain_previously_loaded_data(lake, replay, first_load):
    def build_daily_source(label, source_ids, blocked=(), malformed=(), empty=()):
        return replay(
            [run(n, n, total=int(n not in empty)) for n in source_ids],
            [
                response(
                    n, n, 1, "<html>" if n in malformed else [record(f"{n} {label}")]
                )
                for n in source_ids
            ],
            [
                probe(n, n, n, body=[drop_keys(record(), *["phone"] * (n in blocked))])
                for n in source_ids
            ],
        )

    first_load(build_daily_source("monday", [1, 2, 3, 4, 5]), lake)
    report = refresh(
        build_daily_source(
            "tuesday", [1, 2, 3, 4], blocked=[2], malformed=[3], empty=[4]
        ),
        lake,
    )
    assert (
        ids(lake.bronze())
        == ids(lake.silver())
        == ["1 tuesday", "2 monday", "3 monday"]
    )
    assert {row.source_id: row.stage for row in report.failed_runs.collect()} == {
        2: "contract",
        3: "pages",
    }
    assert {folder.name for folder in local(lake.path("bronze")).parent.iterdir()} == {
        "api",
        "metadata",
    }

    layer_mtimes = [
        get_file_mtimes(lake.path(layer))
        for layer in ("bronze", "silver", "gold_table")
    ]
    report = refresh(
        build_daily_source("wednesday", [1, 2], blocked=[1], malformed=[2]), lake
    )
    assert list(report.writes) == ["metadata"]
    assert [
        get_file_mtimes(lake.path(layer))
        for layer in ("bronze", "silver", "gold_table")
    ] == layer_mtimes


def test_routes_each_record_to_bronze_or_quarantine(spark, lake):
    invalid_record = drop_keys(record("b"), "street", "name") | {"extra": [1]}
    attempts = [
        response(1, 1, 1, [record("replaced")]),
        *[
            response(
                2, 1, 1, [record("a", latitude=-0.0007), invalid_record, record("a")]
            )
        ]
        * 2,
        response(3, 1, 2, [record("failed")], status=500),
    ]
    reports = load_with_quarantine(create_df(spark, "api_pages", attempts), lake)

    assert {report.layer: report.num_records for report in reports} == {
        "bronze": 2,
        "rejected_records": 1,
    }
    assert {(row.id, row.latitude) for row in lake.bronze().collect()} == {
        ("a", "-0.0007"),
        ("a", None),
    }
    (rejected,) = rejected_records(lake).collect()
    assert (rejected.pos, rejected.missing_keys, json.loads(rejected.json)) == (
        1,
        "name,street",
        invalid_record,
    )
