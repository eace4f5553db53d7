"""Tests for the command-line interface."""

import json

import pytest

from lauter.cli import EXIT_RUNS_FAILED, main
from lauter.sources.scratch import materialize, get_checkpoint_dir
from tests.support import (
    get_file_mtimes,
    probe,
    record,
    response,
    run,
    snapshot_rows,
    write_tables,
)


@pytest.fixture
def logs(tmp_path):
    tables = {
        "load_runs": [run(1)],
        "api_pages": [response(1, 1, 1, [record()])],
        "api_probes": [probe(1, run_id=1)],
        "brewery_snapshots": snapshot_rows({1: [record(country="Later")]}),
    }
    return write_tables(tmp_path / "logs", **tables)


def test_daily_workflow_end_to_end(lake, logs, capsys):
    def run_cli(*args):
        assert main([*args, "--lake", lake.root]) == 0
        return capsys.readouterr().out

    reports = map(
        json.loads,
        run_cli(
            "refresh", "--logs", logs, "--at", "2026-03-01T09:00+02:00"
        ).splitlines(),
    )
    assert [
        (report["layer"], report["num_records"], report["written_at"])
        for report in reports
    ] == [
        (layer, 1, "2026-03-01T07:00:00+00:00")
        for layer in ("metadata", "bronze", "silver", "gold")
    ]
    for command, layer in {
        "silver": "silver",
        "compact": "silver",
        "gold": "gold",
    }.items():
        assert json.loads(run_cli(command))["layer"] == layer
    assert "aland" in run_cli("sql", "SELECT * FROM gold_breweries")

    run_cli("snapshots", "sync", "--data", logs)
    run_cli("stream", "follow-silver")
    assert "later" in run_cli("sql", "SELECT * FROM gold_breweries")


def test_failed_runs_set_exit_code(lake, tmp_path, capsys):
    no_probes_dir = write_tables(tmp_path / "logs", load_runs=[run(1)])
    assert (
        main(["refresh", "--lake", lake.root, "--logs", no_probes_dir])
        == EXIT_RUNS_FAILED
    )
    assert '"stage": "health"' in capsys.readouterr().err


def test_check_and_strict_refresh_report_source_failures(lake, logs, tmp_path, capsys):
    assert main(["check", "--logs", logs]) == 0
    unhealthy_dir = write_tables(
        tmp_path / "failing", api_probes=[probe(1), probe(2, status=503, at=5)]
    )
    assert main(["check", "--logs", unhealthy_dir]) == EXIT_RUNS_FAILED
    assert '"healthy": false' in capsys.readouterr().err

    no_responses_dir = write_tables(
        tmp_path / "unanswered", load_runs=[run(1)], api_probes=[probe(1, run_id=1)]
    )
    assert (
        main(["refresh", "--strict", "--lake", lake.root, "--logs", no_responses_dir])
        == EXIT_RUNS_FAILED
    )
    assert "page 1 of run 1 failed" in capsys.readouterr().err and not lake.has(
        "bronze"
    )


def test_named_queries_can_be_listed_and_saved(spark, logs, tmp_path, capsys):
    main(["list"])
    assert "source_gate" in capsys.readouterr().out
    main(["query", "source_gate", "--data", logs, "--out", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).first().passed


def test_refresh_with_same_id_retries_failed_source_then_is_noop(
    lake, logs, tmp_path, capsys
):
    def run_refresh(logs_dir):
        exit_code = main(
            [
                "refresh",
                "--lake",
                lake.root,
                "--logs",
                logs_dir,
                "--refresh-id",
                "monday",
            ]
        )
        return exit_code, [
            json.loads(line)["layer"] for line in capsys.readouterr().out.splitlines()
        ]

    no_probes_dir = write_tables(tmp_path / "unprobed", load_runs=[run(1)])
    assert run_refresh(no_probes_dir) == (EXIT_RUNS_FAILED, ["metadata", "bronze"])
    assert run_refresh(logs) == (0, ["metadata", "bronze", "silver", "gold"])
    assert run_refresh(no_probes_dir) == (0, [])
    assert lake.silver().count() == 1


def test_command_cleans_up_only_its_own_checkpoint_files(spark, logs):
    unrelated_df = materialize(spark.range(3))
    mtimes_before = get_file_mtimes(get_checkpoint_dir(spark))
    main(["query", "bronze_load", "--data", logs])
    assert (
        get_file_mtimes(get_checkpoint_dir(spark)) == mtimes_before
        and unrelated_df.count() == 3
    )
