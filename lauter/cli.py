"""Run the jobs from a shell or a scheduler."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from lauter.catalog import discover_queries, get_query_description
from lauter.history.changes import store_version_history
from lauter.history.current import merge_snapshots
from lauter.history.partitions import sync_silver
from lauter.insights.levels import store_id_sketches
from lauter.plans.bronze import RunError, read_last_failed_runs
from lauter.plans.compaction import compact_silver
from lauter.plans.explore import register_views
from lauter.plans.gate import check_sources
from lauter.plans.gold import publish_gold
from lauter.plans.pages import PageError
from lauter.plans.refresh import refresh
from lauter.plans.restart import ResumableRefresh
from lauter.plans.silver import write_silver
from lauter.session import start_session
from lauter.sources.http_client import HttpClient
from lauter.sources.lake import Lake
from lauter.sources.live import TASKS_PER_HOST, HttpSource
from lauter.sources.object_store import ObjectStore
from lauter.sources.paged import PagedSource, ReplaySource
from lauter.sources.scratch import disposable_scratch
from lauter.sources.tables import read_table, create_small_df, stream_table
from lauter.streaming import completion, gold, health, pages, silver, type_counts
from lauter.streaming.running import await_queries

EXIT_RUNS_FAILED = 3

_MAX_FAILURES_SHOWN = 5

# Maps each streaming job name to its function and input tables.
STREAMS = {
    "land-pages": (pages.land_pages, ["api_pages"]),
    "refine-arrivals": (silver.refine_arrivals, []),
    "quarantine-arrivals": (silver.quarantine_arrivals, []),
    "follow-silver": (gold.follow_silver, []),
    "land-snapshots": (gold.land_snapshots, ["brewery_snapshots"]),
    "follow-snapshots": (gold.follow_snapshots, []),
    "monitor-health": (health.monitor_health, ["api_probes"]),
    "track-runs": (completion.track_runs, ["load_runs", "api_pages"]),
    "track-type-counts": (type_counts.track_type_counts, ["brewery_snapshots"]),
}
SNAPSHOT_JOBS = {
    "sync": sync_silver,
    "merge": merge_snapshots,
    "versions": store_version_history,
    "sketch": store_id_sketches,
}


def _lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    if not args.s3_endpoint:
        return Lake(spark, args.lake)
    lake_url = urlsplit(args.lake)
    if lake_url.scheme != "s3a":
        raise SystemExit("--s3-endpoint needs a lake of the form s3a://bucket/prefix")
    return ObjectStore(lake_url.netloc, args.s3_endpoint).open_lake(
        spark, lake_url.path
    )


def _build_source(
    spark: SparkSession, args: argparse.Namespace, log_dir: str | None = None
) -> PagedSource:
    if args.logs:
        return ReplaySource(spark, args.logs)
    if args.endpoints:
        endpoints_df = spark.read.parquet(args.endpoints)
    else:
        urls_df = create_small_df(
            spark, [(url,) for url in set(args.url)], "url string"
        )
        endpoints_df = urls_df.selectExpr("xxhash64(url) AS source_id", "url")
    client = HttpClient(timeout_seconds=args.timeout)
    return HttpSource(
        endpoints_df,
        client,
        args.at,
        tasks_per_host=args.tasks_per_host,
        log_dir=log_dir,
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=60)


def _report_failures(failed_df: DataFrame, heading: str) -> int:
    if not (n_failed := failed_df.count()):
        return 0
    print(f"{heading}: {n_failed}", file=sys.stderr)
    for failure in failed_df.take(_MAX_FAILURES_SHOWN):
        print(json.dumps(failure.asDict()), file=sys.stderr)
    return EXIT_RUNS_FAILED


def _run_check(args: argparse.Namespace) -> int:
    """Check that the sources respond and return the required keys, without loading them."""
    spark = start_session(args.master)
    with disposable_scratch(spark):
        return _report_failures(
            check_sources(_build_source(spark, args).probes()).where("NOT passed"),
            "blocked sources",
        )


def _run_refresh(lake: Lake, args: argparse.Namespace) -> int:
    """Validate the sources, load bronze, build silver and publish gold."""
    source = _build_source(lake.spark, args, log_dir=lake.path("logs"))
    try:
        if args.refresh_id:
            writes = ResumableRefresh(lake, args.refresh_id).run(
                source, args.attempt, at=args.at
            )
        else:
            writes = refresh(source, lake, args.at, strict=args.strict).writes.values()
    except (PageError, RunError) as error:
        print(error, file=sys.stderr)
        return EXIT_RUNS_FAILED
    for write in writes:
        print(write.to_json())
    return _report_failures(
        read_last_failed_runs(lake),
        f"failed runs, all listed in {lake.path('run_verdicts')}",
    )


def _run_silver(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild silver from stored bronze."""
    print(write_silver(lake.bronze(), lake).to_json())


def _run_gold(lake: Lake, args: argparse.Namespace) -> None:
    """Republish gold from stored silver."""
    print(publish_gold(lake).to_json())


def _run_compact(lake: Lake, args: argparse.Namespace) -> None:
    """Compact silver into a few files per city."""
    print(compact_silver(lake).to_json())


def _run_snapshots(lake: Lake, args: argparse.Namespace) -> None:
    """Apply a data folder's daily snapshots to the lake."""
    SNAPSHOT_JOBS[args.job](
        read_table(lake.spark, args.data, "brewery_snapshots"), lake
    )


def _run_stream(lake: Lake, args: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job, tables = STREAMS[args.job]
    if tables and not args.data:
        raise SystemExit(
            f"{args.job} needs --data, a folder with {' and '.join(tables)}"
        )
    await_queries(
        job(
            *(stream_table(lake.spark, args.data, name) for name in tables),
            lake,
            every=args.every,
        )
    )


def _run_sql(lake: Lake, args: argparse.Namespace) -> None:
    """Query the views bronze_breweries, silver_breweries and gold_breweries."""
    register_views(lake)
    _write_or_show(lake.spark.sql(args.statement), args)


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    spark = start_session(args.master)
    with disposable_scratch(spark):
        _write_or_show(discover_queries()[args.name](spark, args.data), args)


def _run_list(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:28}{get_query_description(query)}")


def _run_on_lake(
    job: Callable[[Lake, argparse.Namespace], int | None], args: argparse.Namespace
) -> int | None:
    lake = _lake(start_session(args.master), args)
    with disposable_scratch(lake.spark):
        return job(lake, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lauter", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as 'local[8]'; leave out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_lake_command(name: str, job: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, job)
        subparser.set_defaults(run=partial(_run_on_lake, job))
        subparser.add_argument(
            "--lake", required=True, help="storage root of the layers"
        )
        subparser.add_argument(
            "--s3-endpoint",
            help="address of the S3-compatible store that holds the lake",
        )
        return subparser

    def add_output_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--out", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print otherwise"
        )
        return subparser

    def add_source_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--url", action="append", help="an endpoint; may be repeated"
        )
        source_group.add_argument(
            "--endpoints", help="a Parquet table of source_id and url"
        )
        source_group.add_argument(
            "--logs", help="a data folder whose request logs are replayed"
        )
        subparser.add_argument(
            "--timeout",
            type=float,
            default=HttpClient.timeout_seconds,
            help="seconds per request",
        )
        subparser.add_argument(
            "--tasks-per-host",
            type=int,
            default=TASKS_PER_HOST,
            help="that may fetch at once",
        )
        subparser.add_argument(
            "--at",
            type=datetime.fromisoformat,
            help="the time to stamp on runs and layers",
        )
        return subparser

    add_source_args(add_command("check", _run_check))

    subparser = add_source_args(add_lake_command("refresh", _run_refresh))
    mode_group = subparser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--strict",
        action="store_true",
        help="change no layer if any run fails, and name its bad page",
    )
    mode_group.add_argument(
        "--refresh-id",
        help="name this refresh, so that a rerun skips the layers it has finished",
    )
    subparser.add_argument(
        "--attempt",
        type=int,
        default=1,
        help="the try to note on the layers of a named refresh",
    )

    add_lake_command("silver", _run_silver)
    add_lake_command("gold", _run_gold)
    add_lake_command("compact", _run_compact)

    subparser = add_lake_command("snapshots", _run_snapshots)
    subparser.add_argument("job", choices=SNAPSHOT_JOBS)
    subparser.add_argument("--data", required=True, help="data folder")

    subparser = add_lake_command("stream", _run_stream)
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument("--data", help="data folder")
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    add_output_args(add_lake_command("sql", _run_sql)).add_argument("statement")

    subparser = add_output_args(add_command("query", _run_query))
    subparser.add_argument("name", choices=discover_queries(), metavar="name")
    subparser.add_argument("--data", required=True, help="data folder")

    add_command("list", _run_list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return args.run(args) or 0
