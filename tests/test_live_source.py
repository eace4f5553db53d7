"""Tests for HTTP ingestion. A fake handler serves the endpoints without network access."""

import io
import json
import sys
import urllib.request
from collections import Counter
from email.message import Message
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import count, expr, spark_partition_id

from lauter.plans.bronze import load_bronze
from lauter.plans.gate import check_sources
from lauter.plans.pages import PageError, scan_pages
from lauter.plans.refresh import refresh
from lauter.sources.http_client import HttpClient
from lauter.sources.lake import Lake
from lauter.sources.live import HttpSource
from lauter.sources.paged import ReplaySource
from lauter.sources.tables import create_small_df
from lauter.spec import RECORD_FIELDS
from tests.support import assert_same_rows, collect_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT = 7


class FakeEndpoints(urllib.request.HTTPHandler):
    """Serve five records per host, two per page. The hostname selects the failure mode."""

    def __init__(self):
        super().__init__()
        self.calls = Counter()

    def http_open(self, request):
        assert request.timeout == TIMEOUT
        self.calls[request.full_url] += 1
        status, body = self.answer(
            urlsplit(request.full_url), self.calls[request.full_url]
        )
        content = io.BytesIO(json.dumps(body, ensure_ascii=False).encode())
        headers = Message()
        if "slow" in request.host:
            headers["Retry-After"] = "30"
        response = addinfourl(content, headers, request.full_url, status)
        response.msg = ""
        return response

    def answer(self, url, attempt):
        query = {key: values[0] for key, values in parse_qs(url.query).items()}
        page = int(query.get("page", 1))
        per_page = int(query.get("per_page", 2))
        assert not (
            url.hostname == "drifted" and "page" in query
        ), "a blocked source was paged through"
        if url.hostname == "down" or (url.hostname == "flaky" and attempt == 1):
            raise TimeoutError("timed out")
        if url.hostname == "slow" or (url.hostname == "flaky" and attempt == 2):
            return 503, "busy"
        if (url.hostname == "holed" and page == 2) or (
            url.hostname == "filtered" and query.get("kind") != "all"
        ):
            return 404, "no such page"
        if url.path == "/breweries/meta":
            return 200, {"total": "5", "page": "1", "per_page": "2"}
        keys = RECORD_FIELDS[:-1] if url.hostname == "drifted" else RECORD_FIELDS
        records = [
            dict.fromkeys(keys) | {"id": str(n), "country": f"{url.hostname} é"}
            for n in range(5)
        ]
        return 200, records[(page - 1) * per_page : page * per_page]


def build_opener():
    return urllib.request.build_opener(urllib.request.ProxyHandler({}), FakeEndpoints())


CLIENT = HttpClient(
    timeout_seconds=TIMEOUT, backoff_seconds=0, build_opener=build_opener
)


def make_http_source(spark, *urls, **options):
    return HttpSource(
        create_small_df(spark, enumerate(urls), "source_id int, url string"),
        CLIENT,
        **options,
    )


def test_refresh_from_live_endpoints(spark, lake):
    urls = [
        f"http://{host}/breweries"
        for host in ("down", "drifted", "holed", "sound", "flaky")
    ]
    urls += ["http://filtered/breweries/?kind=all", "file:///listings"]
    report = refresh(
        make_http_source(
            spark,
            *urls,
            tasks_per_host=1,
            requests_per_task=2,
            log_dir=lake.path("logs"),
        ),
        lake,
    )

    loaded = sorted((row.country, row.id) for row in lake.silver().collect())
    assert loaded == [
        (f"{host}_é", str(n))
        for host in ("filtered", "flaky", "sound")
        for n in range(5)
    ]
    failures = {
        row.source_id: (row.stage, row.first_failed_page)
        for row in report.failed_runs.collect()
    }
    assert failures == {
        0: ("health", None),
        1: ("contract", None),
        2: ("pages", 2),
        6: ("health", None),
    }

    replay_lake = Lake.scratch(spark)
    load_bronze(ReplaySource(spark, lake.path("logs")), replay_lake, gated=True)
    assert_same_rows(replay_lake.bronze(), collect_rows(lake.bronze()))


def test_check_sources_validates_endpoints_without_loading(spark):
    probes_df = make_http_source(
        spark, *(f"http://{host}/breweries" for host in ("down", "drifted", "flaky"))
    ).probes()
    results = {
        row.source_id: (row.passed, row.missing_keys)
        for row in check_sources(probes_df).collect()
    }
    assert results == {0: (False, None), 1: (False, "street"), 2: (True, "")}


def test_tasks_are_sized_by_request_count_and_limited_per_host(spark):
    host_expr = "if(id < 1000, 'big', concat('h', id % 400))"
    requests_df = spark.range(3000).selectExpr(
        f"concat('http://', {host_expr}, '/', id) AS url"
    )
    batches = make_http_source(spark, tasks_per_host=4, requests_per_task=100)._waves(
        requests_df
    )
    agg_exprs = (count("*"), expr("any(url LIKE '%big%')"))
    task_stats = [
        batch.groupBy(spark_partition_id()).agg(*agg_exprs).collect()
        for batch in batches
    ]
    assert [
        sum(has_big_host for *_, has_big_host in batch) for batch in task_stats
    ] == [4, 4, 2]
    task_sizes = [size for batch in task_stats for _, size, _ in batch]
    assert sum(task_sizes) == 3000 and max(task_sizes) < 300


def test_retry_respects_retry_after_header(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    list(CLIENT.get_batches([pa.record_batch({"url": ["http://slow/breweries"]})]))
    assert delays == [30, 30]


def test_retries_only_transient_failures(spark):
    pages = scan_pages(
        make_http_source(spark, "http://flaky/breweries", "http://holed/breweries")
    ).collect()
    assert Counter((row.outcome, row.n_attempts) for row in pages) == {
        ("ok", 3): 3,
        ("ok", 1): 2,
        ("http_error", 1): 1,
    }


def test_strict_fetch_raises_with_failed_page_number(spark):
    with pytest.raises(PageError, match="status 404") as exc_info:
        scan_pages(make_http_source(spark, "http://holed/breweries"), strict=True)
    assert exc_info.value.page == 2


@pytest.mark.parametrize("second_id", [1, None])
def test_rejects_duplicate_or_null_source_ids(spark, second_id):
    endpoints_df = create_small_df(
        spark, [(1, "http://a/"), (second_id, "http://b/")], "source_id int, url string"
    )
    with pytest.raises(ValueError, match="source_id of its own"):
        HttpSource(endpoints_df)
