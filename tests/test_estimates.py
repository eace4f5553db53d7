"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import defaultdict

from lauter.insights.levels import (
    approx_breweries_by_level,
    estimate_ids_by_level,
    store_id_sketches,
)
from lauter.monitoring.health import approx_page_latency
from lauter.spec import PLACE_COLUMNS
from tests.support import place_of, read_table_rows


def test_distinct_ids_by_level(spark, data_dir):
    ids_by_group = defaultdict(list)
    for row in read_table_rows(data_dir, "brewery_snapshots"):
        for depth, level in enumerate(PLACE_COLUMNS, start=1):
            ids_by_group[(level, *place_of(row)[:depth], *[None] * (3 - depth))].append(
                row["id"]
            )

    estimates = approx_breweries_by_level(spark, data_dir).collect()
    assert len(estimates) == len(ids_by_group)
    for row in estimates:
        exact_count = len(set(ids_by_group[row[:4]]) - {None})
        assert row.n_rows == len(ids_by_group[row[:4]]) and abs(
            row.approx_ids - exact_count
        ) <= max(2, 0.05 * exact_count)


def test_daily_sketch_writes_are_incremental_and_idempotent(spark, lake):
    for day, first_id in [(1, 0), (2, 100_000), (2, 100_000)]:
        place_exprs = [f"'x' AS {key}" for key in PLACE_COLUMNS]
        df = spark.range(first_id, first_id + 200_000)
        store_id_sketches(
            df.selectExpr(
                f"make_date(2026, 3, {day}) AS snapshot_date",
                "string(id)",
                *place_exprs,
            ),
            lake,
        )
    for row in estimate_ids_by_level(lake).collect():
        assert row.n_rows == 400_000 and abs(row.approx_ids - 300_000) <= 15_000


def test_latency_percentiles(spark, data_dir):
    latencies_by_group = defaultdict(list)
    for row in {
        row["response_id"]: row for row in read_table_rows(data_dir, "api_pages")
    }.values():
        if row["elapsed_ms"] is not None:
            latencies_by_group[
                row["requested_at"].date(),
                row["status"] is None or row["status"] >= 400,
            ].append(row["elapsed_ms"])

    estimates = approx_page_latency(spark, data_dir).collect()
    assert len(estimates) == len(latencies_by_group)
    for row in estimates:
        values = latencies_by_group[row.day, row.failed]
        assert (row.n, row.max_ms) == (
            len(values),
            max(values),
        ) and row.p50_ms <= row.p95_ms <= row.p99_ms
        for q, estimate in [(0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)]:
            assert estimate in values
            assert sum(value < estimate for value in values) <= (q + 0.01) * row.n
            assert sum(value <= estimate for value in values) >= (q - 0.01) * row.n
