import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from lauter.llm.capture_index import (
    index_captures,
    merge_runs,
    url_key,
    warc_capture_index,
)
from lauter.llm.warc import read_archives, write_archives
from tests.llm.support import (
    generate_text,
    table,
    collect_tuples,
    with_clashing_columns,
)
from tests.support import START, local, collect_rows, read_table_rows


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def payload_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=19))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalizes_to_surt_form(spark):
    expected_keys = {
        "https://user@WWW.Example.com:443/A?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "example.org/a\n": "org,example)/a\n",
        None: ")/",
    }
    assert (
        dict(
            collect_tuples(
                pages(spark, [(0, url, "") for url in expected_keys]),
                "url",
                url_key(col("url")),
            )
        )
        == expected_keys
    )


def test_warc_round_trip_preserves_pages(spark, tmp_path):
    # Synthetic payloads, including one that mimics a WARC record header.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    long_html = generate_text(300_000, 1)
    cases = [
        ((5, "http://a.example/", warc_like_html), "http://a.example/", 2),
        (
            (2, "http://a.example/é x\r\nPage-ID: 9", warc_like_html),
            "http://a.example/%C3%A9%20x%0D%0APage-ID:%209",
            None,
        ),
        ((None, "http://b.example/", warc_like_html), "http://b.example/", 2),
        ((None, "http://b.example/", "alone"), "http://b.example/", None),
        ((-1, None, None), "about:blank", None),
        ((7, "", ""), "about:blank", -1),
        *[((8, "http://c.example/", long_html), "http://c.example/", None)] * 2,
    ]
    input_pages = with_clashing_columns(pages(spark, [page for page, _, _ in cases]))
    archives = write_archives(
        input_pages, str(tmp_path / "a b"), START, max_archive_bytes=900
    )
    records = collect_rows(read_archives(archives))

    def build_expected_record(page, url, original_page_id):
        payload = (page[2] or "").encode()
        record_type, stored_payload = (
            ("response", payload) if original_page_id is None else ("revisit", None)
        )
        return (
            page[0],
            url,
            START,
            record_type,
            original_page_id,
            payload_digest(page[2]),
            len(payload),
            stored_payload,
        )

    assert Counter(tuple(record.values())[:8] for record in records) == Counter(
        build_expected_record(*case) for case in cases
    )
    assert archives.count() > 3
    for record in records:
        gzip_member = local(record["path"]).read_bytes()[record["offset"] :][
            : record["length"]
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {record['record_type']}\r\n".encode()
        )


def test_small_payloads_skip_dedup_and_overwrite_or_corruption_raises(spark, tmp_path):
    duplicate_pages = pages(spark, [(1, "u", "same"), (2, "u", "same")])
    archives = write_archives(
        duplicate_pages, str(tmp_path / "warc"), min_revisit_bytes=5
    )
    assert collect_tuples(read_archives(archives), "record_type") == [("response",)] * 2
    with pytest.raises(FileExistsError):
        write_archives(duplicate_pages, str(tmp_path / "warc"))

    file = local(archives.first().path)
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(PythonException, match=f"{file.name} is damaged"):
        read_archives(archives).collect()


def test_captures_are_ordered_across_range_partitions(spark):
    rng = random.Random(1)
    hosts = ["hot"] * 10 + [f"h{n}" for n in range(20)]
    timestamps = [START + timedelta(days=n) for n in range(9)]
    rows = [
        (n, f"http://{rng.choice(hosts)}.example/", rng.choice(timestamps))
        for n in range(400)
    ]
    rows += [*rows[:5], (None, None, None), (None, rows[0][1], rows[0][2])]
    captures = table(
        spark,
        rows,
        7,
        page_id=pa.int64(),
        url=pa.string(),
        captured_at=pa.timestamp("us", "UTC"),
    )
    index = sorted(
        collect_rows(index_captures(with_clashing_columns(captures), 30)),
        key=lambda row: row["position"],
    )

    sort_keys = [
        (row["url_key"], row["captured_at"], row["page_id"] is None, row["page_id"])
        for row in index
    ]
    assert sort_keys == sorted(sort_keys) and [
        row["position"] for row in index
    ] == list(range(len(rows)))
    first_positions = {row["url_key"]: row["position"] for row in reversed(index)}
    assert all(
        row["capture_number"] == row["position"] - first_positions[row["url_key"]]
        for row in index
    )


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert index_captures(
        read_archives(write_archives(pages(spark, []), str(tmp_path / "warc")))
    ).isEmpty()


def test_warc_capture_index_includes_all_pages(spark, sample_dir):
    actual = collect_tuples(
        warc_capture_index(spark, sample_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    input_pages = read_table_rows(sample_dir, "pages")
    expected = [
        (row["page_id"], len(row["html"].encode()), payload_digest(row["html"]))
        for row in input_pages
    ]
    assert sorted(actual) == expected
