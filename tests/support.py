"""Test data builders and pure Python reference implementations for verifying results."""

import io
import json
import math
import re
import unicodedata
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lauter.sources.tables import SCHEMAS
from lauter.spec import PLACE_COLUMNS, RECORD_FIELDS

START = datetime(2026, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at_minute(n):
    return START + timedelta(minutes=n)


def day(n):
    return date(2026, 3, n)


def record(id="b-1", **fields):
    """Build a synthetic listing with all 16 fields."""
    defaults = dict(
        id=id,
        name="Old Anvil",
        brewery_type="micro",
        country="Aland",
        state="North",
        city="Port",
    )
    return dict.fromkeys(RECORD_FIELDS) | defaults | fields


def drop_keys(listing, *keys):
    return {key: value for key, value in listing.items() if key not in keys}


def _serialize_body(body):
    return body if body is None or isinstance(body, str) else json.dumps(body)


def run(run_id, source_id=1, total=1, per_page=1, at=0, status=200, body=...):
    body = (
        {"total": str(total), "page": "1", "per_page": per_page}
        if body is ...
        else body
    )
    return dict(
        run_id=run_id,
        source_id=source_id,
        started_at=at_minute(at),
        meta_status=status,
        meta_body=_serialize_body(body),
    )


def response(response_id, run_id, page, body, status=200, at=0, **extra_fields):
    timestamps = {"requested_at": at_minute(at), "logged_at": at_minute(at)}
    return dict(
        response_id=response_id,
        run_id=run_id,
        page=page,
        status=status,
        body=_serialize_body(body),
        **timestamps,
        **extra_fields,
    )


def probe(
    probe_id, source_id=1, run_id=None, status=200, at=0, body=..., **extra_fields
):
    timestamps = {"probed_at": at_minute(at), "logged_at": at_minute(at)}
    body = _serialize_body([record()] if body is ... else body)
    return dict(
        probe_id=probe_id,
        source_id=source_id,
        run_id=run_id,
        status=status,
        body=body,
        **timestamps,
        **extra_fields,
    )


def snapshot_rows(listings_by_day):
    dated_listings = [
        (n, listing) for n, listings in listings_by_day.items() for listing in listings
    ]
    return [
        dict(row_id=i, snapshot_date=day(n), arrived_at=START, **listing)
        for i, (n, listing) in enumerate(dated_listings)
    ]


def arrow_table(name, rows):
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns}),
    )


def create_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(data_dir, **tables):
    """Append one Parquet file to each input table in `data_dir`; omitted tables get an empty file."""
    for name in SCHEMAS:
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, tables.get(name, [])),
            data_dir / f"{name}.parquet" / f"{uuid4()}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to nine decimal places."""
    return Counter(
        tuple(
            sorted(
                (key, round(value, 9) if isinstance(value, float) else value)
                for key, value in row.items()
            )
        )
        for row in rows
    )


def assert_same_rows(df, expected_rows):
    actual = to_multiset(collect_rows(df))
    expected = to_multiset(expected_rows)
    assert (
        not actual - expected and not expected - actual
    ), f"unexpected: {list((actual - expected).items())[:3]}\nmissing: {list((expected - actual).items())[:3]}"


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected.to_pylist())


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def local(path):
    return Path(path.removeprefix("file:"))


def get_file_mtimes(path):
    """Map each file under `path` to its modification time, to detect which files a job changed."""
    return {
        file: file.stat().st_mtime_ns
        for file in local(path).rglob("*")
        if file.is_file()
    }


def normalized(text):
    if text is None:
        return None
    without_marks = "".join(
        c
        for c in text.strip(" ").lower()
        if not unicodedata.category(c).startswith("M")
    )
    return re.sub(r"[\t-\r ]+", "_", without_marks)


def silver_row(listing):
    row = {field: listing[field] for field in RECORD_FIELDS}
    name, country, state, city = (
        normalized(row[field]) for field in ("name", *PLACE_COLUMNS)
    )
    state = (
        (state or "")
        .replace("k�rnten", "karnten")
        .replace("nieder�sterreich", "niederosterreich")
    )
    city = (city or "").replace("klagenfurt-am-w�rthersee", "klagenfurt-am-worthersee")
    name = name and name.replace("â", "-")
    return row | dict(
        name=name, country=country or None, state=state or None, city=city or None
    )


def timestamped_silver_rows(listings):
    return [silver_row(listing) | {"transformed_at": START} for listing in listings]


def place_of(listing):
    return tuple(silver_row(listing)[key] for key in PLACE_COLUMNS)


def position(listing):
    """Return a listing's exact coordinates, or None if they are missing, invalid or (0, 0)."""
    raw_coords = listing["latitude"], listing["longitude"]
    if not all(
        text and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) for text in raw_coords
    ):
        return None
    lat, lon = map(Decimal, raw_coords)
    return (
        (lat, lon) if -90 <= lat <= 90 and -180 <= lon <= 180 and (lat or lon) else None
    )


def to_unit_vector(lat, lon):
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def find_connected_components(nodes, get_neighbours):
    """Yield the connected components of a graph using breadth-first search."""
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            component.extend(discovered)
        yield component
