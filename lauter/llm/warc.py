"""Read and write pages as WARC 1.1 archives. Each record is its own gzip member, allowing random access by offset."""

import base64
import hashlib
import string
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime, timedelta
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha1, unix_micros
from pyspark.sql.pandas.types import from_arrow_schema

from lauter.llm.arrays import slice_batches
from lauter.operators.joins import Lookup
from lauter.sources import formats
from lauter.sources.files import HadoopFiles

MAX_ARCHIVE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_EPOCH = datetime.fromtimestamp(0, UTC)
_GZIP_WBITS = 31
_READ_BYTES = 32 << 10
_BATCH_BYTES = 4 << 20

_MANIFEST_SCHEMA = "path string, n_records long, n_bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields, keyed by lowercase name, and its body. The first line is skipped."""
    header, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _format_record(page: Mapping[str, Any]) -> bytes:
    def make_record_id(*parts: object) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr(parts)).urn}>"

    digest = _base32(page["digest"])
    is_revisit = page["refers_to"] is not None
    block = _header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["n_bytes"]},
    )
    block += page["payload"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"], digest),
        "WARC-Date": (_EPOCH + timedelta(microseconds=page["micros"]))
        .isoformat()
        .replace("+00:00", "Z"),
        "WARC-Target-URI": quote(page["url"] or _NO_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        original_id = make_record_id(page["refers_to"], digest)
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "Refers-To-Page-ID": page["refers_to"],
        }
    return _header("WARC/1.1", fields) + block + _BLANK_LINE


def _format_warcinfo(filename: str) -> bytes:
    block = b"software: lauter\r\nformat: WARC File Format 1.1\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
        "Content-Length": len(block),
    }
    return _header("WARC/1.1", fields) + block + _BLANK_LINE


def _plan_records(
    pages: DataFrame, captured_at: datetime | str, min_revisit_bytes: int
) -> DataFrame:
    """Deduplicate page payloads by digest. A duplicate gets an empty payload and the original's id in `refers_to`."""
    payload = coalesce(col("html"), lit("")).cast("binary")
    capture_time = (
        col(captured_at) if isinstance(captured_at, str) else lit(captured_at)
    )
    records = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce(unix_micros(capture_time), lit(0)).alias("micros"),
        payload.alias("payload"),
        F.length(payload).alias("n_bytes"),
        sha1(payload).alias("digest"),
    )
    by_digest = records.where(col("n_bytes") >= min_revisit_bytes).groupBy("digest")
    originals = (
        by_digest.agg(F.min("page_id").alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return (
        Lookup.store(originals)
        .join_to(records, ["digest"], "left")
        .selectExpr(
            "* EXCEPT (digest, payload, original)",
            "unhex(digest) AS digest",
            "nullif(original, page_id) AS refers_to",
            "if(refers_to IS NULL, payload, X'') AS payload",
        )
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | str = _EPOCH,
    min_revisit_bytes: int = 0,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) to a new directory and return its manifest (see `list_archives`).

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest id is
    stored as a response and the rest as revisits. `captured_at` is a timestamp or a timestamp column name.
    Each task attempt writes its own files, and the manifest lists only those from successful attempts.

    Null html is treated as empty, a null or empty URL becomes about:blank, other URLs are percent-encoded,
    and a null timestamp becomes the epoch. Rows tied for the smallest id are all responses, and null ids
    sort last. Other columns are ignored, and empty input produces no archives.
    """
    hadoop_files = HadoopFiles(pages.sparkSession)
    if hadoop_files.exists(output_dir):
        raise FileExistsError(output_dir)
    output_dir = hadoop_files.qualify(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, fs_dir = _locate(output_dir)
        records = (
            _format_record(page)
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for first_record in records:
            filename, n_records = f"{uuid4().hex}.warc.gz", 0
            filesystem.create_dir(fs_dir)
            path = f"{fs_dir}/{filename}"
            with filesystem.open_output_stream(
                path, compression=None, buffer_size=_BATCH_BYTES
            ) as archive:
                n_bytes = archive.write(
                    zlib.compress(_format_warcinfo(filename), wbits=_GZIP_WBITS)
                )
                for record in chain([first_record], records):
                    n_bytes += archive.write(
                        zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS)
                    )
                    n_records += 1
                    if n_bytes >= max_archive_bytes:
                        break
            yield pa.record_batch(
                {
                    "path": [f"{output_dir}/{filename}"],
                    "n_records": [n_records],
                    "n_bytes": [n_bytes],
                }
            )

    manifest = _plan_records(pages, captured_at, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    formats.parquet_writer(manifest).save(f"{output_dir}/manifest")
    return list_archives(pages.sparkSession, output_dir)


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Return the `path`, `n_records` and `n_bytes` of each archive that `write_archives` committed to `directory`."""
    return formats.read_parquet(spark, f"{directory}/manifest", _MANIFEST_SCHEMA)


def _gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        chunks = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := stream.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(chunks)
        offset += length - len(buffer)


def _parse_capture(record: bytes) -> dict[str, Any] | None:
    """Parse a response or revisit record, verifying a response's SHA-1 digest. Return None for other record types."""
    fields, body = _split_header(record)
    if (
        not record.startswith(b"WARC/")
        or body[int(fields.get("content-length", -1)) :] != _BLANK_LINE
    ):
        raise ValueError("a gzip member is not one WARC record")
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_fields, payload = _split_header(body.removesuffix(_BLANK_LINE))
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        n_bytes = http_fields.get("content-length")
    else:
        expected_digest = digest
        digest = _base32(hashlib.sha1(payload).digest())
        n_bytes = len(payload)
        if algorithm == "sha1" and digest != expected_digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not have its digest"
            )
    int_fields = {
        "page_id": fields.get("page-id"),
        "refers_to": fields.get("refers-to-page-id"),
        "payload_bytes": n_bytes,
    }
    return {
        **{name: int(value) for name, value in int_fields.items() if value is not None},
        "url": fields["warc-target-uri"],
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "record_type": fields["warc-type"],
        "payload_digest": digest,
        "payload": payload,
    }


def _read_captures(paths: Iterable[str]) -> Iterator[dict[str, Any]]:
    for path in paths:
        filesystem, fs_path = _locate(path)
        with filesystem.open_input_stream(
            fs_path, compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            try:
                for offset, length, record in _gzip_members(archive):
                    if capture := _parse_capture(record):
                        yield capture | {
                            "path": path,
                            "offset": offset,
                            "length": length,
                        }
            except (ValueError, KeyError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Stream the archives listed in the `path` column and return one row per response or revisit record.

    Each row has the page's id, URL and capture time, its `record_type`, the page it `refers_to`, the
    digest and size of the full payload, the `payload` (responses only), and the record's `path`, `offset`
    and `length`. A corrupt archive fails the job with an error naming the file.
    """
    schema = (
        _RECORD_SCHEMA
        if with_payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for capture in _read_captures(
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            buffer.append(capture)
            n_bytes += capture["length"] + len(capture["payload"] or b"")
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return (
        archives.select("path")
        .repartition(max(1, archives.count()))
        .mapInArrow(read_partition, from_arrow_schema(schema))
    )
