"""GET requests with timeouts and retries, as tasks make them."""

import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

ATTEMPT_SCHEMA = pa.schema(
    {
        "attempt": pa.int32(),
        "requested_at": pa.timestamp("us", "UTC"),
        "elapsed_ms": pa.int32(),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)

# No answer at all, and the statuses with which a server says "not now" rather than "no".
_RETRYABLE_STATUSES = (None, 408, 429, 500, 502, 503, 504)


def with_attempt_columns(requests: StructType) -> StructType:
    """The schema of the attempts at requests that have the given schema."""
    return StructType([*requests, *from_arrow_schema(ATTEMPT_SCHEMA)])


def _parse_retry_after(retry_after: str | None) -> float:
    """The pause that a Retry-After header asks for, as a number of seconds or as a date; else 0."""
    try:
        if (retry_after := (retry_after or "0").strip()).isdecimal():
            return float(retry_after)
        return (parsedate_to_datetime(retry_after) - datetime.now(UTC)).total_seconds()
    except (TypeError, ValueError):
        return 0.0


@dataclass(frozen=True)
class HttpClient:
    """How each task talks to endpoints.

    Attributes:
        timeout_seconds: the longest wait for a connection or for the next bytes of an answer.
        max_attempts: tries per URL. Only failures that may pass are tried again.
        backoff_seconds: the pause before the second try. It doubles with each further one.
        max_pause_seconds: the longest pause, even if a server's Retry-After asks for more.
        connections: requests that one task keeps in flight.
        build_opener: makes the task's opener; replace it to add proxies, certificates or a login.
    """

    timeout_seconds: float = 10.0
    max_attempts: int = 3
    backoff_seconds: float = 0.5
    max_pause_seconds: float = 120.0
    connections: int = 4
    build_opener: Callable[[], urllib.request.OpenerDirector] = (
        urllib.request.build_opener
    )

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.connections < 1:
            raise ValueError("max_attempts and connections must be at least 1")

    def get_all(self, requests: DataFrame) -> DataFrame:
        """Request each row's `url`, with one task per partition. Every attempt gives the row plus `ATTEMPT_SCHEMA`.

        Each action on the result makes the requests anew.
        """
        return requests.mapInArrow(
            self.get_batches, with_attempt_columns(requests.schema)
        )

    def get_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """One task's share of `get_all`."""
        opener = self.build_opener()
        rows_in_memory = 16 * self.connections
        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                for start in range(0, len(batch), rows_in_memory):
                    rows = batch.slice(start, rows_in_memory).to_pylist()
                    logs = pool.map(
                        lambda row: self._attempts(opener, row["url"]), rows
                    )
                    logged = [
                        row | attempt
                        for row, log in zip(rows, logs, strict=True)
                        for attempt in log
                    ]
                    yield pa.RecordBatch.from_pylist(
                        logged, pa.schema([*batch.schema, *ATTEMPT_SCHEMA])
                    )

    def _attempts(self, opener: urllib.request.OpenerDirector, url: str) -> list[dict]:
        log = [self._attempt(opener, url)]
        while (
            log[-1].get("status") in _RETRYABLE_STATUSES
            and len(log) < self.max_attempts
        ):
            pause = max(
                self.backoff_seconds * 2 ** (len(log) - 1),
                _parse_retry_after(log[-1].get("retry_after")),
            )
            time.sleep(min(pause, self.max_pause_seconds))
            log.append(self._attempt(opener, url))
        return [attempt | {"attempt": n} for n, attempt in enumerate(log)]

    def _attempt(self, opener: urllib.request.OpenerDirector, url: str) -> dict:
        requested_at = datetime.now(UTC)
        clock = time.monotonic()
        try:
            answer = self._get(opener, url)
        except (OSError, HTTPException, ValueError, LookupError) as error:
            return {
                "requested_at": requested_at,
                "error": f"{type(error).__name__}: {error}",
            }
        elapsed_ms = int(1000 * (time.monotonic() - clock))
        return {"requested_at": requested_at, "elapsed_ms": elapsed_ms, **answer}

    def _get(self, opener: urllib.request.OpenerDirector, url: str) -> dict:
        if not url or not url.startswith(("http://", "https://")):
            raise ValueError(f"not an HTTP address: {url}")
        request = urllib.request.Request(
            url, headers={"Accept": "application/json", "User-Agent": "lauter"}
        )
        try:
            with opener.open(request, timeout=self.timeout_seconds) as answer:
                body = answer.read().decode(
                    answer.headers.get_content_charset("utf-8-sig")
                )
                return {"status": answer.status, "body": body}
        except HTTPError as refusal:
            with refusal:
                body = refusal.read().decode(errors="replace")
                return {
                    "status": refusal.status,
                    "body": body,
                    "retry_after": refusal.headers.get("Retry-After"),
                }
