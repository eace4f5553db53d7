"""HTTP source that fetches paginated endpoints on the executors."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_distinct,
    current_timestamp,
    expr,
    format_string,
    greatest,
    least,
    lit,
    max_by,
    regexp_replace,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lauter.operators.joins import Lookup
from lauter.sources import formats
from lauter.sources.http_client import HttpClient, with_attempt_columns
from lauter.sources.lake import resolve_run_time
from lauter.sources.scratch import materialize, scratch_path
from lauter.sources.tables import column_names

REQUESTS_PER_TASK = 500
TASKS_PER_HOST = 8


def _metadata_url(url: Column) -> Column:
    return regexp_replace(url, r"^([^?]*?)/?(\?.*)?$", "$1/meta$2")


def _page_url(url: Column) -> Column:
    separator = when(url.contains("?"), "&").otherwise("?")
    return concat(
        url, separator, format_string("page=%d&per_page=%d", "page", "per_page")
    )


class HttpSource:
    """Fetches a single run for each endpoint in a `(source_id, url)` DataFrame.

    An endpoint serves its first records at `url`, pagination metadata at `url/meta` and each page at
    `url?page=N&per_page=M`. Responses are persisted to the scratch directory as they arrive, so validation
    and loading see the same data and only unfinished tasks are retried after an executor failure.

    Each task makes about `requests_per_task` requests. Concurrency is limited to `tasks_per_host` tasks per
    host, so hosts that need more are fetched in sequential waves. If `log_dir` is set, responses are also
    appended to the request logs in that data directory, which `ReplaySource` can replay.
    """

    stops_at_success = True

    def __init__(
        self,
        endpoints: DataFrame,
        client: HttpClient | None = None,
        at: datetime | None = None,
        *,
        tasks_per_host: int = TASKS_PER_HOST,
        requests_per_task: int = REQUESTS_PER_TASK,
        log_dir: str | None = None,
    ) -> None:
        self._client = client or HttpClient()
        self._tasks_per_host = tasks_per_host
        self._requests_per_task = requests_per_task
        self._log_dir = log_dir
        source_id = col("source_id").cast("long")
        started_at = lit(resolve_run_time(at))
        self._endpoints = Lookup.store(
            endpoints.select(
                xxhash64(started_at, source_id).alias("run_id"),
                source_id.alias("source_id"),
                started_at.alias("started_at"),
                "url",
            )
        )
        if (
            self._endpoints.rows.agg(count_distinct("source_id")).first()[0]
            != self._endpoints.n_rows
        ):
            raise ValueError(
                "each endpoint needs a source_id of its own, or their pages would be mixed"
            )

    def probes(self) -> DataFrame:
        return self._probes

    def runs(self) -> DataFrame:
        return self._runs

    def fetch(self, requests: DataFrame) -> DataFrame:
        requests_with_url = self._endpoints.join_to(
            requests.select("run_id", "page", "per_page"), ["run_id"]
        )
        attempts = self._get(
            requests_with_url.select(
                "run_id", "page", _page_url(col("url")).alias("url")
            )
        )
        return self._logged(attempts, "api_pages")

    @cached_property
    def _probes(self) -> DataFrame:
        renames = {"response_id": "probe_id", "requested_at": "probed_at"}
        return self._logged(
            self._get(self._endpoints.rows).withColumnsRenamed(renames), "api_probes"
        )

    @cached_property
    def _runs(self) -> DataFrame:
        attempts = self._get(
            self._endpoints.rows.withColumn("url", _metadata_url(col("url")))
        )
        meta_columns = [
            max_by(name, "response_id").alias(f"meta_{name}")
            for name in ("status", "body", "error")
        ]
        return self._logged(
            attempts.groupBy("run_id", "source_id", "started_at").agg(*meta_columns),
            "load_runs",
        )

    def _logged(self, responses: DataFrame, table_name: str) -> DataFrame:
        log_entries = responses.select(*column_names(table_name))
        if self._log_dir:
            formats.parquet_writer(log_entries).save(
                f"{self._log_dir}/{table_name}.parquet", mode="append"
            )
        return log_entries

    def _get(self, requests: DataFrame) -> DataFrame:
        path = scratch_path(requests.sparkSession, "answers")
        for wave in self._waves(materialize(requests)):
            attempts = self._client.get_all(wave).withColumn(
                "logged_at", current_timestamp()
            )
            formats.parquet_writer(attempts).save(path, mode="append")
        schema = with_attempt_columns(requests.schema).add("logged_at", "timestamp")
        response_id = shiftrightunsigned(xxhash64("run_id", "url"), 2) + col("attempt")
        return formats.read_parquet(requests.sparkSession, path, schema).withColumn(
            "response_id", response_id
        )

    def _waves(self, requests: DataFrame) -> list[DataFrame]:
        """Hash requests into shards and group them into partitioned waves of up to `tasks_per_host` shards per host."""
        requests_with_host = requests.withColumn(
            "host", expr("lower(try_parse_url(url, 'HOST'))")
        )
        n_shards = ceil(count("*") / self._requests_per_task)
        shard_counts = Lookup.store(
            requests_with_host.groupBy("host").agg(n_shards.alias("n_shares"))
        )
        sharded_requests = shard_counts.join_to(
            requests_with_host, ["host"]
        ).selectExpr(
            "*",
            "pmod(xxhash64(url), n_shares) AS share",
            f"share div {self._tasks_per_host} AS wave",
        )
        sharded_requests = materialize(sharded_requests.sortWithinPartitions("wave"))
        n_cores = requests.sparkSession.sparkContext.defaultParallelism
        n_tasks = greatest(
            ceil(count("*") / self._requests_per_task), least(count("*"), lit(n_cores))
        )
        return [
            sharded_requests.where(col("wave") == wave)
            .repartitionById(
                n_partitions, expr(f"int(pmod(hash(host) + share, {n_partitions}))")
            )
            .select(*requests.columns)
            for wave, n_partitions in sorted(
                sharded_requests.groupBy("wave").agg(n_tasks).collect()
            )
            or [(0, 1)]
        ]
