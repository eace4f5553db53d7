"""Access to a dataset's bronze, silver and gold layers under a single storage root."""

import json
import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lauter.sources import formats
from lauter.sources.files import HadoopFiles
from lauter.sources.scratch import scratch_path
from lauter.sources.tables import create_small_df
from lauter.spec import BREWERIES, DatasetSpec

logger = logging.getLogger(__name__)

# Path template for each part of a dataset, relative to the lake root.
LAYOUT = {
    "metadata": "raw/{name}/metadata/",
    "bronze": "raw/{name}/api/",
    "bronze_pages": "raw/{name}/pages/",
    "logs": "raw/{name}/logs/",
    "rejected_records": "quarantine/{name}/records/",
    "damaged_lines": "quarantine/{name}/lines/",
    "silver": "silver/{name}/",
    "snapshots": "silver/{name}_snapshots/",
    "current": "silver/{name}_current/",
    "versions": "silver/{name}_versions/",
    "gold": "gold/{name}/by_location.json",
    "gold_table": "gold/{name}/table/",
    "type_counts": "gold/{name}/type_counts/",
    "id_sketches": "gold/{name}/id_sketches/",
    "run_verdicts": "monitoring/{name}/run_verdicts/",
    "run_progress": "monitoring/{name}/run_progress/",
    "hourly_health": "monitoring/{name}/hourly_health/",
    "journal": "monitoring/{name}/journal/",
    "checkpoints": "checkpoints/{name}/",
    "retired": "retired/{name}/",
}

_FINISHED_PREFIX = "finished "


class IncompleteSilverError(RuntimeError):
    """Raised when a silver write is in progress or was interrupted."""


@dataclass(frozen=True)
class WriteReport:
    """Metadata for a completed write. `output_path` is relative to the lake root."""

    layer: str
    num_records: int
    output_path: str
    columns: tuple[str, ...]
    written_at: datetime
    details: Mapping[str, object] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=lambda timestamp: timestamp.isoformat())


def resolve_run_time(at: datetime | None = None) -> datetime:
    """Return the UTC timestamp for a run's output: `at` if given, otherwise the current time."""
    return at.astimezone(UTC) if at else datetime.now(UTC)


class Lake:
    """Resolves paths to a dataset's layers, reads them and records writes in a journal."""

    def __init__(
        self, spark: SparkSession, root: str, spec: DatasetSpec = BREWERIES
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.files = HadoopFiles(spark)
        self.root = self.files.qualify(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """An empty lake in the session's shared folder."""
        return cls(spark, scratch_path(spark, "lake"))

    def relative_path(self, part: str) -> str:
        return LAYOUT[part].format(name=self.spec.name)

    def path(self, part: str) -> str:
        return f"{self.root}/{self.relative_path(part)}".rstrip("/")

    def has(self, part: str) -> bool:
        return self.files.exists(self.path(part))

    def bronze(self) -> DataFrame:
        return formats.read_json(
            self.spark, self.path("bronze"), self.spec.bronze_schema
        )

    def silver(self, partition_dir: str = "", *, missing_ok: bool = False) -> DataFrame:
        """Read silver or one of its partitions. With `missing_ok`, a missing path returns an empty DataFrame."""
        if missing_ok and not self.files.exists(
            f"{self.path('silver')}/{partition_dir}"
        ):
            return create_small_df(self.spark, [], self.spec.silver_schema.toDDL())
        return formats.read_partitioned(
            self.spark, self.path("silver"), self.spec.silver_schema, partition_dir
        )

    def silver_is_streamed(self) -> bool:
        """Return whether silver is a streaming sink. If so, readers only see files listed in its metadata log."""
        return self.files.exists(f"{self.path('silver')}/_spark_metadata")

    def require_batch_silver(self) -> None:
        if self.silver_is_streamed():
            raise ValueError(
                f"{self.path('silver')} belongs to a stream, so its files cannot be changed one by one"
            )

    def silver_files(self) -> set[str]:
        """Return the paths of the silver data files, relative to the silver directory."""
        return formats.list_data_files(
            self.silver(missing_ok=True), self.path("silver")
        )

    def silver_mark(self) -> str | None:
        """Read the commit marker: the name of the job writing silver, or a unique token once it has committed."""
        return self.files.read_text(f"{self.path('silver')}/_COMMIT")

    @contextmanager
    def changing_silver(self, job_name: str) -> Iterator[None]:
        """Mark silver as uncommitted until the `with` block succeeds."""
        self.files.write_text(f"{self.path('silver')}/_COMMIT", job_name)
        yield
        self.mark_silver_finished()

    def mark_silver_finished(self) -> None:
        self.files.write_text(
            f"{self.path('silver')}/_COMMIT", _FINISHED_PREFIX + uuid4().hex
        )

    def silver_is_finished(self) -> bool:
        """Return whether silver exists and has no uncommitted batch write."""
        commit_marker = self.silver_mark()
        return (
            self.has("silver")
            if commit_marker is None
            else commit_marker.startswith(_FINISHED_PREFIX)
        )

    @contextmanager
    def reading_finished_silver(self) -> Iterator[DataFrame]:
        """Yield silver, raising `IncompleteSilverError` if it is uncommitted or changes during the `with` block."""
        commit_marker = self.silver_mark()
        if not self.silver_is_finished():
            raise IncompleteSilverError(f"no finished silver at {self.path('silver')}")
        try:
            yield self.silver()
        finally:
            if self.silver_mark() != commit_marker:
                raise IncompleteSilverError(
                    f"{self.path('silver')} changed while it was read"
                )

    def retire(self, part: str, names: Iterable[str]) -> str:
        """Move files or directories from `part` to a new permanent archive under `retired` and return its path."""
        archive_dir = f"{self.path('retired')}/{part}-{uuid4().hex}"
        self.files.move_all(names, self.path(part), archive_dir)
        return archive_dir

    def gold(self) -> DataFrame:
        """Read gold by path, so the table does not need to be registered in the session's catalog."""
        return self.spark.read.parquet(self.path("gold_table"))

    def record_write(
        self,
        layer: str,
        num_records: int,
        columns: list[str],
        at: datetime | None = None,
        **details: object,
    ) -> WriteReport:
        """Log a completed write and append it to the journal, which other jobs can read as a stream."""
        report = WriteReport(
            layer,
            num_records,
            self.relative_path(layer),
            tuple(columns),
            resolve_run_time(at),
            details,
        )
        self.files.write_text(
            f"{self.path('journal')}/{layer}-{uuid4().hex}.json",
            report.to_json() + "\n",
        )
        logger.info("wrote %s under %s", report.to_json(), self.root)
        return report
