"""Shared scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from lauter.sources import formats
from lauter.sources.files import HadoopFiles

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_temp_dir: ContextVar[str | None] = ContextVar("disposable_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may only be unset in local mode, where it defaults to a temporary directory that is
    deleted when the process exits.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="lauter-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(Path(temp_dir).as_uri())
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return (
        f"{_scoped_temp_dir.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def disposable_scratch(spark: SparkSession) -> Iterator[None]:
    """Write intermediate results to a temporary directory that is deleted when the `with` block exits.

    DataFrames created inside the block cannot be used afterwards.
    """
    with HadoopFiles(spark).temporary_folder(get_checkpoint_dir(spark)) as temp_dir:
        token = _scoped_temp_dir.set(temp_dir)
        try:
            yield
        finally:
            _scoped_temp_dir.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into the shared folder and read them from there.

    This cuts the lineage, survives the loss of executors and tells the planner the true size.
    """
    path = scratch_path(rows.sparkSession, "step")
    formats.parquet_writer(rows).save(path)
    return formats.read_parquet(rows.sparkSession, path, rows.schema)


def materialize_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return them with their metrics: `n_rows` and the given aggregates."""
    path = scratch_path(rows.sparkSession, "step")
    metrics = formats.write_parquet(rows, path, **aggregates)
    return formats.read_parquet(rows.sparkSession, path, rows.schema), metrics
