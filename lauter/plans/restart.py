"""Resumable refresh that skips completed layers when restarted."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from lauter.operators.grouping import count_rows
from lauter.plans.bronze import load_bronze, write_bronze
from lauter.plans.gold import publish_gold
from lauter.plans.silver import write_silver
from lauter.session import scoped_settings
from lauter.sources import formats
from lauter.sources.lake import Lake, WriteReport, resolve_run_time
from lauter.sources.paged import PagedSource
from lauter.sources.tables import read_table, create_small_df

LAYERS = ("bronze", "silver", "gold")

# Only the DataSource V2 Parquet reader can push down a count, returning one row per file from its footer.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class CommitMarker:
    """Marks a layer as complete. `built_from` is the refresh id or the upstream layer's token."""

    token: str
    built_from: str
    attempt: int


class ResumableRefresh:
    """Processes one batch, identified by `refresh_id`, through the layers in as many attempts as needed.

    A layer's commit marker is written last and its token is a hash of the layer's file names, so any later write
    invalidates it. A partially written layer, or one built from different data, is never treated as complete.
    """

    def __init__(self, lake: Lake, refresh_id: str) -> None:
        self._lake = lake
        self._refresh_id = refresh_id

    def finished(
        self, layer_dfs: Mapping[str, DataFrame] | None = None
    ) -> dict[str, CommitMarker]:
        """Return the commit markers of the completed layers, in layer order.

        Pass freshly opened layers as `layer_dfs` to avoid listing their files again.
        """
        markers, upstream = {}, self._refresh_id
        for layer in LAYERS:
            marker_json = self._lake.files.read_text(self._seal_path(layer))
            marker = CommitMarker(**json.loads(marker_json)) if marker_json else None
            layer_df = layer_dfs.get(layer) if layer_dfs else None
            if (
                marker is None
                or marker.built_from != upstream
                or marker.token != self._token(layer, upstream, layer_df)
            ):
                break
            markers[layer], upstream = marker, marker.token
        return markers

    def run(
        self,
        source: DataFrame | PagedSource,
        attempt: int = 1,
        stop_after: str = "gold",
        at: datetime | None = None,
    ) -> list[WriteReport]:
        """Write the layers that are not yet complete.

        `source` is a DataFrame of records, or a paged source to gate and load, and is read only if bronze is
        incomplete. If a paged source has no complete run, no commit marker is written and a later attempt retries.
        """
        at = resolve_run_time(at)
        markers = self.finished()
        upstream, writes = self._refresh_id, []
        for layer in LAYERS[: LAYERS.index(stop_after) + 1]:
            if layer not in markers:
                layer_writes, is_complete = self._write(layer, source, at)
                writes += layer_writes
                if not is_complete:
                    break
                markers[layer] = CommitMarker(
                    self._token(layer, upstream), upstream, attempt
                )
                self._lake.files.write_text(
                    self._seal_path(layer), json.dumps(asdict(markers[layer]))
                )
            upstream = markers[layer].token
        return writes

    def _write(
        self, layer: str, source: DataFrame | PagedSource, at: datetime
    ) -> tuple[list[WriteReport], bool]:
        """Write one layer and return its write reports and whether the layer is complete."""
        if layer == "gold":
            return [publish_gold(self._lake, at)], True
        if layer == "silver":
            return [write_silver(self._lake.bronze(), self._lake, at)], True
        if isinstance(source, DataFrame):
            return [write_bronze(source, self._lake, at)], True
        report = load_bronze(source, self._lake, at, gated=True)
        return list(report.writes.values()), report.n_loaded_sources > 0

    def _token(
        self, layer: str, upstream: str, layer_df: DataFrame | None = None
    ) -> str:
        files = self._list_files(layer) if layer_df is None else layer_df.inputFiles()
        file_names = sorted(file.rpartition("/")[2] for file in files)
        return hashlib.sha256(json.dumps([upstream, file_names]).encode()).hexdigest()

    def _list_files(self, layer: str) -> list[str]:
        lake = self._lake
        if layer == "gold":
            # An explicit one-column schema avoids a schema inference job.
            return formats.read_parquet(
                lake.spark, lake.path("gold_table"), "unique_types bigint"
            ).inputFiles()
        return getattr(lake, layer)().inputFiles()

    def _seal_path(self, layer: str) -> str:
        return f"{self._lake.path('gold_table' if layer == 'gold' else layer)}/_SEAL"


def _count_layers(
    layer_dfs: Mapping[str, DataFrame], silver_partition_keys: Sequence[str]
) -> DataFrame:
    """Count the rows and distinct countries in each non-empty layer."""

    def get_partial_counts(layer: str, df: DataFrame) -> DataFrame:
        # Count pushdown to Parquet footers requires grouping by all partition keys.
        df = (
            count_rows(df, silver_partition_keys)
            if layer == "silver"
            else df.withColumn("n_rows", lit(1))
        )
        return df.select(lit(layer).alias("layer"), "country", "n_rows")

    partial_counts = reduce(
        DataFrame.union,
        (get_partial_counts(layer, df) for layer, df in layer_dfs.items()),
    )
    return partial_counts.groupBy("layer").agg(
        F.sum("n_rows"), count_distinct("country")
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted refresh without rewriting completed layers or duplicating rows.

    The first attempt stops after bronze, the second completes the refresh and the third is a no-op. Returns one
    row per layer with the attempt that wrote it and its row and country counts.
    """
    lake = Lake.scratch(spark)
    records = read_table(spark, data_dir, "brewery_records")
    for attempt, stop_after in enumerate(["bronze", "gold", "gold"], start=1):
        ResumableRefresh(lake, data_dir).run(records, attempt, stop_after)

    with scoped_settings(spark, _AGGREGATE_PUSHDOWN_SETTINGS):
        layer_dfs = {
            "bronze": lake.bronze(),
            "silver": lake.silver(),
            "gold": lake.gold(),
        }
        markers = ResumableRefresh(lake, data_dir).finished(layer_dfs)
        counts = {
            row.layer: row[1:]
            for row in _count_layers(layer_dfs, lake.spec.partition_keys).collect()
        }
    return create_small_df(
        spark,
        [
            (layer, marker.attempt, *counts.get(layer, (0, 0)))
            for layer, marker in markers.items()
        ],
        "layer string, finished_in int, num_records bigint, n_countries bigint",
    )
