"""Tree aggregation of one fixed-size array per partition, such as the counts of a hashed model."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from lauter.llm.corpus import STEP_SPARK_CONF, shipped
from lauter.session import scoped_settings

_N_PARTS = 256
_FAN_IN = 1024
_PARTS_SCHEMA = "part int, values binary"


def tree_sum(
    df: DataFrame,
    sum_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply `sum_partition` to each partition of `df` and return the element-wise sum of the results.

    Each array is split into parts, which are reduced in two stages. Only the final total, of the given
    shape, is collected to the driver.
    """

    def sum_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _parts_to_batches(
            dict(
                enumerate(
                    np.array_split(
                        sum_partition(batches).astype(dtype).ravel(), _N_PARTS
                    )
                )
            )
        )

    total = np.zeros(math.prod(shape), dtype)
    merge_parts = partial(_sum_parts, dtype=dtype)
    total_views = np.array_split(total, _N_PARTS)
    with shipped(df.sparkSession, sum_and_split) as map_fn, scoped_settings(
        df.sparkSession, STEP_SPARK_CONF
    ):
        parts = df.mapInArrow(map_fn, _PARTS_SCHEMA).withColumn(
            "group", floor(spark_partition_id() / _FAN_IN)
        )
        subtotals = parts.repartition("part", "group").mapInArrow(
            merge_parts, _PARTS_SCHEMA
        )
        for part, values in (
            subtotals.repartition("part")
            .mapInArrow(merge_parts, _PARTS_SCHEMA)
            .collect()
        ):
            total_views[part] += np.frombuffer(values, dtype)
    return total.reshape(shape)


def _parts_to_batches(parts: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if nonzero_parts := {
        part: values.tobytes() for part, values in parts.items() if values.any()
    }:
        yield pa.record_batch(
            {
                "part": pa.array(list(nonzero_parts), pa.int32()),
                "values": list(nonzero_parts.values()),
            }
        )


def _sum_parts(
    batches: Iterator[pa.RecordBatch], dtype: type
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    for batch in batches:
        for part, values in zip(
            batch["part"].to_pylist(), batch["values"], strict=True
        ):
            sums[part] += np.frombuffer(values.as_buffer(), dtype)
    return _parts_to_batches(sums)
