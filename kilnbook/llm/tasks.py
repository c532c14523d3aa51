"""Helpers for running NumPy and Arrow code in Spark tasks, on batches of bounded size."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnbook.llm.arrays import run_start_mask, counts_to_offsets

BATCH_BYTES = 512 * 1024
SUM_BLOCK_SIZE = 16384


def broadcast_to_tasks(
    spark: SparkSession, value: Any, prepare: Callable | None = None
) -> Callable[[], Any]:
    """Broadcast a value of bounded size and return a getter that deserialises and prepares it once per task."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    cache = []

    def get_value() -> Any:
        if not cache:
            loaded = cloudpickle.loads(broadcast.value)
            cache.append(prepare(loaded) if prepare else loaded)
        return cache[0]

    return get_value


def batch_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges whose total size, excluding their last element, is below ``limit``."""
    starts = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def split_into_batches(
    values: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield batches of whole texts or lists, about ``limit`` bytes or elements each, to keep working arrays small."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    for start, end in batch_bounds(sizes.fill_null(0).to_numpy(), limit):
        yield values[start:end]


def batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = BATCH_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each batch from :func:`split_into_batches`.

    The UDF is marked nondeterministic only to stop the optimizer from inlining it into each use of its result.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, split_into_batches(batch, limit))

    return F.arrow_udf(apply, return_type).asNondeterministic()


def summed(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype=np.float64,
) -> np.ndarray:
    """Accumulate each partition's batches into a zero-initialised array, and return the sum across partitions.

    The partial sums are reduced block by block on the executors, so only one array is collected to the driver.
    """

    def serialise_block(start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"block": [start], "values": [values.tobytes()]})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            add_batch(total, batch)
        for start in range(0, total.size, SUM_BLOCK_SIZE):
            if (values := total.ravel()[start : start + SUM_BLOCK_SIZE]).any():
                yield serialise_block(start, values)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for start, values in zip(batch["block"].to_pylist(), batch["values"]):
                totals[start] += np.frombuffer(values.as_buffer(), dtype)
        yield from (serialise_block(start, values) for start, values in totals.items())

    schema = "block long, values binary"
    blocks = (
        df.mapInArrow(sum_partition, schema)
        .repartition("block")
        .mapInArrow(sum_blocks, schema)
        .toArrow()
    )
    result = np.zeros(shape, dtype)
    for start, values in zip(blocks["block"].to_pylist(), blocks["values"]):
        result.ravel()[start : start + SUM_BLOCK_SIZE] = np.frombuffer(
            values.as_buffer(), dtype
        )
    return result
