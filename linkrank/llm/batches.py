"""Helpers for running NumPy code on bounded-size chunks in Spark tasks.

Spark sizes Arrow batches for transfer. An operator's intermediate arrays are many times larger than
its input, so batches are split further by byte size. Only a single long row can exceed the limit.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from linkrank.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from linkrank.shipping import ship_package

CHUNK_SIZE = 1 << 20

# Fixed per-row overhead, so that chunks of empty rows are also bounded.
ROW_SIZE = 128

Kernel = Callable[[pa.RecordBatch], pa.RecordBatch]


def chunked_udf(
    func: Callable[[Ragged], pa.Array], return_type: str, chunk_size: int = CHUNK_SIZE
) -> Callable[[Column], Column]:
    """Create a scalar Arrow UDF that applies ``func`` to chunks of non-null strings, binaries or arrays."""
    ship_package(SparkSession.active())

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        chunks = (
            Ragged.from_arrow(values[chunk_slice])
            for chunk_slice in _get_chunk_slices(values, chunk_size)
        )
        return pa.concat_arrays([func(chunk) for chunk in chunks])

    return arrow_udf(apply_in_chunks, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, kernel: Kernel, schema: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Apply ``kernel`` to chunks of rows that hold about ``chunk_size`` bytes of ``text``."""

    def apply_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                kernel(batch[chunk_slice])
                for chunk_slice in _get_chunk_slices(batch["text"], chunk_size)
            )

    return map_batches(df, apply_in_chunks, schema)


def map_text_groups(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Like ``map_texts``, but rows with the same integer ``keys`` are contiguous within one chunk.

    The caller must bound the group size. Small groups are batched into a single ``kernel`` call.
    """

    def apply_to_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for chunk_slice in _get_chunk_slices(batch["text"], CHUNK_SIZE):
                chunk = pa.concat_batches([*pending, batch[chunk_slice]])
                last_group_start = run_offsets(*to_numpy_columns(chunk, *keys))[-2]
                pending = [chunk[last_group_start:]]
                if last_group_start:
                    yield kernel(chunk[:last_group_start])
        yield from map(kernel, pending)

    # Sort by all columns so that chunks are deterministic across task retries.
    sorted_df = df.repartition(*keys).sortWithinPartitions(
        *keys, *df.drop(*keys).columns
    )
    return map_batches(sorted_df, apply_to_groups, schema)


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _get_chunk_slices(values: pa.Array, chunk_size: int) -> list[slice]:
    sizes = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(sizes.to_numpy() + ROW_SIZE)[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // chunk_size).tolist())
    ]
