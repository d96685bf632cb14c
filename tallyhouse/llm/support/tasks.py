"""Utilities for Python workers: model broadcasts, size-limited batches and ragged arrays."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Small enough for the arrays derived from one chunk of text to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
# Sending a batch to Python holds several copies of it outside the executor heap.
BATCH_BYTES = 8 * 1024 * 1024
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


class _PickledByValue:
    """A wrapper that unpickles to its value, even on workers that cannot import its class."""

    def __init__(self, value: object):
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._payload,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on small batches and release unused worker memory afterwards."""

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    _set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_and_release, schema)


def text_or_empty(text: Column) -> Column:
    """Sanitize text for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, is under ``limit``."""
    starts = lengths_to_offsets(sizes + 1)[:-1]
    boundaries = np.flatnonzero(np.diff(starts // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group non-null texts into slices of about ``limit`` bytes without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit)


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of `text_or_empty`, returning one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [func(texts[chunk]) for chunk in chunk_texts(texts, chunk_bytes)]
        release_memory()
        return pa.concat_arrays(results)

    _set_default_arrow_batch_size(spark)
    # Mark the expensive UDF nondeterministic so the optimizer does not inline it at every use.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        text_or_empty(text)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """View an array's buffer as an Arrow binary array. ``offsets`` are in elements, not bytes."""
    bounds = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of non-null strings. Inverse of `to_binary_array`."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless the user has configured it explicitly."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
