"""Helpers for applying NumPy code to a column in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_SIZE = 1 << 20

_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds ``limit`` by at most one item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each item's zero-based index within its group, given consecutive group sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_python_strings(values: pa.Array) -> list[str]:
    """Decode to Python strings, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    encoded = values.cast(pa.large_binary()).to_pylist()
    return [(text or b"").decode(errors="replace") for text in encoded]


def apply_in_chunks(
    column: Column | str, func: ArrayFunction, return_type: str
) -> Column:
    """Apply an array-to-array function to a column in chunks of about 1 MB."""
    return apply_in_chunks_with_state(column, lambda: func, return_type)


def apply_in_chunks_with_state(
    column: Column | str,
    func_factory: Callable[[], ArrayFunction],
    return_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Like :func:`apply_in_chunks`, but create the function once per task with ``func_factory``.

    Values are never split, so worker memory scales with the chunk size or the largest value.
    Also sets an Arrow batch size suited to long texts, unless the session already configures one.
    """
    _set_default_batch_bytes(SparkSession.active())

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for chunk in chunk_slices(batch, chunk_size):
                yield func(batch[chunk])

    return process_batches(column)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but each batch holds about 1 MB of the ``text`` column."""
    _set_default_batch_bytes(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        )

    return df.mapInArrow(process_batches, schema)


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Chunk a string or list array by element length using :func:`slices_by_size`."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return slices_by_size(
        length_func(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, chunk_size
    )


def _set_default_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
