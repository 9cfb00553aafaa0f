"""Helpers for running NumPy and Arrow code over texts in slices of bounded byte size.

Spark sizes Arrow batches for data transfer. Code that builds several arrays per word needs much smaller
slices, so that a task's memory usage scales with its longest text rather than its batch size.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already configures a batch size.

    Each running task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def sanitise_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the first row, is at most ``max_size``."""
    bucket_ids = np.cumsum(sizes + 1, dtype=np.int64) // max_size
    boundaries = [0, *(np.flatnonzero(np.diff(bucket_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slices(
                pc.binary_length(batch["text"]).to_numpy(), target_bytes
            )
        )
    _release_memory()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to the text column as an Arrow UDF. No other column leaves the JVM."""

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[row_slice])
                for row_slice in slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
            )
        _release_memory()

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each reference.
    return apply_in_slices.asNondeterministic()(sanitise_text(text))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``texts_to_buffers``. Different offsets split the same bytes at new boundaries without copying."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
