"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the input text, so tasks process Arrow batches in chunks of this size.
CHUNK_BYTES = 2 << 20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    """Return the length of each run, given the start indices and the total number of elements."""
    ends = np.full_like(starts, total_length)
    ends[:-1] = starts[1:]
    return ends - starts


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = run_starts(values)
    return starts, run_lengths(starts, len(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of ``n`` contiguous items to ``n + 1`` offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele et al. 2014), a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_chunks(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split items into consecutive slices. Each slice's total size, excluding its last item, is below ``limit``."""
    boundaries = [
        *run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain each allocator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batch_size() -> None:
    """Limit Arrow batches to ``CHUNK_BYTES``, unless the session already configures a size.

    Spark's default 64 MB batches are buffered several times over in both the JVM and the Python worker.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, CHUNK_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each chunk of texts and the matching slice of any other arguments.

    Null texts are passed as empty strings.
    """
    limit_arrow_batch_size()

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        texts = texts.fill_null("")
        chunks = iter_chunks(pc.binary_length(texts).to_numpy())
        return pa.concat_arrays(
            [
                func(texts[chunk], *(column[chunk] for column in extra_columns))
                for chunk in chunks
            ]
        )

    return F.arrow_udf(apply, return_type)
