"""Helpers for vectorised text processing within a task, using flat Arrow and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from txnlake.session import apply_missing_settings

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input text, so limit the bytes per slice.
_SLICE_BYTES = 2**21
_CACHE_BATCH_ROWS = 128

# Slice size for transforms that allocate a table row or a Python object per word.
SMALL_SLICE_BYTES = 2**18

# Spark sends batches of up to 64 MB by default. Each batch has several off-heap copies in the
# executor and another in the Python worker, which spilling and garbage collection cannot free.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_SLICE_BYTES)}


def map_slices(
    df: DataFrame,
    transform: Callable[[Batches], Batches],
    output_schema: str,
    by: str = "text",
    size: int = _SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on slices of at most ``size`` bytes of column ``by``, plus one row.

    Sets the Arrow batch size to 2 MB unless the session already configures it. The setting is not
    restored afterwards, because Spark only reads it at execution time.
    """

    def slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            slice_ids = run_offsets(byte_lengths(batch[by]))[:-1] // size
            bounds = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(bounds, bounds[1:])
            )

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from transform(slice_batches(batches))
        # Python workers are reused and would otherwise retain their peak memory in later stages.
        pa.default_memory_pool().release_unused()

    apply_missing_settings(df.sparkSession, _ARROW_BATCH_CONF)
    return df.mapInArrow(process_partition, output_schema)


def column_ddl(df: DataFrame, name: str) -> str:
    """Return the DDL for column ``name``, to declare a pass-through column in an output schema."""
    return df.select(name).schema.toNullable().toDDL()


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    return np.arange(counts.sum()) - np.repeat(run_offsets(counts)[:-1], counts)


def pack(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack flat ``values`` into one binary value per run, using ``counts`` as the run lengths."""
    offsets = pa.array(run_offsets(counts) * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(values)]
    )


def unpack(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`pack`, returning flat values and run lengths. Strings are read as bytes."""
    packed = packed.cast(pa.binary()).fill_null(b"")
    offsets = np.frombuffer(
        packed.buffers()[1], np.int32, len(packed) + 1, 4 * packed.offset
    )
    data = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return (
        data.view(dtype),
        np.diff(offsets).astype(np.int64) // np.dtype(dtype).itemsize,
    )


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts, and the word count of each text."""

    flat: pa.Array
    counts: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split each text on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return WordBatch(word_lists.flatten(), counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def pad_to_blocks(
    values: np.ndarray, counts: np.ndarray, width: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each run to one or more blocks of ``width``. Return the blocks and the count per run."""
    block_counts = np.maximum(1, -(-counts // width))
    blocks = np.full(block_counts.sum() * width, pad_value, values.dtype)
    shifts = run_offsets(block_counts)[:-1] * width - run_offsets(counts)[:-1]
    blocks[np.arange(len(values)) + np.repeat(shifts, counts)] = values
    return blocks.reshape(-1, width), block_counts


def sum_rows(table: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` indexed by each block."""
    sums = np.empty((len(blocks), table.shape[1]), table.dtype)
    for start in range(0, len(blocks), _CACHE_BATCH_ROWS):
        chunk = slice(start, start + _CACHE_BATCH_ROWS)
        table.take(blocks[chunk].T, axis=0).sum(axis=0, out=sums[chunk])
    return sums
