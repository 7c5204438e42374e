"""Helpers for processing Arrow batches in bounded-size blocks within a task."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.functions.cleaning import unique_column_name
from panelcast.llm.frames import get_shuffle_partitions

BLOCK_BYTES = 2**22
WORD_BLOCK_BYTES = 2**20
# Pads windows that extend past the end of their text; the first value outside the byte range.
PAD_SYMBOL = 256
WHITESPACE_PATTERN = re.compile(rb"\s")


def with_batch_columns(
    rows: DataFrame, values: Column, func: Callable[[pa.Array], Sequence], columns: str
) -> DataFrame:
    """Add the columns in the DDL string ``columns`` by applying ``func`` to each block of ``values``.

    Only ``values`` is sent to Python workers. Columns with the same names are replaced; all others are kept.
    """
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _iter_blocks(batch):
                arrays = [
                    pa.array(field_values, field.type)
                    for field_values, field in zip(func(block), fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Spark reuses the Python worker for later tasks, so release this task's memory.
        pa.default_memory_pool().release_unused()

    result_col = unique_column_name(rows, "result")
    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for filters on its output.
    computed_df = rows.withColumn(
        result_col, compute_columns.asNondeterministic()(values)
    )
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def _iter_blocks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``BLOCK_BYTES`` from a string or list array, never splitting a value."""
    if pa.types.is_list(values.type):
        sizes = pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values)
    block_ids = sizes.fill_null(0).to_numpy().cumsum(dtype=np.int64) // BLOCK_BYTES
    for start, end in pairwise([*find_run_starts(block_ids), len(values)]):
        yield values[start:end]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield each group of a partition sorted by ``key``, buffering at most one group across batches."""
    group_slices, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise([*find_run_starts(keys), len(keys)]):
            if group_slices and keys[start] != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
            current_key = keys[start]
    if group_slices:
        yield pa.concat_batches(group_slices)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    columns: str | StructType,
) -> DataFrame:
    """Apply ``func`` per integer key, like ``applyInArrow`` but with low overhead for many small groups."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = filter(None, map(func, iter_sorted_groups(batches, key)))
        return map(
            pa.concat_batches,
            chunk_by_size(results, pa.RecordBatch.get_total_buffer_size),
        )

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    partitioned_df = rows.repartition(
        get_shuffle_partitions(rows), key
    ).sortWithinPartitions(key)
    return partitioned_df.mapInArrow(process_partition, columns)


def chunk_by_size(items: Iterable, size: Callable[..., int]) -> Iterator[list]:
    """Group consecutive items into lists of about ``BLOCK_BYTES``."""
    chunk, n_bytes = [], 0
    for item in items:
        chunk.append(item)
        n_bytes += size(item)
        if n_bytes >= BLOCK_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_byte_windows(
    texts: pa.Array, width: int, overlap: int, windows_per_block: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sliding byte windows over all texts in blocks of (text index per window, symbols).

    The symbols have shape ``(width, n_windows)``. An empty text produces a single window of padding.
    """
    data, offsets = concat_text_bytes(texts)
    stride = width - overlap
    counts = np.maximum(1, -((overlap - np.diff(offsets)) // stride))
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = offsets[text_indices] + stride * (
        np.arange(len(text_indices)) - (counts.cumsum() - counts)[text_indices]
    )
    for block_start in range(0, len(text_indices), windows_per_block):
        block_text_indices = text_indices[block_start : block_start + windows_per_block]
        yield block_text_indices, extract_windows(
            data,
            starts[block_start : block_start + windows_per_block],
            offsets[block_text_indices + 1],
            width,
        )


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one column of ``width`` bytes per start offset, filled with ``PAD_SYMBOL`` from its end offset on."""
    positions = starts + np.arange(width)[:, None]
    if not len(data):
        return np.full(positions.shape, PAD_SYMBOL)
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PAD_SYMBOL)
    )


def iter_word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Split text on ASCII whitespace, yielding lists of words that each cover about a megabyte."""
    start = 0
    while start < len(text):
        separator = WHITESPACE_PATTERN.search(text, start + WORD_BLOCK_BYTES)
        end = separator.end() if separator else len(text)
        yield text[start:end].split()
        start = end
