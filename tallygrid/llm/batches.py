"""Shared executor-side helpers for slicing Arrow batches, splitting words and caching models."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Payload = TypeVar("Payload")
Built = TypeVar("Built")

# Bytes of text that a task processes at a time. This bounds the size of its temporary arrays.
SLICE_BYTES = 4 << 20

_ROWS_PER_BATCH = 256


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices whose total size, excluding the last row, is below ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(offsets)]


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about ``SLICE_BYTES`` of ``text``, never splitting a text."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]
        # Arrow would otherwise retain freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, materializing only a few as Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples in schema field order to small record batches."""
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(list_lengths(parts))
    offsets -= np.searchsorted(np.flatnonzero(~non_empty), offsets)
    return build_list_array(words.filter(non_empty), np.diff(offsets))


def cache_per_worker(
    spark: SparkSession, payload: Payload, build: Callable[[Payload], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that caches ``build(payload)`` once per Python worker.

    The payload is broadcast, so it must have a fixed size (for example, a vocabulary file).
    """
    broadcast = spark.sparkContext.broadcast({"payload": payload})

    def get_resource() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = build(state["payload"])
        return state["built"]

    return get_resource
