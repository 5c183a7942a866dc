"""Reassemble multiline CSV records from the lines of file splits, using quote parity."""

from collections.abc import Container, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RECORDS_SCHEMA = """file long, split long, record string,
             is_header boolean, continues boolean, unfinished boolean"""
SPLIT_BOUNDARIES_SCHEMA = "file long, split long, odd_lines long, head string, tail string, tail_is_header boolean"

# Maximum bytes retained speculatively from each end of a split, before they are known to be needed.
MAX_BOUNDARY_BYTES = 16 << 10

# (file id, start byte offset of the split)
SplitKey = tuple[int, int]


def join_lines(
    inside_quotes: Container[SplitKey], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``RECORDS_SCHEMA`` batches from ``file``, ``split`` and ``value`` rows in scan order.

    If a split starts inside quotes, its first record is flagged ``continues``. If it ends inside
    quotes, its last record is flagged ``unfinished``.
    """
    for split_key, chunks in groupby(_iter_split_lines(batches), itemgetter(0)):
        record_chunks = _iter_records(
            map(itemgetter(1), chunks), is_open=split_key in inside_quotes
        )
        for chunk_index, (records, unfinished) in enumerate(record_chunks):
            is_first = (np.arange(len(records)) == 0) & (chunk_index == 0)
            yield pa.record_batch(
                {
                    "file": np.full(len(records), split_key[0]),
                    "split": np.full(len(records), split_key[1]),
                    "record": records,
                    "is_header": is_first & (split_key[1] == 0),
                    "continues": is_first & (split_key in inside_quotes),
                    "unfinished": np.full(len(records), unfinished),
                }
            )


def split_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one ``SPLIT_BOUNDARIES_SCHEMA`` row per split, from the same input as :func:`join_lines`.

    Only a line with an odd quote count can start or end a multiline record. A record continued from
    the previous split therefore includes the ``head`` (through the first such line), and one that
    continues into the next split includes the ``tail`` (from the last such line). Each is null if
    it exceeds ``MAX_BOUNDARY_BYTES``.
    """
    for (file_id, split_start), chunks in groupby(
        _iter_split_lines(batches), itemgetter(0)
    ):
        odd_line_count = 0
        tail = []
        tail_is_header = False
        for _, lines in chunks:
            odd_indices = np.flatnonzero(pc.count_substring(lines, '"').to_numpy() % 2)
            if not odd_line_count:
                head = _join_boundary_lines(
                    [*tail, lines[: odd_indices[0] + 1] if len(odd_indices) else lines]
                )
            if len(odd_indices):
                tail_is_header = split_start == 0 and not tail and odd_indices[-1] == 0
                tail, lines = [], lines[odd_indices[-1] :]
            tail = [_join_boundary_lines([*tail, lines])]
            odd_line_count += len(odd_indices)
        yield pa.record_batch(
            {
                "file": [file_id],
                "split": [split_start],
                "odd_lines": [odd_line_count],
                "head": head,
                "tail": tail[0],
                "tail_is_header": [tail_is_header],
            }
        )


def _join_boundary_lines(chunks: list[pa.Array]) -> pa.Array:
    """Join lines into one string; null if they exceed ``MAX_BOUNDARY_BYTES`` or any line is null."""
    if sum(chunk.nbytes for chunk in chunks) > MAX_BOUNDARY_BYTES:
        return pa.nulls(1, pa.string())
    return _join_lines_into_records(chunks, [sum(map(len, chunks))])


def _iter_split_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[SplitKey, pa.Array]]:
    for batch in filter(len, batches):
        files = batch["file"].to_numpy()
        splits = batch["split"].to_numpy()
        boundaries = (
            np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1])) + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield (int(files[start]), int(splits[start])), batch["value"][start:end]


def _iter_records(
    chunks: Iterator[pa.Array], is_open: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield a split's records in non-empty arrays, with a flag for the unterminated last record."""
    pending: list[pa.Array] = []
    for lines in chunks:
        quote_parity = (
            is_open + np.cumsum(pc.count_substring(lines, '"').to_numpy())
        ) % 2
        is_open = quote_parity[-1]
        record_ends = np.flatnonzero(quote_parity == 0) + 1
        if len(record_ends):
            yield _join_lines_into_records(
                [*pending, lines], sum(map(len, pending)) + record_ends
            ), False
            pending, lines = [], lines[record_ends[-1] :]
        pending.append(lines)
    if is_open:
        yield _join_lines_into_records(pending, [sum(map(len, pending))]), True


def _join_lines_into_records(
    chunks: list[pa.Array], record_ends: np.ndarray | list[int]
) -> pa.Array:
    offsets = np.append(0, record_ends).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pa.concat_arrays(chunks)), "\n"
    )
