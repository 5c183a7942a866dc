"""Pack documents into fixed-length training sequences, splitting only those that do not fit in one.

Pieces are distributed evenly across pools (partitions), so each pool reflects the corpus's length
distribution, and one task packs each pool using bin completion. A pool yields thousands of
sequences, so the waste from its last, partly filled sequence is negligible. The search uses only
lengths; token ids stay in Spark, which can spill them, and are joined to the assignments later.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tallygrid.llm.batches import list_lengths, lengths_to_offsets, iter_text_slices
from tallygrid.llm.bin_completion import pack_sizes
from tallygrid.llm.corpus import (
    quoted_column,
    hint_shuffle_join,
    select_texts,
    unique_column_name,
)
from tallygrid.llm.tokens import EncodingConfig, pack_ids
from tallygrid.operators.frames import aggregate, extend
from tallygrid.sources.scratch import checkpoint_df

SEQUENCE_LENGTH = 2048
PIECES_PER_POOL = 1 << 14


def split_into_pieces(
    docs: DataFrame, encoding: EncodingConfig, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit
    integers). Every piece except a document's last has exactly ``capacity`` tokens. A null or
    empty text yields one piece containing only the EOS id. Rows with a null or duplicate
    ``doc_id`` are split like any other.
    """
    encode = encoding.on_workers(docs.sparkSession)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            ids = encode(batch["text"])
            n_tokens = list_lengths(ids)
            n_pieces = -(-n_tokens // capacity)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = (
                np.arange(len(row_indices)) - lengths_to_offsets(n_pieces)[row_indices]
            )
            lengths = np.minimum(
                n_tokens[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": pack_ids(ids.flatten().to_numpy(), lengths),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(docs).mapInArrow(split_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_pieces: int = PIECES_PER_POOL,
    max_steps: int = 2 * PIECES_PER_POOL,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Pieces are contiguous from offset 0. Existing ``sequence_id`` and ``offset`` columns are
    replaced; all others pass through. Duplicate rows are packed separately, and empty input gives
    empty output. A length that is null, below 1 or above ``capacity`` raises an error;
    :func:`split_into_pieces` never produces one.

    Args:
        pool_pieces: Approximate number of pieces packed together. One task holds their lengths
            in memory.
        max_steps: Search budget per pool. Once it is exhausted, the best packing found so far is
            used, which always includes every piece.
    """
    row_id_col = unique_column_name(pieces, "row")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pool_batches := list(batches):
            table = pa.Table.from_batches(pool_batches)
            sequence_indices, offsets = _assign_sequence_offsets(
                table["length"].to_numpy(), capacity, max_steps
            )
            base_id = TaskContext.get().partitionId() << 32
            table = table.select([row_id_col]).append_column(
                "sequence_id", pa.array(base_id + sequence_indices)
            )
            yield from table.append_column("offset", pa.array(offsets)).to_batches()

    unassigned = pieces.drop("sequence_id", "offset")
    checkpointed = checkpoint_df(
        extend(unassigned, **{row_id_col: "monotonically_increasing_id()"})
    )
    numeric_cols = [
        quoted_column(f.name)
        for f in checkpointed.schema
        if isinstance(f.dataType, NumericType)
    ]
    pools = checkpointed.select(numeric_cols).repartition(
        max(1, math.ceil(checkpointed.count() / pool_pieces))
    )
    # Sort so that a retried task produces the same assignments regardless of shuffle order.
    lengths = pools.sortWithinPartitions(numeric_cols).select(row_id_col, "length")
    schema = extend(
        checkpointed.select(row_id_col), sequence_id="0L", offset="0L"
    ).schema
    return checkpointed.join(
        hint_shuffle_join(lengths.mapInArrow(pack_partition, schema)), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` per ``sequence_id``, with ``doc_ids`` and ``lengths``."""
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return aggregate(packed, ["sequence_id"], parts=parts_expr).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def _assign_sequence_offsets(
    lengths: np.ndarray, capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and its offset within that sequence."""
    bins = pack_sizes(lengths.tolist(), capacity, max_steps)
    slot_lengths = np.array([size for sizes in bins for size in sizes])
    slots_per_bin = [len(sizes) for sizes in bins]
    slot_bins = np.repeat(np.arange(len(bins)), slots_per_bin)
    global_offsets = lengths_to_offsets(slot_lengths)
    slot_offsets = (
        global_offsets[:-1]
        - global_offsets[lengths_to_offsets(slots_per_bin)[slot_bins]]
    )

    slots = np.empty(len(lengths), np.int64)
    slots[np.argsort(lengths, kind="stable")] = np.argsort(slot_lengths, kind="stable")
    return slot_bins[slots], slot_offsets[slots]
