"""Align probe texts with target texts on executors, comparing bounded-size blocks pairwise."""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrid.llm.batches import rows_to_batches, iter_text_slices
from tallygrid.llm.corpus import (
    SaltedGroups,
    get_shuffle_partitions,
    hint_shuffle_join,
    estimate_task_count,
)
from tallygrid.llm.order_minhash import OrderMinHash, hash_kmer_occurrences
from tallygrid.operators.frames import extend
from tallygrid.sources.scratch import checkpoint_df

BLOCK_KMERS = 1 << 17
BLOCK_TEXTS = 128

# A text compared with more blocks than this is replicated in two steps, with a shuffle in between.
MAX_COPIES_PER_TASK = 4096

_KMERS_PER_TASK = 1 << 21
_LINKS_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


class _BlockMember(NamedTuple):
    cell: dict
    label: int
    is_probe: bool
    kmers: np.ndarray


class BlockComparer:
    """Compares node texts block by block.

    Args:
        texts: The ``text`` of each ``node``, with its ``size`` in k-mers.
        n_kmers: The total number of k-mers across all texts.
        block_kmers: The approximate number of k-mers per block.
    """

    def __init__(
        self,
        texts: DataFrame,
        method: OrderMinHash,
        n_kmers: int,
        block_kmers: int = BLOCK_KMERS,
    ) -> None:
        self._texts = texts
        self._method = method
        self._tasks = estimate_task_count(texts, n_kmers, _KMERS_PER_TASK)
        self._block_kmers = block_kmers

    def links(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) between classes, connecting each probe to all similar targets.

        Both DataFrames must have ``arena``, ``node`` and ``class`` columns. Only nodes with the
        same ``arena`` are compared.
        """
        method = self._method

        def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockMember]:
            for batch in iter_text_slices(batches):
                columns = (
                    batch[name].to_pylist() for name in ("cell", "class", "is_probe")
                )
                yield from map(_BlockMember, *columns, method.kmers(batch["text"]))

        def compare_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells = (
                list(cell)
                for _, cell in groupby(iter_members(batches), attrgetter("cell"))
            )
            return rows_to_batches(
                (link for cell in cells for link in _find_similar_pairs(cell, method)),
                _LINKS_SCHEMA,
            )

        members = extend(probes, is_probe="true").union(
            extend(targets, is_probe="false")
        )
        cells = _replicate_to_cells(checkpoint_df(self._in_blocks(members)))
        partitioned = cells.repartition(self._tasks, "cell").sortWithinPartitions(
            "cell"
        )
        return checkpoint_df(partitioned.mapInArrow(compare_cells, "a long, b long"))

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``block``, and add its text and the opposite side's block count."""
        # Apply a minimum size to short texts to bound the number of texts per block.
        size_expr = f"greatest(size, {self._block_kmers // BLOCK_TEXTS}) AS size"
        with_size = members.join(
            hint_shuffle_join(self._texts.selectExpr("node", size_expr)), "node"
        )

        def count_blocks(condition: str) -> str:
            blocks_needed = f"ceil(sum(if({condition}, size, 0)) / {self._block_kmers})"
            return f"least(count_if({condition}), {blocks_needed})"

        by_arena = SaltedGroups(with_size, ["arena"], spread_by="node")
        grid_sizes = by_arena.totals(
            rows=count_blocks("is_probe"), columns=count_blocks("NOT is_probe")
        )
        with_block = extend(
            by_arena.join(grid_sizes.filter("rows > 0 AND columns > 0")),
            block="pmod(xxhash64(1, node), if(is_probe, rows, columns))",
            n_others="if(is_probe, columns, rows)",
        )
        with_text = with_block.join(
            hint_shuffle_join(self._texts.select("node", "text")), "node"
        )
        return with_text.select(
            "arena", "block", "n_others", "class", "is_probe", "text"
        )


def _replicate_to_cells(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``cell`` that pairs its block with an opposite-side block."""
    step = MAX_COPIES_PER_TASK
    chunks = extend(members, first=f"explode(sequence(0, n_others - 1, {step}))")
    overflow_chunks = chunks.filter("first > 0").repartition(
        get_shuffle_partitions(chunks), "first", "class"
    )
    chunks = chunks.filter("first = 0").union(overflow_chunks)
    replicated = extend(
        chunks, other=f"explode(sequence(first, least(first + {step}, n_others) - 1))"
    )
    cell = "struct(arena, if(is_probe, block, other) AS i, if(is_probe, other, block) AS j)"
    return replicated.selectExpr(f"{cell} AS cell", "class", "is_probe", "text")


def _find_similar_pairs(
    cell: list[_BlockMember], method: OrderMinHash
) -> Iterator[tuple[int, int]]:
    """Yield the labels of similar probe-target pairs in a cell.

    A probe is aligned only with targets that share enough k-mers and are not yet linked to it.
    """
    kmer_hashes = [hash_kmer_occurrences(member.kmers) for member in cell]
    sizes = np.array(list(map(len, kmer_hashes)))
    starts = np.cumsum(sizes) - sizes
    distinct_hashes, codes = np.unique(np.concatenate(kmer_hashes), return_inverse=True)
    labels = np.array([member.label for member in cell])
    is_probe = np.array([member.is_probe for member in cell])
    for p in np.flatnonzero(is_probe):
        in_probe = np.zeros(len(distinct_hashes), bool)
        in_probe[codes[starts[p] : starts[p] + sizes[p]]] = True
        shared_counts = np.add.reduceat(in_probe.take(codes), starts, dtype=np.int32)
        is_candidate = (
            shared_counts >= method.threshold * np.maximum(sizes, sizes[p]) - 1e-6
        )
        for t in np.flatnonzero(is_candidate & ~is_probe):
            if labels[t] != labels[p] and method.are_similar(
                cell[p].kmers, cell[t].kmers
            ):
                labels[labels == labels[t]] = labels[p]
                yield cell[p].label, cell[t].label
