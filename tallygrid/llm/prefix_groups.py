"""Regroup texts in oversized sketch buckets by their rarest k-mers, keeping every similar pair.

Boilerplate shared by millions of documents fills buckets with otherwise unrelated texts. Near
duplicates, however, differ in at most ``max_edits`` k-mers, so if each text sorts its k-mers by
ascending frequency, two near duplicates share one of their first ``max_edits + 1`` (the prefix
filter of Chaudhuri, Ganti and Kaushik, 2006). Texts with enough unique content join no group.

K-mer counts are exact. Each block of texts pre-aggregates its counts and shuffles them as packed
arrays to the shards that sum them. A block emits each k-mer once, regardless of its frequency.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallygrid.llm.batches import list_lengths, build_list_array, lengths_to_offsets
from tallygrid.llm.corpus import estimate_task_count
from tallygrid.llm.order_minhash import OrderMinHash, hash_kmer_occurrences
from tallygrid.operators.frames import extend

_BLOCK_KMERS = 1 << 20
_KMER_COUNTS_SCHEMA = (
    "block long, shard long, kmers array<long>, counts array<long>, holders array<long>"
)


def build_prefix_groups(
    texts: DataFrame, n_kmers: int, minhash: OrderMinHash
) -> DataFrame:
    """Assign each ``node`` to groups (``grp``) so that rows with similar ``text`` share a group.

    K-mers that occur in exactly the same texts form one group, whose id is the XOR of those texts'
    node hashes. ``oddity`` is the fraction of a text's k-mers with less than half its median k-mer
    frequency, so an original scores lower than its edited copies.

    Args:
        n_kmers: Approximate total number of k-mers, used to choose the number of blocks.
    """
    n_blocks = estimate_task_count(texts, n_kmers, _BLOCK_KMERS)

    def hash_block_kmers(block: pa.Table) -> list[np.ndarray]:
        sequences = minhash.kmers(block["text"].combine_chunks())
        return [hash_kmer_occurrences(kmers).view(np.int64) for kmers in sequences]

    def count_block_kmers(block: pa.Table) -> pa.Table:
        kmers = hash_block_kmers(block)
        node_hashes = np.repeat(block["mark"].to_numpy(), list(map(len, kmers)))
        _, *partial_counts = _aggregate_kmer_counts(
            np.concatenate(kmers), np.ones_like(node_hashes), node_hashes
        )
        shard_ids = partial_counts[0] % n_blocks
        order, (distinct_shards, sizes) = np.argsort(shard_ids), np.unique(
            shard_ids, return_counts=True
        )
        block_ids = np.full(len(distinct_shards), block["block"][0].as_py())
        return _pack_kmer_counts(
            block_ids,
            distinct_shards,
            [column[order] for column in partial_counts],
            sizes,
        )

    def merge_shard_counts(shard: pa.Table) -> pa.Table:
        indices, *totals = _aggregate_kmer_counts(*_unpack_kmer_counts(shard))
        is_shared = totals[1][indices] > 1
        starts = lengths_to_offsets(list_lengths(shard["kmers"].combine_chunks()))[:-1]
        shared_totals = [column[indices[is_shared]] for column in totals]
        return _pack_kmer_counts(
            shard["block"],
            shard["shard"],
            shared_totals,
            np.add.reduceat(is_shared, starts),
        )

    def assign_groups(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        kmers = hash_block_kmers(block)
        flat_kmers = np.concatenate(kmers)
        zero_counts = flat_kmers, np.zeros_like(flat_kmers), np.zeros_like(flat_kmers)
        indices, _, counts, group_ids = _aggregate_kmer_counts(
            *map(np.append, zero_counts, _unpack_kmer_counts(shared_counts))
        )
        groups, rare_fractions = [], []
        for start, end in pairwise(lengths_to_offsets(list(map(len, kmers)))):
            kmer_ids = indices[start:end]
            kmer_ids = kmer_ids[np.lexsort((kmer_ids, counts[kmer_ids]))]
            prefix = kmer_ids[: minhash.max_edits(len(kmer_ids)) + 1]
            groups.append(np.unique(group_ids[prefix[counts[prefix] > 0]]))
            rare_fractions.append(
                np.mean(2 * counts[kmer_ids] < counts[kmer_ids[len(kmer_ids) // 2]])
            )
        return pa.table(
            {"node": block["node"], "groups": groups, "oddity": rare_fractions}
        )

    def group_by_block() -> GroupedData:
        hashed = extend(texts.select("node", "text"), mark="xxhash64(node)")
        return extend(hashed, block=f"pmod(mark, {n_blocks})").groupBy("block")

    block_counts = group_by_block().applyInArrow(count_block_kmers, _KMER_COUNTS_SCHEMA)
    global_counts = block_counts.groupBy("shard").applyInArrow(
        merge_shard_counts, _KMER_COUNTS_SCHEMA
    )
    assignments = (
        group_by_block()
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(assign_groups, "node long, groups array<long>, oddity double")
    )
    return assignments.selectExpr("explode(groups) AS grp", "node", "oddity")


def _aggregate_kmer_counts(
    kmers: np.ndarray, counts: np.ndarray, node_hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return inverse indices, the sorted distinct k-mers, their counts and their XORed hashes."""
    distinct_kmers, indices = np.unique(kmers, return_inverse=True)
    total_counts, combined_hashes = np.zeros((2, len(distinct_kmers)), np.int64)
    np.add.at(total_counts, indices, counts)
    np.bitwise_xor.at(combined_hashes, indices, node_hashes)
    return indices, distinct_kmers, total_counts, combined_hashes


def _pack_kmer_counts(
    block_ids: np.ndarray,
    shard_ids: np.ndarray,
    columns: list[np.ndarray],
    sizes: np.ndarray,
) -> pa.Table:
    arrays = [build_list_array(column, sizes) for column in columns]
    return pa.table(
        [block_ids, shard_ids, *arrays],
        ["block", "shard", "kmers", "counts", "holders"],
    )


def _unpack_kmer_counts(table: pa.Table) -> list[np.ndarray]:
    list_columns = (
        table[name].combine_chunks() for name in ("kmers", "counts", "holders")
    )
    return [column.flatten().to_numpy() for column in list_columns]
