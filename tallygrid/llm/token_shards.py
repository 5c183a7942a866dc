"""Store a tokenised corpus as a folder of wavelet-matrix shards, in ascending ``doc_id`` order.

The same compressed files support both full scans for training and index queries (the token at a
position, or a token's count and positions), which read only a few blocks per shard. A manifest
table lists the shards and their offsets in the corpus.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallygrid.llm.batches import (
    list_lengths,
    lengths_to_offsets,
    slice_by_size,
    iter_text_slices,
)
from tallygrid.llm.corpus import estimate_task_count, select_texts
from tallygrid.llm.storage import (
    MANIFEST_TABLE,
    attempt_file_name,
    create_file,
    open_file,
    resolve_shared_folder,
)
from tallygrid.llm.tokens import EncodeFn, EncodingConfig, pack_ids
from tallygrid.llm.wavelet import WaveletMatrix, write_matrix
from tallygrid.operators.frames import aggregate
from tallygrid.sources.scratch import checkpoint_df

SHARD_TOKENS = 1 << 22

_TOKENS_PER_TASK = 1 << 24
_TOKENS_PER_BATCH = 1 << 20

ShardReader = Callable[[WaveletMatrix, int], Iterator[dict]]


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoding: EncodingConfig,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenise all documents and write shards to ``path``, which every executor must have access to.

    A null or empty text is encoded as just the end id. Null ``doc_id`` values sort first, and rows
    with duplicate ids are all written, ordered by text hash. A shard is closed at the first
    document boundary at or after ``shard_tokens``, so documents are never split. Empty input
    produces an empty manifest.
    """
    folder = resolve_shared_folder(docs.sparkSession, path)
    shard_folder = folder.path_of("shards")
    encode = encoding.on_workers(docs.sparkSession)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for shard_index, shard in enumerate(
            _encode_shards(batches, encode, shard_tokens)
        ):
            file_name = attempt_file_name(partition_id, shard_index, ".wm")
            ids = shard["ids"].flatten().to_numpy()
            with create_file(f"{shard_folder}/{file_name}") as file:
                write_matrix(file, ids, shard["doc_id"], list_lengths(shard["ids"]))
            entry = {
                "shard": file_name,
                "part": partition_id,
                "offset": offset,
                "n_tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist([entry])
            offset += len(ids)

    sort_cols = "doc_id", "text_hash"
    texts = select_texts(docs).selectExpr("*", "xxhash64(text) AS text_hash")
    sorted_texts = texts.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    entry_schema = "shard string, part long, offset long, n_tokens long"
    shard_entries = checkpoint_df(sorted_texts.mapInArrow(write_shards, entry_schema))
    # The unpartitioned window is cheap because it processes only one row per task.
    partition_offsets = aggregate(
        shard_entries, ["part"], n="sum(n_tokens)"
    ).selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS part_start")
    with_offsets = shard_entries.join(partition_offsets, "part")
    folder.write(
        MANIFEST_TABLE,
        with_offsets.selectExpr("shard", "part_start + offset AS start", "n_tokens"),
    )
    return TokenShards(docs.sparkSession, path)


def _encode_shards(
    batches: Iterator[pa.RecordBatch], encode: EncodeFn, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise a partition's documents and yield one batch of ``doc_id`` and ``ids`` per shard."""
    buffer, buffered_tokens = [], 0
    for batch in iter_text_slices(batches):
        rows = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encode(batch["text"])}
        )
        while len(rows):
            cumulative_tokens = buffered_tokens + np.cumsum(list_lengths(rows["ids"]))
            n_rows = min(
                int(cumulative_tokens.searchsorted(shard_tokens)) + 1, len(rows)
            )
            buffer.append(rows[:n_rows])
            rows = rows[n_rows:]
            buffered_tokens = cumulative_tokens[n_rows - 1]
            if buffered_tokens >= shard_tokens:
                yield pa.concat_batches(buffer)
                buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


class TokenShards:
    """Reader for the output of :func:`write_token_shards`. Positions are global to the corpus."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = resolve_shared_folder(spark, path)
        self.manifest = folder[MANIFEST_TABLE]
        self._shard_folder = folder.path_of("shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

        def read_shard(matrix: WaveletMatrix, shard_start: int) -> Iterator[dict]:
            (doc_ids, lengths), ids = matrix.documents(), matrix.decode()
            offsets = lengths_to_offsets(lengths)
            for row_slice in slice_by_size(lengths, _TOKENS_PER_BATCH):
                yield {
                    "doc_id": doc_ids[row_slice],
                    "start": shard_start + offsets[row_slice],
                    "n_tokens": lengths[row_slice],
                    "ids": pack_ids(
                        ids[offsets[row_slice.start] : offsets[row_slice.stop]],
                        lengths[row_slice],
                    ),
                }

        return self._scan(
            read_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``, pruning other shards."""

        def read_shard(matrix: WaveletMatrix, shard_start: int) -> Iterator[dict]:
            positions = np.arange(
                max(start, shard_start), min(end, shard_start + matrix.n_tokens)
            )
            yield {
                "position": positions,
                "token": matrix.access(positions - shard_start),
            }

        overlap_filter = f"start < {end} AND start + n_tokens > {start}"
        return self._scan(read_shard, "position long, token long", overlap_filter)

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each given ``token``."""
        distinct_tokens = sorted(set(tokens))

        def read_shard(matrix: WaveletMatrix, _: int) -> Iterator[dict]:
            yield {
                "token": np.int64(distinct_tokens),
                "n": np.int64([matrix.rank(t) for t in distinct_tokens]),
            }

        return aggregate(
            self._scan(read_shard, "token long, n long"),
            ["token"],
            occurrences="sum(n)",
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def read_shard(matrix: WaveletMatrix, shard_start: int) -> Iterator[dict]:
            (doc_ids, lengths), positions = matrix.documents(), matrix.select(token)
            offsets = lengths_to_offsets(lengths)
            doc_indices = offsets.searchsorted(positions, "right") - 1
            yield {
                "position": shard_start + positions,
                "doc_id": doc_ids.take(doc_indices),
                "offset": positions - offsets[doc_indices],
            }

        return self._scan(read_shard, "position long, doc_id long, offset long")

    def _scan(
        self, reader: ShardReader, schema: str, shard_filter: str = "true"
    ) -> DataFrame:
        shard_folder = self._shard_folder

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    with open_file(f"{shard_folder}/{entry['shard']}") as file:
                        yield from map(
                            pa.record_batch, reader(WaveletMatrix(file), entry["start"])
                        )

        shards = self.manifest.filter(shard_filter)
        n_tokens = shards.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]
        n_tasks = estimate_task_count(shards, n_tokens, _TOKENS_PER_TASK)
        return shards.repartition(n_tasks).mapInArrow(read_shards, schema)
