"""SentencePiece encoding for BPE vocabularies with byte fallback.

Encoding starts from single characters. Adjacent pairs that form a vocabulary piece go into a
priority queue, and the highest-scoring pair is merged first, with ties going to the leftmost. A
merge can never join two characters that are not adjacent in some piece, so texts are split at those
boundaries without changing the result, and each distinct segment is encoded once per worker.

The ``sentencepiece`` library provides the vocabulary, normalisation and decoding. In every Arrow
batch, newly merged segments are validated against the library before they are used.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tallygrid.llm.batches import (
    list_lengths,
    lengths_to_offsets,
    cache_per_worker,
    iter_text_slices,
)
from tallygrid.llm.corpus import select_texts
from tallygrid.llm.tokens import (
    WordCache,
    to_id_list_array,
    make_chunked_encoder,
    append_end_id,
)

_SPACE_MARK = "▁"

# Protobuf field appended to a serialised model so that it leaves whitespace in segments unchanged:
# normalizer_spec { add_dummy_prefix: false, remove_extra_whitespaces: false }
_NO_NORMALISATION_SPEC = bytes.fromhex("1a04 1800 2000")


class PieceModel:
    """BPE tokeniser built from the vocabulary of a serialised SentencePiece model."""

    def __init__(self, model_proto: bytes) -> None:
        self.library = processor = SentencePieceProcessor(
            model_proto=model_proto, num_threads=1
        )
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("only vocabularies with byte fallback are supported")
        reserved_checks = processor.is_control, processor.is_unknown, processor.is_byte
        self._ids = {
            processor.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in range(len(processor))
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        }
        self._costs = {piece: -processor.get_score(i) for piece, i in self._ids.items()}
        # Two bytes can be split unless they are inside a UTF-8 character or adjacent in a piece.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ids), np.uint8
        )
        self._may_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self._cache = WordCache(make_chunked_encoder(self._merge_checked))
        self._bare_library = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALISATION_SPEC, num_threads=1
        )

    def encode(self, texts: list[str], check_whole: bool = False) -> pa.ListArray:
        """Return each text's token ids; ``check_whole`` also validates them against the library."""
        normalised = [
            self.library.normalize(t).replace(_SPACE_MARK, " ").encode() for t in texts
        ]
        ids = self._cache.encode(self._stretches(normalised))
        if check_whole and ids != to_id_list_array(self.library.encode(texts)):
            raise ValueError(
                "the library encodes a whole text otherwise than its stretches"
            )
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        values = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(list_lengths(ids))
        rows = (values[start:end].tolist() for start, end in pairwise(offsets))
        return pa.array(
            [self.library.decode(row) if row else "" for row in rows], pa.string()
        )

    def merge(self, segment: str) -> list[int]:
        """Apply BPE merges to a normalised segment and return its token ids, in O(n log n) time."""
        symbols = list(segment)
        costs = self._costs
        end = len(segment)
        prev_start = list(range(-1, end))
        pairs = (segment[left : left + 2] for left in range(end - 1))
        heap = [
            (costs[pair], left, left + 2)
            for left, pair in enumerate(pairs)
            if pair in costs
        ]
        heapq.heapify(heap)
        while heap:
            _, left, stop = heapq.heappop(heap)
            right = left + len(symbols[left])
            # An entry is stale once either of its symbols has been merged with another.
            if not left < right < stop or right + len(symbols[right]) != stop:
                continue
            merged = symbols[left] = segment[left:stop]
            symbols[right], prev_start[stop] = "", left
            if (
                left
                and (cost := costs.get(symbols[prev_start[left]] + merged)) is not None
            ):
                heapq.heappush(heap, (cost, prev_start[left], stop))
            if stop < end and (cost := costs.get(merged + symbols[stop])) is not None:
                heapq.heappush(heap, (cost, left, stop + len(symbols[stop])))

        ids = []
        for symbol in filter(None, symbols):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def _merge_checked(self, segments: list[str]) -> pa.ListArray:
        segment_ids = list(map(self.merge, segments))
        if segment_ids != self._bare_library.encode(segments):
            raise ValueError(
                "the library encodes this text otherwise; is the model of type BPE?"
            )
        return to_id_list_array(segment_ids)

    def _stretches(self, texts: list[bytes]) -> pa.ListArray:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
        return pa.ListArray.from_arrays(
            offsets.searchsorted(text_offsets).astype(np.int32), segments
        )


class PieceCodec:
    """Encodes and decodes DataFrames using a model file that is only required on the driver."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        self._model = cache_per_worker(spark, Path(model_path).read_bytes(), PieceModel)

    def encode(
        self, docs: DataFrame, decode: bool = False, check_whole: bool = False
    ) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for each row, with the model's EOS id appended.

        A null or empty text encodes to just the EOS id. Rows are processed independently, so null
        and duplicate document ids pass through, and empty input gives empty output.

        Args:
            decode: Also add a ``decoded`` column, avoiding a second round trip to Python.
            check_whole: Validate each full text against the library, in addition to each merged
                segment, and fail on a mismatch. This encodes twice but is worthwhile for a new
                model.
        """
        get_model = self._model

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches):
                model = get_model()
                ids = model.encode(batch["text"].to_pylist(), check_whole)
                ids = append_end_id(ids, model.library.eos_id())
                decoded = {"decoded": model.decode(ids)} if decode else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, **decoded}
                )

        schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
        return select_texts(docs).mapInArrow(encode_batches, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``text`` decoded from ``ids``, skipping null token ids."""
        get_model = self._model

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = get_model().decode(batch["ids"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

        ids_expr = "cast(coalesce(array_compact(ids), array()) AS array<int>) AS ids"
        token_ids = encoded.selectExpr("bigint(doc_id) AS doc_id", ids_expr)
        return token_ids.mapInArrow(decode_batches, "doc_id long, text string")
