"""Batch tokenisation of full texts, with a cache to avoid re-encoding repeated words."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallygrid.llm.batches import (
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    cache_per_worker,
    slice_by_size,
    split_words,
)

EncodeFn = Callable[[pa.Array], pa.ListArray]

# Size limits for the text passed to one tokenizer call and for each worker's word cache.
BYTES_PER_ENCODE_CALL = 4 << 10
CACHE_BYTES = 48 << 20

_WHITESPACE_TEST_TEXT = " It's a  probe,\tof 12 words\n\nor so: Straße. "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class EncodingConfig:
    """Settings for encoding documents as token ids with the ``tokenizers`` library.

    Attributes:
        path: Path to the tokenizer's JSON file. It only needs to exist on the driver.
        end_id: Token id appended to every document. No other special tokens are added.
        by_word: Encode each distinct word once, which is several times faster. Requires a
            tokenizer that splits on whitespace and discards it; others are rejected.
    """

    path: str
    end_id: int
    by_word: bool = False

    def on_workers(self, spark: SparkSession) -> EncodeFn:
        """Return a function for Spark tasks that encodes non-null texts as lists of token ids."""
        tokenizer_json = Path(self.path).read_text(encoding="utf-8")
        make_encoder = _make_word_encoder if self.by_word else _make_text_encoder
        end_id = self.end_id
        tokenizer = _load_tokenizer(tokenizer_json)
        test_texts = pa.array([_WHITESPACE_TEST_TEXT])
        if make_encoder(tokenizer)(test_texts) != _make_text_encoder(tokenizer)(
            test_texts
        ):
            raise ValueError(
                f"{self.path} encodes white space, so it cannot go word by word"
            )
        get_encoder = cache_per_worker(
            spark,
            tokenizer_json,
            lambda json_str: make_encoder(_load_tokenizer(json_str)),
        )
        return lambda texts: append_end_id(get_encoder()(texts), end_id)


class WordCache:
    """A size-bounded, per-worker cache from words to token ids, backed by Arrow arrays."""

    def __init__(self, encode_words: EncodeFn, max_bytes: int = CACHE_BYTES) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = to_id_list_array([])

    def encode(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of words."""
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary.cast(pa.string())).take(words.indices)
        offsets = ids.offsets.to_numpy()[lengths_to_offsets(list_lengths(word_lists))]
        return build_list_array(ids.values, np.diff(offsets))

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        query_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[hits]] = hits
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        ids = self._ids.take(cache_indices)
        # Frequent words tend to be cached first, so evict the newer half.
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids


def to_id_list_array(id_lists: Sequence[Sequence[int]]) -> pa.ListArray:
    """Convert Python lists of token ids to an Arrow list array."""
    return build_list_array(
        np.fromiter(chain.from_iterable(id_lists), np.int32), list(map(len, id_lists))
    )


def make_chunked_encoder(encode: Callable[[list[str]], pa.ListArray]) -> EncodeFn:
    """Wrap ``encode`` to process an Arrow array in small chunks, limiting live Python objects."""

    def encode_array(texts: pa.Array) -> pa.ListArray:
        slices = slice_by_size(
            pc.binary_length(texts).to_numpy(), BYTES_PER_ENCODE_CALL
        )
        return pa.concat_arrays(
            [
                to_id_list_array([]),
                *(encode(texts[row_slice].tolist()) for row_slice in slices),
            ]
        )

    return encode_array


def append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Append ``end_id`` to every list."""
    lengths = list_lengths(ids)
    return build_list_array(
        np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id), lengths + 1
    )


def pack_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split ``ids`` by ``lengths`` into binary values of little-endian unsigned 32-bit integers."""
    offsets = pa.array(4 * lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    data = pa.py_buffer(ids.astype("<u4"))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _make_text_encoder(tokenizer: Tokenizer) -> EncodeFn:
    def encode_texts(texts: list[str]) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return to_id_list_array([encoding.ids for encoding in encodings])

    return make_chunked_encoder(encode_texts)


def _make_word_encoder(tokenizer: Tokenizer) -> EncodeFn:
    # The tokenizer has a fixed overhead per text, so join the words and split the result by offset.
    def encode_words(words: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in words])
        word_indices = word_ends.searchsorted(
            [start for start, _ in encoding.offsets], "right"
        )
        return build_list_array(
            np.array(encoding.ids, np.int32),
            np.bincount(word_indices, minlength=len(words)),
        )

    cache = WordCache(make_chunked_encoder(encode_words))
    return lambda texts: cache.encode(split_words(texts))
