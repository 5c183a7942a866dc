import io
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallygrid.llm.token_shards import TokenShards, write_token_shards
from tallygrid.llm.tokens import (
    EncodingConfig,
    WordCache,
    to_id_list_array,
    vocabulary_path,
)
from tallygrid.llm.wavelet import WaveletMatrix, write_matrix
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    random_text,
    make_word_encoding,
)

ROWS = [*EDGE_CASE_ROWS, *((200 - i, random_text(i, 40)) for i in range(60))]
EDGE_CASE_CHARS = st.sampled_from("aAsté'Σİ1. \n\x00\x01\u0301\u00a0")


def serialize_wavelet_matrix(ids, block_bits=8):
    file = io.BytesIO()
    write_matrix(
        file, np.array(ids, np.int64), pa.array([1]), np.array([len(ids)]), block_bits
    )
    return file.getvalue()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(make_word_encoding(1).path)


@pytest.fixture(scope="module")
def encode(spark):
    return make_word_encoding(1).on_workers(spark)


@pytest.fixture(scope="module")
def shard_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("token shards")
    write_token_shards(
        documents(spark, ROWS), str(path), make_word_encoding(1), shard_tokens=300
    )
    return path


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 5, 255, 256, 49_407, 70_000]), max_size=40),
    st.data(),
)
def test_wavelet_lookups_match_python_list(ids, data):
    matrix = WaveletMatrix(pa.BufferReader(serialize_wavelet_matrix(ids)))
    token = data.draw(st.sampled_from([*ids, 3, -1, 2**40]))
    end = data.draw(st.integers(0, len(ids)))
    positions = [n for n, token_id in enumerate(ids) if token_id == token]
    assert matrix.decode().tolist() == ids
    assert matrix.access(np.arange(len(ids))).tolist() == ids
    assert matrix.rank(token, end) == ids[:end].count(token)
    assert matrix.select(token).tolist() == positions
    assert matrix.select(token, slice(1, 2)).tolist() == positions[1:2]


def test_lookup_reads_small_fraction_of_compressed_file():
    class ByteCountingReader(pa.BufferReader):
        n_read = 0

        def read_at(self, length, offset):
            self.n_read += length
            return super().read_at(length, offset)

    ids = np.random.default_rng(0).zipf(1.3, 400_000) % 50_000
    file = ByteCountingReader(serialize_wavelet_matrix(ids, block_bits=4096))
    assert WaveletMatrix(file).rank(7, 250_000) == np.count_nonzero(ids[:250_000] == 7)
    assert file.n_read < file.size() / 10
    assert file.size() < 1.3 * len(ids)


def test_rejects_truncated_shard():
    with pytest.raises(ValueError, match="cut short"):
        WaveletMatrix(pa.BufferReader(serialize_wavelet_matrix([1, 2, 3])[:-1]))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS | st.characters(codec="utf-8"))))
def test_per_word_encoding_matches_reference_tokenizer(library, encode, texts):
    expected = [
        [*library.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_whitespace_sensitive_tokenizer_requires_full_text_encoding(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    text = "two  words\n"
    with pytest.raises(ValueError, match="word by word"):
        EncodingConfig(path, 0, by_word=True).on_workers(spark)
    ids = EncodingConfig(path, 50_256).on_workers(spark)(pa.array([text]))
    assert ids.to_pylist() == [[*Tokenizer.from_file(path).encode(text).ids, 50_256]]


def test_word_cache_stays_correct_after_eviction():
    cache = WordCache(
        lambda words: to_id_list_array([w.encode() for w in words.tolist()]),
        max_bytes=300,
    )
    for seed in range(6):
        words = random_text(seed, 50).split()
        assert cache.encode(pa.array([words, []])).to_pylist() == [
            [*"".join(words).encode()],
            [],
        ]


def test_shards_contain_all_documents_in_id_order(spark, library, shard_dir):
    (shard_dir / "shards" / "000000-00000-lostattempt.wm").write_bytes(b"half written")
    shards = TokenShards(spark, str(shard_dir))
    rows = sorted(shards.documents().collect(), key=lambda row: row.start)
    expected = [
        (i, (*library.encode(t or "", add_special_tokens=False).ids, 1))
        for i, t in ROWS
    ]
    actual = [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in rows]
    assert Counter(actual) == Counter(expected)
    assert [i for i, _ in actual] == sorted(
        (i for i, _ in ROWS), key=lambda i: (i is not None, i)
    )
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    assert shards.manifest.count() > 10


def test_token_lookups_span_multiple_shards(spark, shard_dir):
    shards = TokenShards(spark, str(shard_dir))
    tokens = sorted(
        (row.start + offset, row.doc_id, offset, token)
        for row in shards.documents().collect()
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    )
    common_token = tokens[-30][3]
    n_tokens = len(tokens)
    counts = [
        (token, sum(t[3] == token for t in tokens))
        for token in (1, common_token, 60_000)
    ]
    assert row_multiset(shards.count([1, common_token, 60_000])) == Counter(counts)
    assert row_multiset(shards.occurrences(common_token)) == Counter(
        t[:3] for t in tokens if t[3] == common_token
    )
    tail_df = shards.tokens_between(n_tokens - 700, n_tokens + 5)
    assert row_multiset(tail_df) == Counter(t[::3] for t in tokens[-700:])
