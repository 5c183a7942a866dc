from collections import Counter
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallygrid.llm.piece_bpe import PieceCodec, PieceModel
from tallygrid.llm.tokens import vocabulary_path
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, documents

FRAGMENTS = st.sampled_from(
    [*" \t\r\n▁.;)*-=1", "   ", "the", "ing", "aaa", "<s>", "<0x41>", "é"]
)


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(Path(path).read_bytes())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), max_size=4))
@example([" " * n + "x" for n in range(40)])
def test_encode_matches_sentencepiece_on_full_texts(model, library, texts):
    assert model.encode(texts).to_pylist() == [library.encode(text) for text in texts]


def test_incorrect_merge_fails_batch_validation(path, monkeypatch):
    model = PieceModel(Path(path).read_bytes())
    monkeypatch.setattr(model, "merge", lambda segment: [5])
    with pytest.raises(ValueError, match="otherwise"):
        model.encode(["any text"])


def test_incorrect_split_fails_full_text_validation(path):
    model = PieceModel(Path(path).read_bytes())
    model._may_cut[ord("t"), ord("h")] = True
    with pytest.raises(ValueError, match="whole text"):
        model.encode(["the other"], check_whole=True)


def test_edge_case_round_trip_matches_sentencepiece(spark, path, library):
    codec = PieceCodec(spark, path)
    encoded = codec.encode(
        documents(spark, EDGE_CASE_ROWS), decode=True, check_whole=True
    )
    reference_ids = [
        (i, library.encode(text or "", add_eos=True)) for i, text in EDGE_CASE_ROWS
    ]
    expected = [(i, tuple(ids), library.decode(ids)) for i, ids in reference_ids]
    actual = [(row.doc_id, tuple(row.ids), row.decoded) for row in encoded.collect()]
    assert Counter(actual) == Counter(expected)
    assert row_multiset(codec.decode(encoded)) == Counter(row[::2] for row in expected)


def test_null_or_empty_ids_decode_to_empty_string(spark, path):
    rows = [(1, None), (2, []), (3, [None, 2])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert row_multiset(PieceCodec(spark, path).decode(encoded)) == Counter(
        [(1, ""), (2, ""), (3, "")]
    )
