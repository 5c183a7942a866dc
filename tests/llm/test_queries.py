"""Tests for the built-in corpus queries and the pipeline, using sample and empty tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tallygrid.llm import queries, sql
from tallygrid.llm.host_rules import COUNT_COLUMNS
from tallygrid.llm.tokens import vocabulary_path
from tests.llm.samples import CLASHING_COLUMNS, EDGE_CASE_ROWS, row_multiset
from tests.support import assert_matches_sql

QUERIES = [
    queries.exact_dedup,
    queries.wavelet_token_shards,
    queries.piece_round_trip,
    queries.host_quality_rules,
    queries.byte_cnn_quality,
    queries.warc_round_trip,
    queries.centroid_language_id,
    queries.bin_completion_packing,
    queries.bootstrapped_pii,
    queries.order_minhash_dedup,
    corpus_pipeline.run,
]


def column_by_id(data_dir, table, column):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir):
    return column_by_id(small_dir, "documents", "text")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY_FILE))
    return lambda text, eos_id: np.array(
        [*tokenizer.encode(text or "").ids, eos_id], "<u4"
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, small_dir, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet", "pages.parquet"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}")[:0], tmp_path / name)
    assert query(spark, str(tmp_path)).collect() == []


def test_exact_dedup_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, small_dir), sql.EXACT_DUPLICATE_GROUPS, small_dir
    )


def test_rule_counts_match_reference_sql(spark, small_dir):
    counts = queries.host_quality_rules(spark, small_dir).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_matches_sql(counts, sql.DOCUMENT_RULE_COUNTS, small_dir)


def test_token_checksums_match_reference_tokenizer(spark, small_dir, texts, encode):
    expected, start = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = encode(text, 1)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert row_multiset(queries.wavelet_token_shards(spark, small_dir)) == Counter(
        expected
    )


def test_piece_digests_match_sentencepiece(spark, small_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=vocabulary_path(queries.PIECE_VOCABULARY_FILE)
    )
    encoded = {
        doc_id: tokenizer.encode(text, add_eos=True) for doc_id, text in texts.items()
    }
    assert row_multiset(queries.piece_round_trip(spark, small_dir)) == Counter(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    )


@pytest.mark.parametrize(
    ("query", "truth", "answer", "folds", "fold"),
    [
        (queries.byte_cnn_quality, ("labels", "quality"), "predicted", 3, 1),
        (queries.centroid_language_id, ("documents", "lang"), "lang_pred", 5, 0),
    ],
)
def test_classifies_held_out_documents(
    spark, small_dir, query, truth, answer, folds, fold
):
    labels = column_by_id(small_dir, *truth)
    predictions = query(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row[answer] == labels[row.doc_id] for row in held_out_rows]) >= 0.95


def test_pii_digest_and_counts_match_seed_spans(spark, small_dir):
    pii_rows = queries.bootstrapped_pii(spark, small_dir).collect()
    assert sum(row.n_email for row in pii_rows) > 0
    for row in pii_rows:
        seed_spans = ",".join(
            span for span in row.spans.split(",") if "identifier" not in span
        )
        assert row.base_sha256 == sha256(seed_spans)
        assert row[1:5] == tuple(
            map(seed_spans.count, ("email", "ip", "card", "phone"))
        )


def test_pipeline_applies_every_stage(
    spark, small_dir, tmp_path, folder, monkeypatch, texts, encode
):
    quality = column_by_id(small_dir, "labels", "quality")
    high_quality_text = next(
        texts[i] for i in sorted(quality) if quality[i] and len(texts[i]) > 2000
    )
    unique_text = " ".join(reversed(high_quality_text.split()))
    # Synthetic documents: an original, two duplicates of it, and a low-quality document.
    injected_docs = {
        1000: f"{unique_text} Write to jo@mail.example now.",
        1001: f"{unique_text}  Write to\tjo@mail.example now.",
        1002: f"{unique_text} Write soon.",
        1003: unique_text.replace(" ", "$$$ "),
    }
    # The sample labels don't cover this corruption, so add labelled examples corrupted the same way.
    negative_examples = {2000 + n: texts[n].replace(" ", "$$$ ") for n in range(6)}
    quality |= dict.fromkeys(negative_examples, 0)
    rows = [
        *texts.items(),
        *injected_docs.items(),
        *negative_examples.items(),
        *EDGE_CASE_ROWS,
    ]
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, "own")
    records = [
        {"doc_id": i, "text": t, "n_chars": t and len(t) or 0, **extra_columns}
        for i, t in rows
    ]
    pq.write_table(pa.Table.from_pylist(records), tmp_path / "documents.parquet")
    labels = [{"doc_id": i, "quality": label} for i, label in quality.items() if i > 11]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")

    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: folder)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    stage_outputs = [folder[name].collect() for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(list(stage[0].asDict()) == list(records[0]) for stage in stage_outputs)
    retained_ids = [
        injected_docs.keys() & {row.doc_id for row in stage} for stage in stage_outputs
    ]
    assert retained_ids == [{1000, 1001, 1002}, {1000, 1002}, {1000}, {1000}]
    assert len(stage_outputs[2]) == len(stage_outputs[3]) > 0.6 * len(texts)
    redacted = next(row for row in stage_outputs[3] if row.doc_id == 1000)
    assert redacted.text.endswith("Write to [EMAIL] now.")
    assert redacted.n_chars == len(redacted.text)
    assert row_multiset(packed, "doc_id", "start", "ids_crc32") == Counter(
        (row.doc_id, start, zlib.crc32(ids[start : start + 2048]))
        for row in stage_outputs[3]
        for ids in [encode(row.text, 0)]
        for start in range(0, len(ids), 2048)
    )
