from collections import Counter
from dataclasses import astuple

import numpy as np
import pytest

from tallygrid.llm.byte_cnn import ByteNetwork, symbols_of
from tallygrid.llm.quality import (
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
)
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, documents, random_text

# Synthetic word-level corruptions used to generate low-quality text.
CORRUPTIONS = (
    lambda word: word + "$$$",
    lambda word: word.upper() + "!!",
    lambda word: " ".join([word] * 14),
)


def make_example_text(n):
    text = random_text(n, 20 + n % 50)
    return text if n % 4 else " ".join(map(CORRUPTIONS[n % 3], text.split()))


def fit_classifier(spark, n_partitions, **limits):
    docs = documents(
        spark, [(n, make_example_text(n)) for n in range(100, 300)] + EDGE_CASE_ROWS[:9]
    )
    labels = [(n, int(n % 4 > 0)) for n in range(100, 320)] + [
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    return fit_quality_classifier(docs.repartition(n_partitions), labels_df, **limits)


@pytest.fixture(scope="module")
def network(spark):
    return fit_classifier(spark, 3, max_examples=150)


def test_classifies_unseen_documents(spark, network):
    docs = documents(spark, [(n, make_example_text(n)) for n in range(1000, 1200)])
    filtered_df = drop_low_quality(docs, network)
    assert filtered_df.columns == docs.columns
    high_quality_ids = {n for n in range(1000, 1200) if n % 4}
    assert len({row.doc_id for row in filtered_df.collect()} ^ high_quality_ids) <= 2


def test_training_does_not_depend_on_partitioning(spark, network):
    assert all(
        map(
            np.array_equal,
            astuple(fit_classifier(spark, 5, max_examples=150)),
            astuple(network),
        )
    )


def test_scores_default_to_half_without_training_examples(spark):
    assert fit_classifier(spark, 1, max_bytes=10).probabilities(
        [b"", b"text"]
    ).tolist() == [0.5, 0.5]


def test_long_text_is_scored_without_truncation(network):
    clean_text = " ".join([make_example_text(1)] * 3000)
    clean_score, corrupted_score = network.probabilities(
        [clean_text.encode(), f"{clean_text} {make_example_text(4)}".encode()]
    )
    assert corrupted_score < 0.5 < clean_score


def test_scores_do_not_depend_on_chunking_or_batching():
    network = ByteNetwork.untrained(np.random.default_rng(1))
    texts = [make_example_text(n).encode() for n in range(9)] + [
        b"",
        b"",
        *[b"a" * 7] * 9,
        b"ab " * 40,
    ]
    unbatched_scores = [network.probabilities([text])[0] for text in texts]
    assert network.probabilities(texts, chunk_bytes=24) == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    network = ByteNetwork(
        *(w.astype(float) for w in astuple(ByteNetwork.untrained(rng)))
    )
    texts = [make_example_text(n).encode() for n in (1, 4, 8)]
    labels = np.array([1, 0, 0])
    gradients = network.gradients(list(map(symbols_of, texts)), labels)

    def loss(name, delta):
        perturbed = ByteNetwork(**vars(network) | {name: vars(network)[name] + delta})
        return -np.log(abs(1 - labels - perturbed.probabilities(texts))).mean()

    for name, gradient in vars(gradients).items():
        step = 1e-4 * rng.normal(size=gradient.shape)
        central_difference = (loss(name, step) - loss(name, -step)) / 2
        assert central_difference == pytest.approx(
            (gradient * step).sum(), rel=0.05, abs=2e-7
        ), name


def test_edge_case_scores_match_local_inference(spark, network):
    scored_df = score_quality(documents(spark, EDGE_CASE_ROWS), network)
    scores = network.probabilities(
        [(text or "").encode() for _, text in EDGE_CASE_ROWS]
    )
    assert all(0 <= score <= 1 for score in scores)
    expected = [
        (i, round(score, 4))
        for (i, _), score in zip(EDGE_CASE_ROWS, scores, strict=True)
    ]
    assert row_multiset(scored_df.selectExpr("doc_id", "round(score, 4)")) == Counter(
        expected
    )
