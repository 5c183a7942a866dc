import random
from collections import Counter

import numpy as np
import pytest

from tallygrid.llm.host_rules import COUNT_COLUMNS, fit_beta_prior, apply_host_rules
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    random_text,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "😀#\r\n", "\n", " ", "ab<|>"]
    rows = [(i, "".join(rng.choices(fragments, k=i % 70))) for i in range(100, 400)]
    text_at_threshold = f"v w x y z {random_text(2, 40)} v w x y z"
    rows += [
        *EDGE_CASE_ROWS,
        (1, text_at_threshold),
        (2, "a " * 5),
        (2, "a " * 6),
        (2, "a " * 50_000),
    ]
    result = apply_host_rules(documents(spark, rows), host="string(NULL)")
    expected = [
        (i, *reference_counts(text), not reference_counts(text)[-1]) for i, text in rows
    ]
    assert row_multiset(
        result, "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    ) == Counter(expected)


def test_rejects_host_only_with_sufficient_evidence(spark):
    clean_text, spam_text = random_text(0, 30), " ".join(
        word + "###" for word in random_text(1, 30).split()
    )
    host_counts = {f"site{n}.example": (20, n % 4) for n in range(20)}
    host_counts |= {
        "spam.example": (5, 20),
        "HTTPS://www.Spam.example:8080/a?b": (5, 20),
    }
    host_counts |= {"small.example": (1, 2), None: (1, 30)}
    rows = [
        (0, text, host)
        for host, (n_clean, n_spam) in host_counts.items()
        for text in [clean_text] * n_clean + [spam_text] * n_spam
    ]
    result = apply_host_rules(documents(spark, rows, ", source string")).collect()
    assert len(result) == len(rows)
    assert {row.host for row in result if not row.kept} == {"spam.example"}
    assert sum(not row.kept for row in result) == 50
    small_host_row = next(row for row in result if row.host == "small.example")
    assert (small_host_row.host_failures, small_host_row.host_documents) == (2, 3)
    assert 0.1 < small_host_row.host_rate < 0.5


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 4000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    rows = list(zip(doc_counts.tolist(), failures.tolist(), strict=True))
    prior = fit_beta_prior(
        spark.createDataFrame(rows, "host_documents long, host_failures long")
    )
    assert prior.mean == pytest.approx(0.2, abs=0.01)
    assert 1 / prior.dispersion - 1 == pytest.approx(10, rel=0.15)
