import random

import numpy as np
import pytest

from tallygrid.llm.language import (
    fit_language_model,
    identify_languages,
    build_letter_table,
    count_hashed_ngrams,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents

# Synthetic languages; "cc" is written in two scripts.
SYLLABLES = [
    ("aa", "ka ki ku ta ti tu na ni"),
    ("bb", "sch ung ver ein ich ber"),
    ("cc", "ou eau que ment ion les"),
    ("cc", "да не то ли жа ры"),
]


def make_synthetic_text(syllables, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(n_words)
    )


def make_labelled_rows(ids):
    return [
        (n, make_synthetic_text(SYLLABLES[n % 4][1], n), SYLLABLES[n % 4][0])
        for n in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "unlabelled words", None),
    ]
    training_df = documents(
        spark, make_labelled_rows(range(400)) + invalid_rows, ", lang string"
    )
    return fit_language_model(training_df, centroids_per_language=2, max_examples=40)


def predict_languages_by_id(spark, model, rows):
    return {
        row.doc_id: row
        for row in identify_languages(documents(spark, rows), model).collect()
    }


def test_identifies_language_of_unseen_texts_in_either_script(spark, model):
    rows = make_labelled_rows(range(1000, 1100))
    predictions = predict_languages_by_id(
        spark, model, [(n, text.upper() if n % 3 else text) for n, text, _ in rows]
    )
    assert [predictions[n].lang_pred for n, _, _ in rows] == [
        lang for _, _, lang in rows
    ]
    assert all(row.score > 0.8 and not row.rejected for row in predictions.values())
    assert model.languages == ["aa", "aa", "bb", "bb", "cc", "cc"]


def test_rejects_language_absent_from_training_data(spark, model):
    predictions = predict_languages_by_id(
        spark,
        model,
        [
            (1, make_synthetic_text("πα λο μι", 1)),
            (2, make_synthetic_text("wy zo dra fy ox", 2)),
        ],
    )
    assert all(
        row.rejected and row.lang_pred in model.languages
        for row in predictions.values()
    )


def test_prediction_uses_full_text(spark, model):
    text = (
        make_synthetic_text(SYLLABLES[0][1], 1, 3)
        + " 0" * 100_000
        + make_synthetic_text(SYLLABLES[1][1], 1, 3000)
    )
    assert predict_languages_by_id(spark, model, [(1, text)])[1].lang_pred == "bb"


def test_ngram_counts_are_independent_of_chunk_size():
    text = make_synthetic_text(SYLLABLES[3][1], 1) + ", 12 𝒜"
    letter_table = build_letter_table()
    assert all(
        map(
            np.array_equal,
            count_hashed_ngrams(text, letter_table, 7),
            count_hashed_ngrams(text, letter_table),
        )
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (20, "12 _ ² 😀 ..."), (21, "漢")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row.doc_id for row in predictions] == [i for i, _ in rows]
    for row, (_, text) in zip(predictions, rows, strict=True):
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1
