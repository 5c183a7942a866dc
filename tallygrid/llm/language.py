"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. A language
can vary in script, register and format (lists or prose), so its examples are clustered with
spherical k-means. A text is rejected if it is much farther from its nearest centroid than that
centroid's training examples are, since its language is probably not in the training data.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallygrid.llm.batches import (
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    cache_per_worker,
    iter_text_slices,
)
from tallygrid.llm.corpus import VALID_TEXT, select_texts
from tallygrid.operators.frames import aggregate, extend, literal_table

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_ORDER = 3
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS

# Limits the size of the broadcast model; each centroid takes 256 KiB.
MAX_CENTROIDS = 1024

_CHUNK_CHARS = 1 << 20
_HASH_FACTOR = np.uint32(0x9E3779B1)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids (one per column), each with a language and rejection threshold."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    min_cosines: list[float]

    def classify(self, counts: SparseVector) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity and a rejection flag."""
        if not len(counts[0]) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0, True
        features, weights = _normalised_tfidf(counts, self.idf)
        cosines = weights @ self.centroids.take(features, axis=0)
        best = int(cosines.argmax())
        cosine = min(float(cosines[best]), 1.0)
        return self.languages[best], cosine, cosine < self.min_cosines[best]


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_examples: int = 1000,
    rejection_ratio: float = 0.5,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of rows with a non-null ``lang``.

    Document frequencies are computed over all labelled rows. Texts without letters are excluded
    from clustering.

    Args:
        max_examples: Maximum number of full texts used to fit each language's centroids,
            sampled by hash.
        rejection_ratio: A text is rejected if its cosine similarity is below this fraction of
            the median for its nearest centroid's training examples.
    """
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{VALID_TEXT} AS text", "xxhash64(doc_id, text) AS lot"
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    lang_counts = labelled.groupBy("lang").count().take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages; take fewer centroids per language"
        )
    count_ngrams = _make_ngram_counter(docs.sparkSession)
    idf = _inverse_document_frequencies(
        labelled, sum(n for _, n in lang_counts), count_ngrams
    )

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            vectors = [
                _normalised_tfidf(count_ngrams(t), idf)
                for t in batch["text"].to_pylist()
            ]
            lengths = [len(features) for features, _ in vectors]
            columns = [
                build_list_array(np.concatenate(part), lengths)
                for part in zip(*vectors)
            ]
            names = ["lang", "lot", "features", "weights"]
            yield pa.record_batch([batch["lang"], batch["lot"], *columns], names)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        vectors = _extract_vectors(examples.sort_by("lot"))
        centroids, cosines = _spherical_kmeans(vectors, centroids_per_language)
        return pa.table(
            {
                "lang": [examples["lang"][0].as_py()] * len(centroids),
                "cosine": cosines,
                "centroid": [centroid.tobytes() for centroid in centroids],
            }
        )

    # Downsample each language to about twice max_examples first to keep the shuffle small.
    strides = [(lang, max(1, n // (2 * max_examples))) for lang, n in lang_counts]
    strides_df = literal_table(
        docs.sparkSession, {"lang": "string", "step": "long"}, strides
    )
    downsampled = labelled.join(strides_df.hint("broadcast"), "lang").filter(
        "pmod(lot, step) = 0"
    )
    schema = "lang string, lot long, features array<int>, weights array<float>"
    vectors = downsampled.mapInArrow(vectorise, schema).filter("size(features) > 0")
    ranked = extend(vectors, place="row_number() OVER (PARTITION BY lang ORDER BY lot)")
    sample = ranked.filter(f"place <= {max_examples}").groupBy("lang")
    centroid_rows = sorted(
        sample.applyInArrow(
            fit_centroids, "lang string, cosine double, centroid binary"
        ).collect()
    )
    matrix = np.frombuffer(b"".join(row.centroid for row in centroid_rows), np.float32)
    return LanguageModel(
        idf,
        centroids=matrix.reshape(len(centroid_rows), NUM_FEATURES).T.copy(),
        languages=[row.lang for row in centroid_rows],
        min_cosines=[rejection_ratio * row.cosine for row in centroid_rows],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` per row.

    Rejected rows still report the nearest language, with ties broken alphabetically. Null texts
    and texts without letters are rejected as ``und`` with score 0, as are all texts if the model
    had no training examples. Rows are processed independently; empty input gives empty output.
    """
    count_ngrams = _make_ngram_counter(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(**broadcast_model.value)
        for batch in iter_text_slices(batches):
            predictions = [
                local_model.classify(count_ngrams(text))
                for text in batch["text"].to_pylist()
            ]
            columns = [batch["doc_id"], *map(pa.array, zip(*predictions))]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "rejected"])

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return select_texts(docs).mapInArrow(classify_batches, schema)


def count_hashed_ngrams(
    text: str, letter_table: np.ndarray, chunk_chars: int = _CHUNK_CHARS
) -> SparseVector:
    """Return the hashed n-grams of the full text and their counts (empty if it has no letters).

    The text is lowercased, and ``letter_table`` maps every non-letter to 0. N-grams that contain
    no letters are skipped.
    """
    padded = " " + text.lower() + " " * (MAX_NGRAM_ORDER - 1)
    counts = 0
    for start in range(0, len(padded) - MAX_NGRAM_ORDER + 1, chunk_chars):
        chunk = padded[start : start + chunk_chars + MAX_NGRAM_ORDER - 1]
        codes = letter_table.take(np.frombuffer(chunk.encode("utf-32-le"), "<u4"))
        n = len(codes) - MAX_NGRAM_ORDER + 1
        hashes = np.ones(n, np.uint32)
        has_letter = False
        features = []
        for order in range(MAX_NGRAM_ORDER):
            hashes = (hashes ^ hashes >> 15 ^ codes[order : order + n]) * _HASH_FACTOR
            has_letter = has_letter | (codes[order : order + n] > 0)
            features.append(hashes.compress(has_letter) >> (32 - FEATURE_BITS))
        chunk_counts = np.bincount(np.concatenate(features), minlength=NUM_FEATURES)
        counts = counts + chunk_counts if start else chunk_counts
    nonzero_indices = np.flatnonzero(counts > 0)
    return nonzero_indices.astype(np.int32), counts[nonzero_indices]


def build_letter_table(n_codes: int = 0x110000) -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    codes = np.arange(n_codes, dtype=np.uint32)
    return codes * np.strings.isalpha(codes.view("U1"))


def _make_ngram_counter(spark: SparkSession) -> Callable[[str], SparseVector]:
    get_letter_table = cache_per_worker(spark, None, lambda _: build_letter_table())
    return lambda text: count_hashed_ngrams(text, get_letter_table())


def _inverse_document_frequencies(
    docs: DataFrame, n_documents: int, count_ngrams: Callable[[str], SparseVector]
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in iter_text_slices(batches):
            for text in batch["text"].to_pylist():
                doc_counts[count_ngrams(text)[0]] += 1
        nonzero_indices = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": nonzero_indices, "n": doc_counts[nonzero_indices]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "feature long, n long"
    )
    totals = aggregate(partial_counts, ["feature"], n="sum(n)").toArrow()
    frequencies = np.zeros(NUM_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + frequencies))).astype(np.float32)


def _normalised_tfidf(counts: SparseVector, idf: np.ndarray) -> SparseVector:
    features, term_counts = counts
    weights = (1 + np.log(term_counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.linalg.norm(weights)


def _extract_vectors(examples: pa.Table) -> list[SparseVector]:
    features, weights = (
        examples[name].combine_chunks() for name in ("features", "weights")
    )
    offsets = lengths_to_offsets(list_lengths(features))
    features, weights = features.flatten().to_numpy(), weights.flatten().to_numpy()
    return [
        (features[start:end], weights[start:end]) for start, end in pairwise(offsets)
    ]


def _spherical_kmeans(
    vectors: Sequence[SparseVector], k: int
) -> tuple[np.ndarray, list[float]]:
    """Return up to ``k`` unit-norm centroids and the median cosine similarity of each cluster.

    The loop terminates because the mean similarity increases each iteration and is bounded by 1.
    """
    assignments, previous_score = np.arange(len(vectors)) % k, 0.0
    while True:
        sums = np.zeros((k, NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors, strict=True):
            sums[cluster, features] += weights
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        cosines = np.array(
            [centroids[:, features] @ weights for features, weights in vectors]
        )
        assignments, max_cosines = cosines.argmax(axis=1), cosines.max(axis=1)
        if max_cosines.mean() < previous_score + 1e-5:
            non_empty = np.unique(assignments)
            return centroids[non_empty], [
                float(np.median(max_cosines[assignments == c])) for c in non_empty
            ]
        previous_score = max_cosines.mean()
