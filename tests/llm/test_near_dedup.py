import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.llm import block_comparer, near_dedup
from tallygrid.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallygrid.llm.order_minhash import OrderMinHash, banded_edit_distance
from tallygrid.llm.prefix_groups import build_prefix_groups
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    random_text,
    smallest_id,
    split_words,
)

METHOD = OrderMinHash()
SEQUENCES = st.lists(st.integers(0, 3), max_size=30)


def reference_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_clusters(rows):
    """Group rows into near-duplicate clusters by brute-force pairwise comparison."""
    word_lists = [split_words(text) for _, text in rows]
    kmers = [
        [" ".join(w[i : i + 5]) for i in range(max(1, len(w) - 4))] for w in word_lists
    ]
    counts, labels = list(map(Counter, kmers)), list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        min_len, max_len = sorted([len(kmers[i]), len(kmers[j])])
        if labels[i] == labels[j] or 2 * min_len < max_len:
            continue
        if 2 * (counts[i] & counts[j]).total() > max_len:
            if 5 * reference_edit_distance(kmers[i], kmers[j]) <= max_len:
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    return [
        [row for row, row_label in zip(rows, labels) if row_label == label]
        for label in set(labels)
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for n in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"edit{seed}x{n}"] * rng.randint(0, 1)
    return " ".join(words)


def extract_kmers(*texts):
    return METHOD.kmers(pa.array(texts))


@pytest.fixture(scope="module")
def corpus():
    """Return variants above and below the similarity threshold, a transitive chain and texts sharing a passage."""
    texts = [
        apply_random_edits(random_text(100, 80), seed, seed % 9) for seed in range(70)
    ]
    texts += [
        apply_random_edits(random_text(200 + seed // 3, 60), seed, 1 + seed % 4)
        for seed in range(45)
    ]
    texts += [
        " ".join(random_text(300, 200).split()[start : start + 64])
        for start in range(0, 120, 6)
    ]
    texts += [
        f"{random_text(400, 50)} {random_text(500 + n, 1 + 2 * n)}" for n in range(25)
    ]
    texts += [
        f"{random_text(600 + n, 1 + n)} {random_text(400, 50)}" for n in range(25)
    ]
    texts += [
        f"{random_text(700, 40)} {random_text(701, 40)}",
        f"{random_text(701, 40)} {random_text(700, 40)}",
    ]
    texts += [random_text(800, 30)] * 100
    random.Random(0).shuffle(texts)
    return [*enumerate(texts, 100), *EDGE_CASE_ROWS]


@settings(max_examples=300, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 16))
def test_banded_edit_distance_is_upper_bound_and_exact_for_wide_band(a, b, band):
    exact = reference_edit_distance(a, b)
    banded = banded_edit_distance(a, b, band)
    assert banded >= exact
    assert banded == exact or exact > abs(len(a) - len(b)) + 2 * band + 1


def test_threshold_is_inclusive_and_band_widens_as_needed():
    a = np.arange(1000)
    assert METHOD.are_similar(a, a + 100)
    assert not METHOD.are_similar(a, a + 101)
    assert METHOD.are_similar(a, a[:800])
    assert not METHOD.are_similar(a, a[:799])


def test_sketches_are_sensitive_to_order_and_repetition():
    first = random_text(1, 200)
    second = random_text(2, 200)
    text = f"{first} {second}"
    variants = (
        text,
        apply_random_edits(text, 1, 2),
        f"{second} {first}",
        " ".join([text] * 4),
    )
    minhash = OrderMinHash(sketches=400)
    original_sketch, *variant_sketches = map(minhash.sketch, extract_kmers(*variants))
    edited_score, swapped_score, repeated_score = (
        np.mean(original_sketch == sketch) for sketch in variant_sketches
    )
    assert edited_score > 0.8 and swapped_score < 0.35 and repeated_score < 0.1


def test_pairs_at_threshold_become_candidates():
    words = [random_text(seed, 114).split() for seed in range(1000)]
    prefix_kmers = extract_kmers(*(" ".join(w[:104]) for w in words))
    suffix_kmers = extract_kmers(*(" ".join(w[10:]) for w in words))
    assert METHOD.are_similar(prefix_kmers[0], suffix_kmers[0])
    assert (
        sum(
            any(METHOD.sketch(a) == METHOD.sketch(b))
            for a, b in zip(prefix_kmers, suffix_kmers)
        )
        >= 999
    )


def test_shared_passage_alone_does_not_form_prefix_group(spark):
    rows = [(n, f"{random_text(0, 60)} {random_text(n, 30)}") for n in range(1, 300)]
    rows.append((300, rows[0][1] + " more"))
    groups = build_prefix_groups(
        spark.createDataFrame(rows, "node long, text string"), 1 << 22, METHOD
    )
    assert row_multiset(groups, "node") == Counter([(1,), (300,)])


@pytest.mark.parametrize("limits", [{}, {"crowded_bucket": 2, "block_kmers": 700}])
def test_clusters_match_brute_force_reference(spark, corpus, limits, monkeypatch):
    monkeypatch.setattr(block_comparer, "MAX_COPIES_PER_TASK", 3)
    monkeypatch.setattr(near_dedup, "FIRST_PROBES", 8 if limits else 1024)
    expected = Counter()
    for members in reference_clusters(corpus):
        ids = [i for i, _ in members]
        keep_index = ids.index(smallest_id(ids))
        expected.update(
            (i, ids[keep_index], len(ids), n == keep_index) for n, i in enumerate(ids)
        )
    assert (
        row_multiset(find_near_duplicates(documents(spark, corpus), **limits))
        == expected
    )


def test_cluster_with_dissimilar_bucket_leader_avoids_pairwise_comparison(
    spark, monkeypatch
):
    first = random_text(1, 60)
    second = random_text(2, 60)
    probe_counts = []
    original_links = block_comparer.BlockComparer.links

    def links_spy(comparer, probes, targets):
        probe_counts.append(probes.count())
        return original_links(comparer, probes, targets)

    # With the halves swapped, the text has all of the cluster's shared k-mers and almost no unique ones.
    swapped_text = " ".join([second, first, *second.split()[:4]])
    cluster_rows = [
        (n, f"{first} {second} {random_text(n, 8)}") for n in range(10, 610)
    ]
    monkeypatch.setattr(block_comparer.BlockComparer, "links", links_spy)
    monkeypatch.setattr(near_dedup, "FIRST_PROBES", 16)
    result = find_near_duplicates(documents(spark, [(1, swapped_text), *cluster_rows]))
    assert row_multiset(result, "class_id") == Counter({(1,): 1, (10,): 600})
    assert probe_counts[1] > 0 and sum(probe_counts[1:]) < 40


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    longest_text = max((text or "" for _, text in EDGE_CASE_ROWS), key=len)
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (12, apply_random_edits(longest_text, 1, 900))]
    )
    deduplicated = drop_near_duplicates(docs)
    rows = row_multiset(deduplicated)
    assert deduplicated.columns == docs.columns
    assert rows <= row_multiset(docs)
    expected = [
        smallest_id([i for i, _ in members])
        for members in reference_clusters(EDGE_CASE_ROWS)
    ]
    assert Counter(row[0] for row in rows.elements()) == Counter(expected)
