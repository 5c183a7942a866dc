import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tallygrid.llm.corpus import DOC_KEY_TYPE, filter_documents_by_key
from tallygrid.llm.exact_dedup import (
    SHA256,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, documents, smallest_id
from tests.support import physical_plan

SKEWED_DUPLICATE_ROWS = [
    (i, "hot" + " " * (1 + i % 3) + "text") for i in range(400, 100, -1)
]
ROWS = EDGE_CASE_ROWS + SKEWED_DUPLICATE_ROWS + EDGE_CASE_ROWS[:4]


def normalise_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise_whitespace(text)].append(doc_id)
    return groups


@pytest.mark.parametrize("digest", [SHA256, "binary(string(length(content) % 2))"])
def test_groups_by_content_despite_hash_collisions(spark, digest):
    expected = Counter()
    for ids in group_duplicates(ROWS).values():
        keep_index = ids.index(smallest_id(ids))
        expected.update(
            (i, ids[keep_index], len(ids), n == keep_index) for n, i in enumerate(ids)
        )
    result = find_exact_duplicates(documents(spark, ROWS), digest)
    assert row_multiset(result, "doc_id", "keep_id", "group_size", "kept") == expected


def test_digest_is_sha256_of_normalised_text(spark):
    expected = [
        (i, hashlib.sha256(normalise_whitespace(text).encode()).digest())
        for i, text in EDGE_CASE_ROWS
    ]
    result = find_exact_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert row_multiset(result, "doc_id", "digest") == Counter(expected)


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    rows = row_multiset(deduplicated)
    assert deduplicated.columns == docs.columns
    assert rows <= row_multiset(docs)
    expected = [
        (smallest_id(ids), text) for text, ids in group_duplicates(ROWS).items()
    ]
    assert Counter(
        (row[0], normalise_whitespace(row[1])) for row in rows.elements()
    ) == Counter(expected)


def test_filter_documents_by_key_shuffles_each_side_once(spark):
    keys = spark.createDataFrame([((False, 1, 2),)], f"doc {DOC_KEY_TYPE}")
    plan = physical_plan(
        filter_documents_by_key(documents(spark, EDGE_CASE_ROWS[:3]), keys)
    )
    assert plan.count("hashpartitioning") == 2
