"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

import random
import re
from collections import Counter

import pytest

from tallygrid.llm.pii import BootstrapConfig, find_personal_data, redact_personal_data
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, documents, random_text

SEEDS_ONLY = BootstrapConfig(iterations=0)


def extract_digits(value):
    return [int(c) for c in value if c.isdigit()]


def passes_luhn(value):
    doubled = (d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value))))
    return sum(sum(divmod(n, 10)) for n in doubled) % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(extract_digits(v)) <= 15),
]


def reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def spans_by_row(df):
    return Counter(
        (row.doc_id, tuple(s[:3] for s in row.spans)) for row in df.collect()
    )


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"0123456789..--  +@_(a😀é\n",
        "b.c",
        "x@y.z",
        "10.0.0.",
        "255",
        "256",
        "0000000000007",
    ]
    parts += ["4111 1111 1111 1111", "4111-1111", "+1 (555) 010-", "99999999999"]
    rows = [
        (i, "".join(rng.choices(parts, k=i % 40))) for i in range(100, 1600)
    ] + EDGE_CASE_ROWS[:-1]
    rows += [(None, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.2.3.4")] * 2
    expected = Counter((i, reference_spans(text)) for i, text in rows)
    assert {span[0] for _, spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert (
        spans_by_row(find_personal_data(documents(spark, rows), SEEDS_ONLY)) == expected
    )


def test_long_runs_and_many_matches_take_linear_time(spark):
    n = 200_000
    runs = " / ".join(
        ["a" * n, "1" * n, "1 " * n, "+1" + "(" * n, "b@" + "c." * n + "d"]
    )
    docs = documents(spark, [(1, runs), (2, "é a@b.example " * 20_000)])
    expected = [(1, runs[: runs.index("b@")] + "[EMAIL]"), (2, "é [EMAIL] " * 20_000)]
    assert row_multiset(
        redact_personal_data(docs, SEEDS_ONLY), "doc_id", "text"
    ) == Counter(expected)


@pytest.mark.parametrize("iterations, n_discovered", [(1, 24), (3, 25)])
def test_bootstrapping_learns_new_patterns_from_discovered_values(
    spark, iterations, n_discovered
):
    handles = [f"@user_{n}" for n in range(25)]
    texts = [f"Please contact: user{n}@mail.example" for n in range(120)]
    texts += [f"Please CONTACT: {handle}" for handle in handles[:24]]
    texts += [f"My handle is {handle}" for handle in handles]
    texts += [f"Released in version {n}.0.1-rc1" for n in range(30)]
    texts += [f"Released in version {n}.0.0.1" for n in range(5)]
    texts += ["Served from 10.0.0.1"] * 50 + ["Served from rack-0042"]
    pii_df = find_personal_data(
        documents(spark, list(enumerate(texts))), BootstrapConfig(iterations)
    )
    spans = [
        (texts[row.doc_id], span) for row in pii_df.collect() for span in row.spans
    ]
    discovered = [
        (t[s.start : s.end], s.confidence) for t, s in spans if s.kind == "identifier"
    ]
    assert {value for value, _ in discovered} == set(handles[:n_discovered])
    assert len(discovered) == 24 + n_discovered
    assert all(0.7 < confidence <= 0.95 for _, confidence in discovered)


def discover_identifiers(spark, texts, config=BootstrapConfig()):
    pii_rows = find_personal_data(
        documents(spark, list(enumerate(texts))), config
    ).collect()
    spans = ((texts[row.doc_id], span) for row in pii_rows for span in row.spans)
    return {text[s.start : s.end] for text, s in spans if s.kind == "identifier"}


def test_common_word_next_to_seeds_is_not_learned_as_pattern(spark):
    texts = [f"the 10.0.0.{n}" for n in range(20)] + [
        "Licensed under the Apache-2.0 terms"
    ]
    texts += [f"The  {word} and\nthe\t{word}" for word in random_text(2, 40).split()]
    assert discover_identifiers(spark, texts, BootstrapConfig(min_specificity=0)) == {
        "Apache-2.0"
    }
    assert discover_identifiers(spark, texts) == set()


@pytest.mark.parametrize("wording", ["Schreib mir ÜBER: {}", "{} (private line) only"])
def test_context_pattern_can_discover_more_values_than_seeds(spark, wording):
    handles = {f"@user_{n}" for n in range(20)}
    values = [*(f"user{n}@mail.example" for n in range(15)), *handles]
    assert (
        discover_identifiers(spark, [wording.format(value) for value in values] * 2)
        == handles
    )


def test_redaction_changes_only_pii_spans(spark):
    redactions = {
        "😀 a@b.example\ufeffand 10.0.0.1.": "😀 [EMAIL]\ufeffand [IP].",
        "+1 192.168.10.10 then 4111-1111-1111-1111": "[PHONE] then [CARD]",
        "10.0.0.1@host.example": "[EMAIL]",
    }
    docs = documents(spark, EDGE_CASE_ROWS + [(None, text) for text in redactions] * 2)
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert row_multiset(redacted) == Counter(
        (i, redactions.get(t, t), *rest) for i, t, *rest in docs.collect()
    )
