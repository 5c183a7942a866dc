"""Detect and redact PII using regex recognisers and bootstrapped context patterns.

E-mail addresses, IP addresses, card numbers and phone numbers are the seeds. Their surrounding
words form lexical patterns, such as ``reach me at _``. Patterns and the values they extract form
a bipartite graph in which each pattern is scored by its values, and each value by its patterns.
A few iterations over this graph discover identifiers that no recogniser covers, such as
handles and local phone numbers (based on Agichtein and Gravano, "Snowball", 2000).

In a large corpus, any common word appears next to a few seeds by chance. Each pattern's phrase is
therefore counted across the corpus, and patterns that mostly occur with ordinary words, such as
``the _``, are excluded from the graph.

Only built-in SQL functions are used. Offsets are zero-based code points, with exclusive ends.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.corpus import (
    DOC_KEY,
    VALID_TEXT,
    SaltedGroups,
    bind_variable,
    hint_shuffle_join,
    unique_column_name,
)
from tallygrid.operators.frames import aggregate, extend_without_inlining, extend
from tallygrid.operators.joins import flag_possible_matches
from tallygrid.sources.scratch import checkpoint_df, checkpoint_with_aggregates

DISCOVERED_KIND = "identifier"

_CONTEXT_CHARS = 64
# A term is a word plus its trailing punctuation and whitespace. "@" and "+" can start a value.
_TERM_PATTERN = r"[\p{L}0-9_@+]++[^\p{L}0-9_@+]*+"
_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, n) -> total + n % 10 + int(n > 9))"""


@dataclass(frozen=True)
class Recogniser:
    """A regex, a character required in every match, and a SQL predicate to validate ``value``."""

    pattern: str
    needs: str = ""
    is_valid: str = "true"


# The regexes use possessive quantifiers and match only from the start of a character run. They are
# equivalent to the backtracking forms, but take linear time and never recurse, even on long runs.
RECOGNISERS = {
    "email": Recogniser(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    "ip": Recogniser(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        is_valid=r"forall(split(value, r'\.'), part -> coalesce(try_cast(part AS int), 256) < 256)",
    ),
    "card": Recogniser(
        r"[0-9](?:[\x20-]?[0-9])++",
        is_valid=f"if(length({_DIGITS}) BETWEEN 16 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    ),
    "phone": Recogniser(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="+",
        is_valid=f"length({_DIGITS}) BETWEEN 8 AND 15",
    ),
}
PII_KINDS = (*RECOGNISERS, DISCOVERED_KIND)

# Candidates for discovery are tokens of six or more characters that contain a digit or an "@".
_CANDIDATE_RECOGNISER = Recogniser(
    r"(?<![\w@./+\u00C0-\u024F-])(?=[A-Za-z_./+-]*+[0-9@])[\w@][\w@./+-]{4,}[A-Za-z0-9]"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights for pattern bootstrapping.

    Attributes:
        iterations: Maximum number of hops from a seed to a discovered value. Low values limit
            semantic drift, and 0 uses only the recognisers.
        min_support: Minimum number of distinct known values per pattern.
        min_specificity: Minimum fraction of a pattern's corpus occurrences that are adjacent to
            a seed or a candidate.
        min_confidence: Minimum pattern score, ``known / (known + unknown_weight * unknown + 1)``
            over its distinct values. Each value counts as known in proportion to its confidence.
        unknown_weight: Weight of unknown values in the score. Low, since they may be real PII.
        decay: Maximum confidence of a discovered value. Seeds have a confidence of 1.
    """

    iterations: int = 3
    min_support: int = 3
    min_specificity: float = 0.25
    min_confidence: float = 0.8
    unknown_weight: float = 0.1
    decay: float = 0.95


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``confidence``).

    Spans are sorted in ``PII_KINDS`` order, then by start. Each recogniser takes its leftmost
    non-overlapping matches and drops invalid ones without retrying. Spans from different
    recognisers may overlap, but discovered spans never do. Null or empty texts have no spans.
    Duplicate rows are all returned, but their values count only once towards a pattern's support.
    Empty input returns an empty DataFrame.
    """
    kind_rank = f"array_position(array{PII_KINDS}, kind)"
    ranked_span = (
        f"struct({kind_rank} AS rank, struct(kind, start, end, confidence) AS span)"
    )
    sorted_spans = f"sort_array(collect_list({ranked_span})).span"
    spans = aggregate(_find_spans(docs, config), ["doc"], spans=sorted_spans)
    joined = docs.selectExpr("doc_id", f"{DOC_KEY} AS doc").join(
        hint_shuffle_join(spans), "doc", "left"
    )
    return joined.selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's tag. All rows are returned. Texts without
    PII (including nulls) and all other columns are unchanged.
    """
    preceding_window = "ORDER BY start, end DESC, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_end = f"coalesce(max(end) OVER (PARTITION BY doc {preceding_window}), 0)"
    redaction = "if(start >= resume, struct(start, resume, kind), NULL)"
    edits = aggregate(
        extend(_find_spans(docs, config), resume=previous_end),
        ["doc"],
        edits=f"struct(sort_array(collect_list({redaction})) AS cuts, max(end) AS tail)",
    )
    key_col = unique_column_name(docs, "doc")
    edits_col = unique_column_name(docs, "edits")
    joined = docs.withColumn(key_col, F.expr(DOC_KEY)).join(
        hint_shuffle_join(edits.toDF(key_col, edits_col)), key_col, "left"
    )

    # UTF-32 allows constant-time indexing, whereas UTF-8 would rescan the text for every slice.
    def substring_sql(start: str, end: str) -> str:
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    tagged_segment = (
        f"concat({substring_sql('cut.resume', 'cut.start')}, '[', upper(cut.kind), ']')"
    )
    tail = substring_sql(f"{edits_col}.tail", "length(wide) DIV 4")
    redacted = bind_variable(
        "wide",
        f"encode({VALID_TEXT}, 'UTF-32')",
        f"concat(array_join(transform({edits_col}.cuts, cut -> {tagged_segment}), ''), {tail})",
    )
    return joined.withColumn(
        "text", F.expr(f"if({edits_col} IS NULL, text, {redacted})")
    ).drop(key_col, edits_col)


def _find_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = checkpoint_df(_extract_mentions(docs))
    span_cols = "doc", "kind", "start", "end"
    seeds = mentions.filter("is_seed").selectExpr(*span_cols, "1D AS confidence")
    by_value = SaltedGroups(
        mentions.filter("NOT is_seed"), ["value"], spread_by="doc, start"
    )
    identifiers = _discover_identifiers(
        _build_pattern_graph(docs, mentions, config), config
    )
    discovered = by_value.totals().join(hint_shuffle_join(identifiers), "value")
    return seeds.union(by_value.join(discovered).select(*span_cols, "confidence"))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return all seeds and the candidates that overlap no seed, with offsets and ``patterns``."""
    candidate_docs = docs.filter("text RLIKE '[0-9@]'")
    texts = candidate_docs.selectExpr(f"{DOC_KEY} AS doc", f"{VALID_TEXT} AS text")
    match_exprs = ", ".join(
        _extract_matches(kind, RECOGNISERS.get(kind, _CANDIDATE_RECOGNISER))
        for kind in PII_KINDS
    )
    matches = texts.selectExpr("doc", f"inline(concat({match_exprs}))")
    validation_cases = " ".join(
        f"WHEN '{kind}' THEN {r.is_valid}" for kind, r in RECOGNISERS.items()
    )
    with_offsets = extend(
        aggregate(matches, matches.columns, copies="count(*)"),
        is_seed=f"CASE kind {validation_cases} ELSE false END",
        end="int(sum(skipped + length(value)) OVER (PARTITION BY doc, kind ORDER BY ordinal))",
    )
    window_template = "OVER (PARTITION BY doc ORDER BY start{})"
    mentions = extend(
        extend(with_offsets, start="end - length(value)"),
        seed_before=f"max(if(is_seed, end, 0)) {window_template.format('')}",
        seed_after=f"min(if(is_seed, start, {2**31 - 1})) {window_template.format(' DESC')}",
    ).filter(
        f"is_seed OR kind = '{DISCOVERED_KIND}' AND seed_before <= start AND end <= seed_after"
    )

    last_term = "try_element_at(earlier, -1)"
    second_last_term = "try_element_at(earlier, -2)"
    patterns = f"""array(
        struct('before' AS side, {last_term} AS wording),
        struct('before' AS side, {second_last_term} || {last_term} AS wording),
        struct('after' AS side, get(later, 0) || get(later, 1) AS wording))"""
    non_null_patterns = (
        f"filter({patterns}, pattern -> pattern.wording IS NOT NULL) AS patterns"
    )
    with_context = extend_without_inlining(
        mentions, earlier=_normalise_terms("before"), later=_normalise_terms("after")
    )
    return with_context.selectExpr(
        "doc", "kind", "start", "end", "value", "is_seed", "copies", non_null_patterns
    )


def _normalise_terms(text_expr: str) -> str:
    """Build SQL that splits text into lowercase terms, collapsing whitespace and numbers (to 0)."""
    single_spaced = rf"regexp_replace(lower({text_expr}), r'\s(?:\s++|(?<! ))', ' ')"
    return f"regexp_extract_all(regexp_replace({single_spaced}, '[0-9]++', '0'), r'{_TERM_PATTERN}', 0)"


def _extract_matches(kind: str, recogniser: Recogniser) -> str:
    """Build SQL for the matches in ``text``, with their preceding gap lengths and context."""
    match_struct = f"""struct(
        '{kind}' AS kind, i AS ordinal, found AS value, length(gaps[i]) AS skipped,
        right(gaps[i], {_CONTEXT_CHARS}) AS before, left(gaps[i + 1], {_CONTEXT_CHARS}) AS after)"""
    pattern = f"r'{recogniser.pattern}'"
    gaps = f"if(contains(text, '{recogniser.needs}'), split(text, {pattern}), array())"
    values = f"if(size(gaps) > 1, regexp_extract_all(text, {pattern}, 0), array())"
    return bind_variable(
        "gaps", gaps, f"transform({values}, (found, i) -> {match_struct})"
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the edges between each candidate ``value`` and each eligible ``pattern``.

    Seed confidence is fixed, so seeds are stored only as a count: ``n_seeds`` out of ``n_values``.
    """
    occurrences = mentions.selectExpr(
        "explode(patterns) AS pattern", "value", "is_seed", "copies"
    )
    edges = aggregate(
        occurrences, ["pattern", "value"], is_seed="max(is_seed)", copies="sum(copies)"
    )
    by_pattern = SaltedGroups(edges, ["pattern"], spread_by="value")
    pattern_stats = by_pattern.totals(
        n_values="count(*)", n_seeds="count_if(is_seed)", uses="sum(copies)"
    )
    eligible = pattern_stats.filter(
        f"n_values > greatest(n_seeds, {config.min_support})"
    )
    eligible = checkpoint_df(extend(eligible, wording="pattern.wording"))
    specific_patterns = eligible.join(
        hint_shuffle_join(_count_phrases(docs, eligible)), "wording", "left"
    ).filter(f"uses >= {config.min_specificity!r}D * coalesce(n_places, 0)")
    graph = by_pattern.join(specific_patterns).filter("NOT is_seed")
    return graph.select("pattern", "value", "n_seeds", "n_values")


def _count_phrases(docs: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count the corpus occurrences of each target ``wording``, a unigram or bigram.

    A fixed-size filter drops most other phrases, and each task pre-aggregates the rest.
    """
    tokenised = extend_without_inlining(
        docs.select("text"), terms=_normalise_terms(VALID_TEXT)
    )
    bigrams = tokenised.selectExpr(
        "inline(arrays_zip(terms, slice(terms, 2, size(terms)))) AS (a, b)"
    )
    phrases = bigrams.selectExpr("explode(array(a, a || b)) AS wording")
    possible_matches = flag_possible_matches(
        phrases, target_phrases, ["wording"]
    ).filter("_may_match")
    return aggregate(possible_matches, ["wording"], n_places="count(*)")


def _discover_identifiers(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the ``confidence`` of each candidate ``value`` extracted by a trusted pattern."""
    graph = checkpoint_df(extend(edges, confidence="0D"))
    # Confidences never decrease, so an unchanged total means that all of them have converged.
    total = 0
    for _ in range(config.iterations):
        previous_total = total
        rescored = _rescore_graph(graph, config)
        graph, (total,) = checkpoint_with_aggregates(
            rescored, "coalesce(sum(ceil(1e6 * confidence)), 0)"
        )
        if total == previous_total:
            break
    return aggregate(
        graph.filter("confidence > 0"), ["value"], confidence="max(confidence)"
    )


def _rescore_graph(graph: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Score the patterns by their values, and then the values by their trusted patterns."""
    by_pattern = SaltedGroups(graph, ["pattern"], spread_by="value")
    known = "(max(n_seeds) + sum(confidence))"
    penalty = f"{config.unknown_weight!r}D * (max(n_values) - {known}) + 1"
    trusted_patterns = by_pattern.totals(
        support="max(n_seeds) + count_if(confidence > 0)",
        score=f"least(round({known} / ({known} + {penalty}), 9), 1 - 1e-9)",
    ).filter(f"support >= {config.min_support} AND score >= {config.min_confidence!r}D")
    scored_edges = by_pattern.join(trusted_patterns, "left").drop("confidence")
    by_value = SaltedGroups(scored_edges, ["value"], spread_by="pattern")
    noisy_or = "1 - exp(sum(log1p(-coalesce(score, 0))))"
    confidences = by_value.totals(
        confidence=f"round({config.decay!r}D * ({noisy_or}), 9)"
    )
    return by_value.join(confidences).select(*graph.columns)
