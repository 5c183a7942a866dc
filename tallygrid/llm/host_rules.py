"""Document quality rules, with failures aggregated per host to reject low-quality hosts.

A host with two documents that both fail is weaker evidence than a host with two thousand that
mostly fail. Each host's failure rate is therefore shrunk towards the mean across hosts, using a
beta prior fitted to all hosts. Only built-in SQL functions are used, and no text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallygrid.llm.corpus import WHITESPACE, SaltedGroups, bind_variable
from tallygrid.operators.frames import aggregate, extend_without_inlining, extend
from tallygrid.sources.scratch import checkpoint_df

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class HostRules:
    """Quality rule thresholds. The first two are base rules, which also drop a failing document.

    Attributes:
        min_words: Minimum number of words in a document.
        max_repeat_percent: Maximum percentage of words within repeated five-word windows.
        max_symbol_percent: Maximum percentage of non-whitespace characters that are ``SYMBOLS``.
        max_dup_line_percent: Maximum percentage of lines that duplicate an earlier line.
        max_host_rate: A host is rejected if its smoothed failure rate exceeds this value.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates, where ``dispersion`` is ``1 / (alpha + beta + 1)``."""

    mean: float
    dispersion: float

    def posterior_mean(self, failures: str, documents: str) -> str:
        """Return SQL for ``(failures + alpha) / (documents + alpha + beta)``.

        The expression remains finite when the dispersion is zero.
        """
        data_weight = f"{self.dispersion!r}D"
        prior_weight = f"{1 - self.dispersion!r}D"
        return f"({data_weight} * {failures} + {prior_weight} * {self.mean!r}D) / ({data_weight} * {documents} + {prior_weight})"


def apply_host_rules(
    docs: DataFrame, host: str = "source", rules: HostRules = HostRules()
) -> DataFrame:
    """Return each row's counts, ``base_failed`` and ``kept`` flags, and host failure statistics.

    A document is kept unless it fails a base rule or its host is rejected. A null text has no
    words and therefore fails. Documents without a host are filtered by the base rules only. A rate
    equal to the threshold passes. Duplicate rows are each counted and returned. Empty input gives
    empty output.

    Args:
        host: A SQL expression for a host name or a URL. Case and a leading ``www.`` are ignored.
    """
    base_failed = (
        f"n_words < {rules.min_words} "
        f"OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    rules_failed = (
        f"base_failed OR 100 * n_symbols > {rules.max_symbol_percent} * word_chars "
        f"OR 100 * n_dup_lines > {rules.max_dup_line_percent} * n_lines"
    )
    normalized = docs.selectExpr(
        "doc_id", f"{_extract_domain(host)} AS host", "coalesce(text, '') AS text"
    )
    flagged = checkpoint_df(
        extend(_counts(normalized), base_failed=base_failed, rules_failed=rules_failed)
    )

    by_host = SaltedGroups(flagged, ["host"], spread_by="doc_id, word_chars")
    totals = by_host.totals(
        host_documents="count(*)", host_failures="count_if(rules_failed)"
    )
    host_stats = checkpoint_df(totals.filter("host IS NOT NULL"))
    smoothed_rate = fit_beta_prior(host_stats).posterior_mean(
        "host_failures", "host_documents"
    )
    is_rejected = f"coalesce(host_rate > {rules.max_host_rate!r}D, false)"
    return by_host.join(extend(host_stats, host_rate=smoothed_rate), "left").selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        f"NOT base_failed AND NOT {is_rejected} AS kept",
        "rules_failed",
        "host",
        "host_documents",
        "host_failures",
        "host_rate",
        f"{is_rejected} AS host_rejected",
    )


def fit_beta_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit the prior by the method of moments, weighting all hosts equally regardless of size.

    The variance of the observed rates is the variance of the true rates plus sampling noise, so
    the noise is subtracted. If hosts differ no more than expected by chance, the dispersion is
    zero and every host gets the mean rate.
    """
    mean, variance, noise = aggregate(
        extend(host_stats, rate="host_failures / host_documents"),
        [],
        mean="coalesce(avg(rate), 0D)",
        variance="coalesce(var_samp(rate), 0D)",
        noise="coalesce(avg(1 / host_documents), 1D)",
    ).first()
    if not 0 < mean < 1 or noise >= 1:
        return BetaPrior(mean, 0.0)
    dispersion = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    # Cap the dispersion at 1/3 so the prior always has the weight of at least two documents.
    return BetaPrior(mean, min(max(dispersion, 0.0), 1 / 3))


def _extract_domain(host: str) -> str:
    domain = rf"regexp_extract(lower(trim({host})), r'^(?:\w+://)?(?:[^/@]*@)?(?:www\.)?([^/:?#]*)')"
    return f"nullif({domain}, '')"


def _counts(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``COUNT_COLUMNS`` and ``n_lines``."""
    tokenized = extend_without_inlining(
        df,
        words=f"regexp_extract_all(text, r'[^{WHITESPACE}]+', 0)",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE r'[^{WHITESPACE}]')",
    )
    return tokenized.selectExpr(
        "* EXCEPT (text, words, lines)",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        f"bigint(regexp_count(text, r'[{SYMBOLS}]')) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"if(size(words) > {WINDOW_WORDS}, {_count_repeated_window_words()}, 0L) AS n_repeat_words",
    )


def _count_repeated_window_words() -> str:
    """Return SQL that counts the ``words`` covered by a repeated window, in O(n log n) time.

    Candidates are found cheaply by sorting longs that pack a window's hash in the high bits and
    its position in the low bits. Only the candidates are then sorted by text, so hash collisions
    cannot change the count.
    """
    window = ", ".join(f"words[at + {n}]" for n in range(WINDOW_WORDS))
    starts = f"sequence(0, size(words) - {WINDOW_WORDS})"
    packed_hashes = f"transform({starts}, at -> shiftleft(xxhash64({window}), 31) | at)"
    candidates = _items_with_duplicate_key(packed_hashes, "shiftright({}, 31)")
    positions = f"transform({candidates}, packed -> int(packed & {2**31 - 1}))"
    window_texts = f"transform({positions}, at -> struct(concat_ws(' ', {window}) AS words, at AS at))"
    repeated_starts = (
        f"sort_array({_items_with_duplicate_key(window_texts, '{}.words')}.at)"
    )
    covered_counts = (
        f"transform(found, (at, i) -> least({WINDOW_WORDS}, get(found, i + 1) - at))"
    )
    return bind_variable(
        "found",
        repeated_starts,
        f"aggregate({covered_counts}, 0L, (total, n) -> total + n)",
    )


def _items_with_duplicate_key(items: str, key_template: str) -> str:
    """Return SQL that filters an array to the items whose key is not unique.

    ``key_template`` is a format string that extracts an item's key, which must also be the
    item's primary sort key.
    """
    current_key, prev_key, next_key = map(
        key_template.format, ("item", "get(sorted, i - 1)", "get(sorted, i + 1)")
    )
    duplicates = f"filter(sorted, (item, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
    return bind_variable("sorted", f"sort_array({items})", duplicates)
