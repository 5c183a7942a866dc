"""DuckDB reference SQL for the corpus queries that allow it, used by tests to verify the jobs."""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id) = 1 AS kept, sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[[:space:]]+', ' ', 'g') AS spaced
      FROM documents)
WINDOW copies AS (PARTITION BY spaced)"""

DOCUMENT_RULE_COUNTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^[:space:]]+') AS words,
           [line FOR line IN split(body, chr(10)) IF regexp_matches(line, '[^[:space:]]')] AS lines
    FROM documents
),
repeated_windows AS (
    FROM (SELECT n, unnest(range(1, len(words) - 3)) AS first_word,
                 unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS five_words
          FROM texts)
    QUALIFY count(*) OVER (PARTITION BY n, five_words) > 1
),
repeats AS (
    SELECT n, count(DISTINCT first_word + step) AS covered
    FROM repeated_windows, range(5) steps(step) GROUP BY n
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[[:space:]]', '', 'g')) AS word_chars,
       length(body) - length(translate(body, '#*$%&|<>', '')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 5 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN repeats USING (n)"""
