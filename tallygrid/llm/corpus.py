"""Shared DataFrame helpers for document keys and skew-safe grouping."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.operators.frames import aggregate, extend

# Word separator characters, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

# Replaces null with an empty string, and invalid UTF-8 bytes with replacement characters.
VALID_TEXT = "make_valid_utf8(coalesce(text, ''))"

# Composite key that distinguishes documents even when ids are null or duplicated. It sorts by id,
# nulls last. The cast matches the type it has after a round trip through Python or a file, so a
# join on this key needs no implicit cast and can reuse an earlier shuffle.
DOC_KEY_TYPE = "struct<anonymous: boolean, id: bigint, text_hash: bigint>"
DOC_KEY = f"""cast(
    struct(doc_id IS NULL, coalesce(doc_id, 0), xxhash64(coalesce(text, ''))) AS {DOC_KEY_TYPE})"""


def doc_id_from_key(key: str) -> str:
    """Return SQL that extracts the ``doc_id`` from a ``DOC_KEY``."""
    return f"if({key}.anonymous, NULL, {key}.id)"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null, valid UTF-8 ``text``."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{VALID_TEXT} AS text")


def bind_variable(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    Otherwise Spark may inline an expensive expression into a lambda and evaluate it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, total_work: int, per_task: int) -> int:
    """Return a task count targeting ``per_task`` work per task, or less if cores would be idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(total_work / per_task),
        min(cores, math.ceil(16 * total_work / per_task)),
    )


def salt_expr(df: DataFrame, value: str) -> str:
    """Return SQL for a salt that spreads rows across all shuffle partitions.

    The salt is deterministic, so it is stable across task retries.
    """
    return f"int(pmod(xxhash64({value}), {get_shuffle_partitions(df)}))"


class SaltedGroups:
    """Aggregates potentially skewed groups and joins the results back to their rows using salts.

    The aggregation collects the salts present in each group, and the group's result is replicated
    only to those salts. A hot key is therefore spread across all tasks, a single-row group is not
    replicated, and no sampling is needed to detect skew.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], spread_by: str) -> None:
        self._rows = rows.withColumn("_salt", F.expr(salt_expr(rows, spread_by)))
        self._keys = list(keys)

    def totals(self, **measures: str) -> DataFrame:
        """Return one row per group, with the named SQL aggregates and ``_salts`` for :meth:`join`."""
        return aggregate(
            self._rows, self._keys, _salts="collect_set(_salt)", **measures
        )

    def join(self, totals: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows, including ``_salt``, to the optionally filtered :meth:`totals`."""
        replicated = extend(totals, _salt="explode(_salts)").drop("_salts")
        return self._rows.join(
            hint_shuffle_join(replicated), [*self._keys, "_salt"], how
        )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so a side that grows with the corpus is never auto-broadcast."""
    return df.hint("merge")


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``DOC_KEY`` in the single column of ``keys``.

    Rows with the same id and text are deduplicated, using the other columns as a tiebreaker.
    Duplicates are reduced map-side before the shuffle, which the join then reuses.
    """
    key_col = unique_column_name(docs, "doc")
    row_num_col = unique_column_name(docs, "place")
    tiebreak_cols = (
        quoted_column(name) for name in docs.columns if name.lower() != "text"
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.isnull("text"), F.to_json(F.struct(*tiebreak_cols))
    )
    ranked = docs.withColumn(key_col, F.expr(DOC_KEY)).withColumn(
        row_num_col, F.row_number().over(dedup_window)
    )
    matched = ranked.filter(f"{row_num_col} = 1").join(
        hint_shuffle_join(keys.toDF(key_col)), key_col, "left_semi"
    )
    return matched.drop(key_col, row_num_col)
