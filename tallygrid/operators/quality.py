"""Data quality checks that find or count suspicious rows without modifying the data."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.sql import LiteralValue, any_of, literal, is_in, quoted
from tallygrid.operators.frames import (
    aggregate,
    extend,
    literal_table,
    union_with_labels,
    union_all,
)
from tallygrid.operators.joins import HotKeySample, lookup_join, hint_shuffle_if_large
from tallygrid.sources.tables import Tables


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each distinct combination of ``columns``, including nulls."""
    return aggregate(df, columns, row_count="count(*)")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row, each with its ``row_count``."""
    return value_counts(df, key).filter("row_count > 1")


def find_nulls(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(f"{column} IS NULL")


def find_values(
    df: DataFrame, column: str, values: Iterable[LiteralValue]
) -> DataFrame:
    """Return the rows where ``column`` is in ``values``, e.g. watchlist IDs or placeholder text."""
    return df.filter(is_in(column, values))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``null_rows`` and ``total_rows`` for each ``column_name``, using a single scan."""
    count_exprs = ", ".join(
        f"{literal(name)}, count_if({name} IS NULL), count(*)" for name in columns
    )
    return df.selectExpr(
        f"stack({len(columns)}, {count_exprs}) AS (column_name, null_rows, total_rows)"
    )


def count_children(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Return each distinct parent key with the number of ``child_rows`` that reference it."""
    child_counts = (
        parent.select(key).distinct().join(value_counts(child, [key]), key, "left")
    )
    return child_counts.selectExpr(key, "coalesce(row_count, 0) AS child_rows")


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null.

    ``distinct_rows < row_count`` indicates exact duplicates, and ``distinct_rows > 1`` indicates
    conflicting rows.
    """
    row_counts = value_counts(df, df.columns)
    key_counts = aggregate(
        row_counts, key, row_count="sum(row_count)", distinct_rows="count(*)"
    )
    return key_counts.filter(
        any_of(["row_count > 1", *(f"{column} IS NULL" for column in key)])
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return each non-null ``missing_key`` not in the parent, with its number of ``child_rows``.

    The child is aggregated by key first, so its hot keys do not skew the join.
    """
    child_counts = value_counts(child.filter(f"{key} IS NOT NULL"), [key])
    missing_keys = child_counts.join(
        hint_shuffle_if_large(parent.select(key).distinct()), key, "left_anti"
    )
    return missing_keys.toDF("missing_key", "child_rows")


def flag_matched_keys(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    flag_col: str,
    keys_from: HotKeySample | None = None,
) -> DataFrame:
    """Add ``flag_col``, which is true if the row's key exists in the parent and null otherwise."""
    parent_keys = extend(parent.select(key).distinct(), **{flag_col: "true"})
    return lookup_join(child, parent_keys, [key], "left", keys_from)


def flag_orphans(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    flag_col: str,
    keys_from: HotKeySample | None = None,
) -> DataFrame:
    """Add ``flag_col`` with the result of ``key NOT IN (parent keys)`` in three-valued logic.

    The flag is true for every row if the parent is empty. Otherwise it is null (unknown) for a null
    key, or for an unmatched key when the parent contains a null. Spark's built-in ``NOT IN`` always
    broadcasts the parent; this works for a parent of any size.
    """
    is_orphan = f"""CASE WHEN _null_parent IS NULL THEN true
                      WHEN _known THEN false
                      WHEN {key} IS NOT NULL AND NOT _null_parent THEN true END"""
    return _join_parent_keys(child, parent, key, keys_from).selectExpr(
        *map(quoted, child.columns), f"{is_orphan} AS {flag_col}"
    )


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null key is not in the parent, or all rows if it is empty.

    ``masked`` is true if the parent contains a null key, which makes ``NOT IN`` miss these rows.
    """
    return (
        _join_parent_keys(child, parent, key)
        .filter(f"_known IS NULL AND ({key} IS NOT NULL OR _null_parent IS NULL)")
        .selectExpr(*map(quoted, child.columns), "_null_parent IS TRUE AS masked")
    )


def _join_parent_keys(
    child: DataFrame, parent: DataFrame, key: str, keys_from: HotKeySample | None = None
) -> DataFrame:
    """Add the ``_known`` and ``_null_parent`` flags; the latter is null if the parent is empty."""
    parent_has_null = parent.selectExpr(f"bool_or({key} IS NULL)").scalar()
    flagged = flag_matched_keys(child, parent, key, "_known", keys_from)
    return flagged.withColumn("_null_parent", parent_has_null)


def compute_control_counts(
    spark: SparkSession, inputs: Sequence[tuple[str, DataFrame, Mapping[str, str]]]
) -> DataFrame:
    """Compute control counts across multiple tables with a single small shuffle.

    Each input is a table name, a DataFrame, and a mapping of counter names to per-row increments
    in SQL. The result has one row per ``table_name`` with every counter, defaulting to 0.
    """
    counters = list(
        dict.fromkeys(counter for _, _, increments in inputs for counter in increments)
    )
    table_names = literal_table(
        spark, {"table_name": "string"}, [[name] for name, _, _ in inputs]
    )
    increment_dfs = [
        df.selectExpr(
            f"{literal(name)} AS table_name",
            *(
                f"bigint({increments.get(counter, 0)}) AS {counter}"
                for counter in counters
            ),
        )
        for name, df, increments in inputs
    ]
    totals = {counter: f"coalesce(sum({counter}), 0)" for counter in counters}
    return aggregate(union_all([*increment_dfs, table_names]), ["table_name"], **totals)


def table_row_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the exact ``row_count`` for each ``table_name``."""
    if not tables:
        return literal_table(spark, {"table_name": "string", "row_count": "bigint"}, [])
    return compute_control_counts(
        spark, [(name, df, {"row_count": "1"}) for name, df in tables.items()]
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return each column's position, type, null count and max byte length, one scan per table."""
    profiles = {name: _profile_table(df) for name, df in tables.items()}
    return union_with_labels(profiles, "table_name").orderBy(
        "table_name", "column_position"
    )


def _profile_table(df: DataFrame) -> DataFrame:
    column_stats = []
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        max_bytes = (
            f"max(octet_length({quoted(name)}))"
            if data_type == "string"
            else "int(NULL)"
        )
        column_stats.append(
            f"""struct({literal(name)} AS column_name, {position} AS column_position,
                       {literal(data_type)} AS data_type,
                       count_if({quoted(name)} IS NULL) AS null_rows, {max_bytes} AS max_bytes)"""
        )
    return df.selectExpr(f"inline(array({', '.join(column_stats)}))")
