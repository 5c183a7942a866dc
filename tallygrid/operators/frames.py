"""General-purpose DataFrame transformation helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions.sql import LiteralValue, literal
from tallygrid.sources.specs import TableSpec


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates; with no keys, return exactly one row."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def add_up(spec: TableSpec, rows: DataFrame, **other_aggregates: str) -> DataFrame:
    """Group by the table key and sum every non-key column not listed in ``other_aggregates``."""
    sums = {
        name: f"cast(sum({name}) AS {data_type})"
        for name, data_type in spec.columns.items()
        if name not in spec.key
    }
    return aggregate(rows, spec.key, **(sums | other_aggregates))


def extend(df: DataFrame, /, **columns: str) -> DataFrame:
    """Append named SQL expressions as new columns."""
    return df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in columns.items()))


def extend_without_inlining(df: DataFrame, /, **columns: str) -> DataFrame:
    """Append columns like :func:`extend`, but evaluate each expensive expression only once.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    cannot inline generator output, so the expressions are wrapped in a single-row generator.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in columns.items())
    return (
        df.selectExpr("*", f"inline(array(named_struct({fields})))") if columns else df
    )


def unpack(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct, evaluating it once as in :func:`extend_without_inlining`."""
    return df.select("*", F.inline(F.array(struct)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each one's name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    )


def literal_table(
    spark: SparkSession,
    columns: Mapping[str, str],
    rows: Sequence[Sequence[LiteralValue]],
) -> DataFrame:
    """Build a small inline table from constant rows; ``columns`` maps names to SQL types."""
    casts = (
        f"cast(col{i} AS {data_type}) AS {name}"
        for i, (name, data_type) in enumerate(columns.items(), 1)
    )
    values = (
        f"({', '.join(map(literal, row))})" for row in rows or [[None] * len(columns)]
    )
    values_clause = f"VALUES {', '.join(values)}"
    return spark.sql(
        f"SELECT {', '.join(casts)} FROM {values_clause} WHERE {bool(rows)}"
    )
