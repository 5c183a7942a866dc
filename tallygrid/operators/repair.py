"""Row repairs with SQL DELETE and UPDATE semantics: a null condition leaves the row unchanged."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallygrid.functions.sql import quoted
from tallygrid.operators.joins import HotKeySample
from tallygrid.operators.quality import flag_orphans


def delete_where(df: DataFrame, condition: str) -> DataFrame:
    """Remove the rows for which the SQL condition is true."""
    return df.filter(f"({condition}) IS NOT TRUE")


def update_where(
    df: DataFrame, condition: str, assignments: Mapping[str, str]
) -> DataFrame:
    """Update columns where the condition is true, evaluating all SQL against the original row."""
    if missing_columns := set(assignments) - set(df.columns):
        raise ValueError(f"cannot update missing columns: {sorted(missing_columns)}")
    return df.selectExpr(
        *(
            (
                f"if({condition}, {assignments[name]}, {quoted(name)}) AS {quoted(name)}"
                if name in assignments
                else quoted(name)
            )
            for name in df.columns
        )
    )


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Remove the rows with a null key."""
    return df.filter(f"{key} IS NOT NULL")


def drop_orphans(
    child: DataFrame, parent: DataFrame, key: str, keys_from: HotKeySample | None = None
) -> DataFrame:
    """Remove the rows for which ``key NOT IN (parent keys)`` is true; see :func:`flag_orphans`."""
    flagged = flag_orphans(child, parent, key, "_orphan", keys_from)
    return delete_where(flagged, "_orphan").drop("_orphan")
