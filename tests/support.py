"""Test helpers for building small DataFrames and comparing results with expected rows or DuckDB."""

import bisect
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, ddl: str, data: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame with known size statistics, as a file source would have."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema), StructType.fromDDL(ddl)
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame, including operator details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
    tolerance: float = 1e-7,
) -> None:
    """Assert rows match, as multisets unless ``ordered``, with floats compared within ``tolerance``."""
    left = (
        rows(actual)
        if isinstance(actual, DataFrame)
        else [tuple(row) for row in actual]
    )
    right = [tuple(row) for row in expected]
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for position, (actual_row, expected_row) in enumerate(zip(left, right)):
        matches = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            matches
        ), f"row {position} of {len(left)} and {len(right)}: {actual_row} is not {expected_row}"
    assert len(left) == len(
        right
    ), f"extra {left[len(right) :][:3]}, lost {right[len(left) :][:3]}"


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_percentiles(actual, groups: dict) -> None:
    """Assert each percentile value occurs in its group and has a rank error of at most 1%."""
    assert {key for key, *_ in actual} == set(groups)
    for key, pct, count, value in actual:
        values = sorted(groups[key])
        min_rank = bisect.bisect_left(values, value) + 1
        max_rank = bisect.bisect_right(values, value)
        assert count == len(values) and min_rank <= max_rank
        assert (
            min_rank - 0.01 * count - 1
            <= count * pct / 100
            <= max_rank + 0.01 * count + 1
        )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as a list of tuples."""
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert column names, types and rows match DuckDB, in order if the query ends with ORDER BY.

    The plan must also be free of Cartesian products, nested loop joins and row-at-a-time Python UDFs.
    """
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(df)
    )
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    last_line = sql.splitlines()[-1]
    assert_rows(
        _to_tuples(actual), _to_tuples(expected), ordered="ORDER BY" in last_line
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        round(value, 5) for value in row if isinstance(value, float) and value == value
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance)
    return a == b
