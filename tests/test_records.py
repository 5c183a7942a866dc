"""Test that records spanning file splits are read intact, in as few passes as possible."""

import random

import pytest

from tallygrid.functions.records import MAX_BOUNDARY_BYTES
from tallygrid.sources.records import read_records
from tests.support import assert_rows, physical_plan


def read_records_sequentially(content: bytes) -> list[tuple[bytes, bool]]:
    """Parse file content line by line and return (record, is_header) pairs."""
    records, in_quotes = [], False
    for line in content.removesuffix(b"\n").split(b"\n") if content else []:
        records.append(records.pop() + b"\n" + line if in_quotes else line)
        in_quotes = records[-1].count(b'"') % 2 == 1
    return [(record.removesuffix(b"\r"), i == 0) for i, record in enumerate(records)]


def assert_records(actual_df, *contents: bytes) -> None:
    expected = [
        record for content in contents for record in read_records_sequentially(content)
    ]
    assert_rows(actual_df.selectExpr("binary(record)", "is_header"), expected)


def test_unsplit_files_skip_first_pass(spark, tmp_path):
    content = b'id,text\n1,"two\nlines"\n'
    for name in "ab":
        (tmp_path / name).write_bytes(content)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    listener_bus = spark._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    job_ids_before = set(get_job_ids())
    records_df = read_records(spark, str(tmp_path))
    listener_bus.waitUntilEmpty()
    assert set(get_job_ids()) <= job_ids_before
    assert_records(records_df, content, content)


@pytest.mark.parametrize(
    ("width", "later_passes"), [(20, 1), (2 * MAX_BOUNDARY_BYTES, 2)]
)
def test_only_oversized_records_spanning_splits_require_third_pass(
    spark, tmp_path, spark_setting, width, later_passes
):
    content = b"id,text\n" + (b'1,"' + (b"x" * width + b"\n") * 5 + b'"\n') * 3
    (tmp_path / "notes.csv").write_bytes(content)
    spark_setting("spark.sql.files.maxPartitionBytes", str(2 * width))
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    records_df = read_records(spark, str(tmp_path))
    assert physical_plan(records_df).count(") MapInArrow") == later_passes
    assert_records(records_df, content)


@pytest.mark.parametrize(("split_bytes", "batch_rows"), [(9, 100), (40, 1), (70, 3)])
def test_read_records_matches_sequential_reader_on_arbitrary_bytes(
    spark, tmp_path, spark_setting, split_bytes, batch_rows
):
    # Synthetic, deliberately malformed files: unbalanced quotes, blank lines and invalid UTF-8.
    rng = random.Random(split_bytes)
    tokens = [b'"', b"\n", b"\n", b"\r\n", b",", b"a", b"\xff,"]
    contents = [b"".join(rng.choices(tokens, k=3 * split_bytes)) for _ in range(12)]
    contents += [
        b"",
        b"\n",
        b'"a long first\nheader"\n,\n,\n',
        b'h\n"never\n' + b"closed\n" * 20,
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content)
    spark_setting("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark_setting("spark.sql.files.openCostInBytes", "0")
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    assert_records(read_records(spark, str(tmp_path)), *contents)


def test_both_passes_use_same_splits_when_split_size_changes(
    spark, tmp_path, spark_setting
):
    content = b"id,text\n" + b'1,"a\nb\nc\nd"\n' * 20
    (tmp_path / "notes.csv").write_bytes(content)
    spark_setting("spark.sql.files.maxPartitionBytes", "50")
    records_df = read_records(spark, str(tmp_path))
    for split_size in ("70", "1m"):
        spark_setting("spark.sql.files.maxPartitionBytes", split_size)
        assert_records(records_df, content)
