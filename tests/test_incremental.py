"""Test that batch merges and streams never lose or duplicate rows on replay, restart or crash."""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallygrid.operators.frames import add_up, aggregate
from tallygrid.sources import batched
from tallygrid.sources.batched import AppendOnlyTable, UpsertTable
from tallygrid.sources.specs import TableSpec
from tallygrid.streaming import warehouse as streams
from tallygrid.streaming.job import read_parquet_stream
from tallygrid.streaming.transit import StopRouteStream
from tallygrid.transit import sql as transit_sql
from tallygrid.transit.tables import STOP_TIMES_RAW, read_extracts
from tallygrid.warehouse import sql
from tallygrid.warehouse.cleaning import clean_sources
from tallygrid.warehouse.incremental import CurrentSales, HireFact
from tallygrid.warehouse.sources import HIRE, SALES, read_sources
from tallygrid.warehouse.star import build_grain_lookups
from tests.support import assert_matches_sql, assert_rows, create_df, sql_rows

COUNTS = TableSpec("counts", {"key": "int", "n": "bigint"}, key=("key",))


@pytest.fixture
def counts(spark, folder):
    table = UpsertTable(folder, COUNTS, "key DIV 10", partial(add_up, COUNTS))
    assert table.read().isEmpty()
    table.merge(1, create_df(spark, COUNTS.ddl(), [(1, 1), (15, 1), (None, None)]))
    return table


def test_merge_rewrites_only_affected_partitions(spark, folder, counts):
    unaffected_partition = Path(folder.path_of("counts/part=1"))
    files_before = sorted(unaffected_partition.iterdir())
    for batch_id, data in [(2, [(1, 2), (None, 5), (25, 1)]), (2, [(1, 100)]), (3, [])]:
        counts.merge(batch_id, create_df(spark, COUNTS.ddl(), data))
    assert_rows(counts.read(), [(1, 3), (15, 1), (25, 1), (None, 5)])
    assert sorted(unaffected_partition.iterdir()) == files_before


def test_failed_merge_leaves_table_unchanged_and_retry_applies_once(
    spark, counts, monkeypatch
):
    def failing_commit(*_):
        raise OSError("power cut")

    batch_df = create_df(spark, COUNTS.ddl(), [(1, 10), (31, 1)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "_commit", failing_commit)
        counts.merge(2, batch_df)
    assert_rows(counts.read(), [(1, 1), (15, 1), (None, None)])
    counts.merge(2, batch_df)
    assert_rows(counts.read(), [(1, 11), (15, 1), (31, 1), (None, None)])


def test_merge_into_large_partition_combines_only_matching_keys(
    spark, folder, no_broadcasts
):
    combined_row_counts = []

    def combine(df):
        combined_row_counts.append(df.count())
        return add_up(COUNTS, df)

    table = UpsertTable(folder, COUNTS, "0", combine)
    table.merge(1, spark.range(5_000).selectExpr("nullif(id, 9) AS key", "1 AS n"))
    table.merge(2, create_df(spark, COUNTS.ddl(), [(3, 1), (None, 1), (-1, 2)]))
    assert combined_row_counts == [5_000, 5]
    assert_rows(table.read().groupBy("n").count(), [(1, 4_998), (2, 3)])


def test_shuffled_rows_per_batch_do_not_grow_with_history(spark, folder, monkeypatch):
    shuffled_row_counts = []

    def aggregate_spy(df, *args, **measures):
        shuffled_row_counts.append(df.count())
        return aggregate(df, *args, **measures)

    monkeypatch.setattr(batched, "aggregate", aggregate_spy)
    table = AppendOnlyTable(folder, COUNTS)
    for batch_id in range(10):
        batch_df = spark.range(1_000).selectExpr(
            "int(id) AS key", f"if(id < 5, 0L, {batch_id}) AS n"
        )
        table.write_unseen(batch_id, batch_df, in_order_of="key")
    assert shuffled_row_counts == [1_000] + [1_005] * 9
    assert table.read().count() == 5 + 10 * 995


def test_incremental_hire_fact_matches_full_rebuild(spark, awkward_dir, folder):
    raw_tables = read_sources(spark, awkward_dir)
    fact = HireFact(folder, build_grain_lookups(clean_sources(raw_tables)))
    for batch_id in (0, 1, 0):
        fact.merge(
            batch_id, raw_tables["hire"].filter(f"day(recorded_at) % 2 = {batch_id}")
        )
    assert_matches_sql(fact.table.read().drop("last_batch"), sql.FACT_HIRE, awkward_dir)
    grain_cols = "month_id, company_branch, category_id, customer_type_id"
    last_batch_sql = (
        f"SELECT {grain_cols}, max(day(recorded_at) % 2) FROM placed_hire GROUP BY ALL"
    )
    expected = sql_rows(sql.WITH_WAREHOUSE + last_batch_sql, awkward_dir)
    assert_rows(
        fact.table.read().select(*grain_cols.split(", "), "last_batch"), expected
    )


def test_upsert_keeps_latest_sale_regardless_of_batch_order(spark, awkward_dir, folder):
    sales_df = read_sources(spark, awkward_dir)["sales"]
    current_sales = CurrentSales(folder, ids_per_run=250)
    for batch_id in (1, 0, 1):
        current_sales.merge(
            batch_id, sales_df.filter(f"int(year(recorded_at) >= 2020) = {batch_id}")
        )
    assert_rows(current_sales.table.read(), sql_rows(sql.CURRENT_SALES, awkward_dir))
    assert (
        current_sales.quarantine.read().count()
        == sales_df.filter("sales_id IS NULL").count()
        > 0
    )


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path):
    """Return a factory that streams a table as two files.

    Sorted rows are split round-robin so that adjacent duplicates arrive in different micro-batches.
    """

    def create_stream(name: str, spec: TableSpec):
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        table = table.sort_by([(column, "ascending") for column in table.column_names])
        (tmp_path / name).mkdir()
        for file_index in (0, 1):
            file_rows = table.take(pa.array(range(file_index, len(table), 2)))
            pq.write_table(file_rows, tmp_path / name / f"{file_index}.parquet")
        return read_parquet_stream(spark, str(tmp_path / name), spec, files_per_batch=1)

    return create_stream


def run_with_crash_and_restart(job_factory, stream_df):
    """Crash a job after it writes its second batch, then resume with a new job and return it."""
    failing_job = job_factory()
    apply_batch = failing_job.apply_batch

    def apply_batch_then_fail(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("power cut")

    failing_job.apply_batch = apply_batch_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up(stream_df)
    restarted_job = job_factory()
    restarted_job.catch_up(stream_df)
    return restarted_job


@pytest.fixture
def clean(spark, awkward_dir):
    return clean_sources(read_sources(spark, awkward_dir))


def test_streaming_sales_fact_matches_batch_result(
    awkward_dir, folder, clean, arrivals
):
    job_factory = partial(streams.SalesFactStream, folder, clean)
    job = run_with_crash_and_restart(job_factory, arrivals("equipment_sales", SALES))
    assert_matches_sql(job.result(), sql.FACT_SALES, awkward_dir)


def test_each_streamed_hire_is_routed_to_exactly_one_output(
    awkward_dir, folder, clean, arrivals
):
    job_factory = partial(streams.HireCleaningStream, folder, clean)
    job = run_with_crash_and_restart(job_factory, arrivals("equipment_hires", HIRE))
    assert_matches_sql(job.result(), sql.HIRE_OUTCOMES, awkward_dir)
    cleaned_df = job.cleaned.read().select(*HIRE.columns).drop("recorded_at")
    assert_matches_sql(cleaned_df, sql.CLEAN_HIRES, awkward_dir)


def test_daily_revenue_deduplicates_resent_rows(awkward_dir, folder, clean, arrivals):
    sales_df = arrivals("equipment_sales", SALES)
    hires_df = arrivals("equipment_hires", HIRE)
    stream_df = streams.union_sales_and_hires(sales_df, hires_df)
    job = run_with_crash_and_restart(
        partial(streams.DailyRevenueStream, folder, clean), stream_df
    )
    assert_matches_sql(job.result(), sql.DAILY_REVENUE, awkward_dir)


def test_streamed_stop_times_are_counted_exactly_once(
    spark, awkward_dir, folder, arrivals
):
    extracts = read_extracts(spark, awkward_dir)
    stream_df = arrivals("stop_times_raw", STOP_TIMES_RAW)
    job = run_with_crash_and_restart(
        partial(StopRouteStream, folder, extracts), stream_df
    )
    assert_matches_sql(job.result(), transit_sql.STOP_ROUTE_CALLS, awkward_dir)
    valid_count = len(sql_rows(transit_sql.TYPED_STOP_TIMES, awkward_dir))
    assert (
        job.quarantine.read().count()
        == extracts["stop_times_raw"].count() - valid_count
    )
