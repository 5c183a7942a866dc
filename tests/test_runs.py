"""Tests for stopping and resuming staged runs, and for the CLI that drives them."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallygrid.cli import QUERIES, main
from tallygrid.operators.loading import get_accepted_rows
from tallygrid.plans.stages import Stage, run_stages
from tallygrid.sources import files
from tallygrid.sources.catalog import save_tables
from tallygrid.sources.csv import write_csv
from tallygrid.transit.feed import screen_extracts
from tallygrid.transit.sql import SUBURB_SCORES_AFTER_LOAD, WITH_LOADED_STUDY
from tallygrid.transit.tables import FEED_SPECS, LOAD_SPECS, TRIPS_FILE_ORDER
from tallygrid.warehouse.sources import read_sources
from tallygrid.warehouse.sql import CLEAN_HIRES, DUPLICATE_KEYS, MISSING_VALUES
from tests.support import assert_matches_sql, assert_rows, sql_rows


def finish_table(folder) -> None:
    files.touch(folder.spark, folder.path_of("table/_SUCCESS"))


def die(folder) -> None:
    raise OSError("power cut")


def read_stored_tables(output_dir: Path) -> dict[str, list[tuple]]:
    """Return the rows of every committed table under a directory, keyed by relative path."""
    table_dirs = (marker.parent for marker in output_dir.rglob("_SUCCESS"))
    return {
        str(path.relative_to(output_dir)): [
            tuple(r.values()) for r in pq.read_table(path).to_pylist()
        ]
        for path in table_dirs
    }


def assert_same_tables(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    for name, table in actual.items():
        assert_rows(table, expected[name])


STAGES = [Stage(name, ["table"], finish_table) for name in "abc"]


def test_stopped_run_resumes_and_completed_run_restarts(folder):
    assert run_stages(STAGES, folder, "same", stop_after="a") == ["a"]
    assert run_stages(STAGES, folder, "same", stop_after="a") == []
    assert run_stages(STAGES, folder, "same") == ["b", "c"]
    assert run_stages(STAGES, folder, "same") == ["a", "b", "c"]


def test_failed_stage_reruns_despite_stale_output(folder):
    run_stages(STAGES, folder, "same")
    with pytest.raises(OSError):
        run_stages([STAGES[0], Stage("b", ["table"], die), STAGES[2]], folder, "same")
    assert run_stages(STAGES, folder, "same") == ["b", "c"]


def test_missing_success_marker_reruns_stage_and_downstream_stages(folder):
    run_stages(STAGES, folder, "same", stop_after="b")
    Path(folder.path_of("a/table/_SUCCESS")).unlink()
    assert run_stages(STAGES, folder, "same") == ["a", "b", "c"]


@pytest.mark.parametrize(("settings", "resume"), [("other", True), ("same", False)])
def test_changed_settings_or_restart_reruns_all_stages(folder, settings, resume):
    run_stages(STAGES, folder, "same", stop_after="b")
    assert run_stages(STAGES, folder, settings, resume=resume) == ["a", "b", "c"]


def test_unknown_stage_raises(folder):
    with pytest.raises(ValueError, match="a, b, c"):
        run_stages(STAGES, folder, "same", stop_after="z")


def test_warehouse_command_resumes_and_is_idempotent(
    spark, small_dir, tmp_path, capsys
):
    main(["warehouse", small_dir, str(tmp_path), "--stop-after", "clean"])
    clean_files = sorted(tmp_path.glob("clean/**/*.parquet"))
    assert clean_files and not (tmp_path / "star").exists()
    main(["warehouse", small_dir, str(tmp_path)])
    assert sorted(tmp_path.glob("clean/**/*.parquet")) == clean_files
    assert "Summer" in capsys.readouterr().out

    first_run = read_stored_tables(tmp_path)
    audits = {"duplicate_keys": DUPLICATE_KEYS, "missing_values": MISSING_VALUES}
    for audit, statement in audits.items():
        assert_rows(first_run[f"clean/audit/{audit}"], sql_rows(statement, small_dir))
    null_id_sales = sql_rows("FROM equipment_sales WHERE sales_id IS NULL", small_dir)
    assert_rows(first_run["clean/audit/sales_without_sales_id"], null_id_sales)
    main(["warehouse", small_dir, str(tmp_path)])
    assert sorted(tmp_path.glob("clean/**/*.parquet")) != clean_files
    assert_same_tables(read_stored_tables(tmp_path), first_run)

    main(["ask", str(tmp_path), "sales_by_scale_in_season", "Winter"])
    assert "HIGH" in capsys.readouterr().out


def test_query_command_writes_result(spark, small_dir, folder):
    main(["query", "clean_customers", small_dir, "--output", folder.path])
    assert (
        folder["clean_customers"].count()
        == QUERIES["clean_customers"](spark, small_dir).count()
    )


def test_warehouse_command_reads_from_catalog_schema(
    spark, small_dir, tmp_path, folder
):
    save_tables(
        spark, "operations", read_sources(spark, small_dir), str(tmp_path / "schema")
    )
    main(["warehouse", "operations", folder.path, "--schema", "--stop-after", "clean"])
    hires_df = folder.subfolder("clean")["hire"].drop("recorded_at")
    assert_matches_sql(hires_df, CLEAN_HIRES, small_dir)


def test_transit_command_reads_csv_and_is_idempotent(
    spark, small_dir, tmp_path, folder
):
    for name, validated_df in screen_extracts(spark, small_dir).items():
        df = get_accepted_rows(validated_df, LOAD_SPECS[name])
        date_cols = {
            c: F.date_format(c, "yyyyMMdd") for c, dtype in df.dtypes if dtype == "date"
        }
        path = tmp_path / f"{name}.{'txt' if name in FEED_SPECS else 'csv'}"
        column_order = TRIPS_FILE_ORDER if name == "trips" else None
        write_csv(df.withColumns(date_cols), str(path), column_order)
    main(["transit", str(tmp_path), folder.path, "--csv"])
    scores_df = folder.subfolder("access/reports")["suburb_scores"]
    assert_matches_sql(scores_df, SUBURB_SCORES_AFTER_LOAD, small_dir)

    first_run = read_stored_tables(Path(folder.path))
    clip_counts_sql = f"""{WITH_LOADED_STUDY} SELECT 'after_clip', count(*) FROM bus_stops
        UNION ALL SELECT 'before_clip', count(*) FROM served WHERE route_type = 3"""
    assert_rows(first_run["region/clip_counts"], sql_rows(clip_counts_sql, small_dir))
    main(["transit", str(tmp_path), folder.path, "--csv"])
    assert_same_tables(read_stored_tables(Path(folder.path)), first_run)

    main(
        [
            "map-window",
            folder.path,
            str(tmp_path / "window"),
            "-180",
            "-90",
            "180",
            "90",
        ]
    )
    assert_rows(
        read_stored_tables(tmp_path / "window")["stops"], first_run["region/stops"]
    )
