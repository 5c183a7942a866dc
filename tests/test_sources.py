"""Tests for CSV file and line parsing, table folders, the catalog and scratch directories."""

import itertools
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallygrid.operators.loading import LoadedTables
from tallygrid.sources import catalog, csv
from tallygrid.sources.keyed import BucketedTable
from tallygrid.sources.scratch import scratch_folder, get_scratch_dir
from tallygrid.sources.specs import TableSpec
from tallygrid.sources.tables import LazyTables, TableFolder
from tallygrid.transit import queries
from tallygrid.transit.feed import (
    load_csv_folder,
    load_tables,
    load_trips_file,
    validate_gtfs_files,
)
from tallygrid.transit.tables import LINE_SOURCES, TRIPS_FILE_ORDER, read_extracts
from tests.support import assert_rows, create_df, physical_plan, rows

NOTES = TableSpec(
    "notes", {"id": "int", "text": "string", "day": "date"}, required=("id",)
)


def test_parse_lines_casts_values_or_rejects_with_first_error(spark):
    # Synthetic lines, most of them deliberately corrupted.
    cases = {
        '1," a, ""b"" ",20200229': (1, ' a, "b" ', date(2020, 2, 29)),
        '" 2 ","",': (2, "", None),
        "3,,": (3, None, None),
        ",x,": "missing_required",
        ',x,""': "bad_value",
        "1.0,x,": "bad_value",
        "1,x": "malformed",
        "1,x,,": "malformed",
        '1,x"y,': "malformed",
        '1,"x"y,': "malformed",
        '1,x,,"': "malformed",
        None: "malformed",
    }
    numbered_lines = [
        ("f", n, "notes", text) for n, text in enumerate(["0,header,", *cases], start=1)
    ]
    parsed = rows(
        csv.parse_lines(create_df(spark, csv.CSV_LINES.ddl(), numbered_lines), NOTES)
    )
    assert [reason or tuple(values) for *values, _, reason in parsed] == list(
        cases.values()
    )
    assert [tuple(raw) for *_, raw, reason in parsed if reason] == numbered_lines[4:]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "\t",
        "é😀",
        "\ufeff",
        "\0",
        "null",
    ]
    texts = [None, *map("".join, itertools.product(tokens, repeat=3))]
    spec = TableSpec("texts", {"first": "string", "n": "int", "last": "string"})
    df = create_df(
        spark, spec.ddl(), [(text, text and len(text) or None, text) for text in texts]
    )
    column_order = ["last", "n", "first"]
    csv.write_csv(df, str(tmp_path / "csv"), column_order)
    restored_df = csv.read_csv(spark, str(tmp_path / "csv"), spec, column_order)
    assert_rows(restored_df, rows(df))


def test_load_trips_file_reorders_columns_to_table_schema(spark, awkward_dir, folder):
    trips_df = read_extracts(spark, awkward_dir)["trips"]
    csv.write_csv(trips_df, folder.path_of("trips.txt"), TRIPS_FILE_ORDER)
    assert_rows(load_trips_file(folder.path_of("trips.txt"), folder), rows(trips_df))


@pytest.mark.parametrize("record", ["x,a,", ",a,", "1,a", "1,a,,extra"])
def test_strict_read_fails_on_single_bad_record(spark, tmp_path, record):
    path = tmp_path / "notes.csv"
    path.write_text(f"id,text,day\n1,fine,\n{record}\n")
    with pytest.raises(Exception, match="cannot load notes"):
        csv.read_csv(spark, str(path), NOTES).select("text").collect()


@pytest.mark.parametrize(
    "headsigns",
    [['"open', "plain", '"City"', "x"], ['"ab"c'], ['a"b'], ['a"b', "plain", 'c"d']],
)
def test_load_fails_on_malformed_quoting(tmp_path, folder, headsigns):
    # Synthetic records, deliberately corrupted.
    records = (f"r,s,t{n},,{headsign},0\n" for n, headsign in enumerate(headsigns))
    (tmp_path / "trips.txt").write_text("header\n" + "".join(records))
    with pytest.raises(Exception, match="broken quoting"):
        load_trips_file(str(tmp_path / "trips.txt"), folder)
    with pytest.raises(Exception, match="broken quoting"):
        validate_gtfs_files(folder.spark, str(tmp_path))["trips"].count()


def test_unbalanced_header_quote_raises_instead_of_dropping_records(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,te"xt,day\n1,a,\n2,b"c,\n3,d,\n')
    with pytest.raises(Exception, match="broken quoting"):
        csv.read_csv(spark, str(tmp_path / "notes.csv"), NOTES).count()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(
    spark, tmp_path, spark_setting, line_end
):
    texts = [f'{n} "q"' + "\n\n7,x,\r\n" * (n % 4) for n in range(60)] + [
        "line\n" * 200
    ]
    records = (
        f'{n},"{text.replace(chr(34), 2 * chr(34))}",' for n, text in enumerate(texts)
    )
    (tmp_path / "notes.csv").write_bytes(
        line_end.join(['"id","te\nxt",day', *records]).encode()
    )
    spark_setting("spark.sql.files.maxPartitionBytes", "150")
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    notes_df = csv.read_csv(spark, str(tmp_path / "notes.csv"), NOTES)
    assert notes_df.rdd.getNumPartitions() > 10
    assert_rows(notes_df, [(n, text, None) for n, text in enumerate(texts)])


def test_find_rejected_lines_uses_single_scan_for_all_sources(spark, small_dir):
    rejected_df = csv.find_rejected_lines(
        csv.read_lines(spark, small_dir), LINE_SOURCES
    )
    assert physical_plan(rejected_df).count("ReadSchema") == 1


@pytest.fixture
def feed_dir(tmp_path):
    """Write a small synthetic feed with CRLF line endings and a byte-order mark."""
    records = {
        "agency": ["a,Good,url,zone,", "b,One,url,zone,", "b,Other,url,zone,"],
        "calendar": ["s,1,1,1,1,1,0,0,20200101,20201231"] * 2,
        "calendar_dates": ["s,20200101,2", "unknown,20200101,2"],
        "routes": ["ra,a,1,,3,,", "rb,b,2,,3,,", "rc,,3,,3,,", "rd,a,4,,bus,,"],
        "shapes": [],
        "stops": ['1,"Main St\nnorth, bay 2",-37.8,145', "2,No position,,"],
        "trips": ['ra,s,ta,,"Two\nlines",0', "rb,s,tb,,,1"],
        "stop_times": [
            'ta,25:10:00,,1,1,"To\r\ntown",0,0,""',
            'ta,25:10:00,,1,01,"To\r\ntown",0,0,',
            "tb,,,1,1,,,,",
            "ta",
        ],
        "lga": ['1,2,"Shire\nof É",,,,,1.5,'],
        "block_suburbs": ['1,2,"too\nfew"'],
    }
    for name, lines in records.items():
        path = (
            tmp_path / f"{name}.{'csv' if name in ('lga', 'block_suburbs') else 'txt'}"
        )
        path.write_bytes("\r\n".join(["\ufeffheader", *lines, ""]).encode())
    return str(tmp_path)


def test_quoted_newlines_do_not_split_records_in_any_file(feed_dir, folder):
    totals_df = load_csv_folder(feed_dir, folder).filter(
        "multiline_rows > 0 OR rows_loaded = 0"
    )
    assert_rows(
        totals_df,
        [
            ("stops", 2, 1, 1, 20),
            ("trips", 2, 1, 1, 9),
            ("stop_times", 4, 1, 1, 8),
            ("lga", 1, 1, 1, 10),
            ("block_suburbs", 1, 0, 0, 0),
            ("shapes", 0, 0, 0, 0),
        ],
    )
    reopened = LoadedTables(TableFolder(folder.spark, folder.path))
    quarantined_df = reopened.quarantine("block_suburbs").select("raw.malformed_record")
    assert rows(quarantined_df) == [('1,2,"too\nfew"',)]
    assert reopened["shapes"].isEmpty() and "shape_pt_lat" in reopened["shapes"].columns


def test_rejections_cascade_across_feed_files(spark, feed_dir, folder):
    assert_rows(
        load_tables(validate_gtfs_files(spark, feed_dir), folder),
        [
            ("agency", 3, 0, 2, 0, 1),
            ("calendar", 2, 0, 1, 0, 1),
            ("calendar_dates", 2, 0, 0, 1, 1),
            ("routes", 4, 1, 0, 1, 2),
            ("shapes", 0, 0, 0, 0, 0),
            ("stops", 2, 1, 0, 0, 1),
            ("trips", 2, 0, 0, 1, 1),
            ("stop_times", 4, 1, 1, 1, 1),
        ],
    )
    loaded = LoadedTables(folder)
    assert rows(loaded["trips"]) == [("ta", "ra", "s", "Two\nlines", 0, None)]
    assert rows(loaded["stops"]) == [("1", "Main St\nnorth, bay 2", -37.8, 145.0)]
    expected_stop_time = ("ta", "25:10:00", None, "1", 1, "To\r\ntown", 0, 0, None)
    assert rows(loaded["stop_times"]) == [expected_stop_time]
    reasons_df = loaded.quarantine("stop_times").select("reason")
    assert_rows(reasons_df, zip(["malformed", "repeated_row", "unknown_trip_id"]))


def test_table_folder_overwrites_tables_and_hides_uncommitted_ones(spark, folder):
    folder.write_all({"a": spark.range(3), "b": spark.range(1)})
    folder.write("a", spark.range(2))
    Path(folder.path_of("b/_SUCCESS")).unlink()
    reopened = TableFolder(spark, folder.path)
    assert {name: df.count() for name, df in reopened.items()} == {"a": 2}
    with pytest.raises(KeyError, match="no finished table"):
        reopened["b"]


def test_key_lookup_prunes_other_buckets(spark, folder):
    table = BucketedTable(folder, "by_key", "key", buckets=8)
    table.replace(create_df(spark, "key string, n bigint", [("old", 0)]))
    table.replace(spark.range(200).selectExpr("string(id % 100) AS key", "id AS n"))
    key_buckets = {
        bucket
        for (bucket,) in rows(folder["by_key"].filter("key = '7'").select("bucket"))
    }
    for bucket in set(range(8)) - key_buckets:
        for file in Path(folder.path_of(f"by_key/bucket={bucket}")).glob("*.parquet"):
            file.write_text("unreadable")
    assert_rows(table.read(["7", "7"]), [("7", 7), ("7", 107)])
    assert table.read([]).isEmpty()


def test_write_refuses_to_overwrite_non_table_directory(spark, folder):
    notes_path = Path(folder.path_of("sales/notes.txt"))
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError):
        folder.write("sales", spark.range(1))
    assert notes_path.exists()


def test_lazy_tables_are_built_once_on_first_access():
    built = []
    tables = LazyTables(a=lambda: built.append("a"), b=lambda: built.append("b")) | {
        "c": None
    }
    assert list(tables) == ["a", "b", "c"] and "b" in tables
    assert tables["a"] is tables["a"]
    assert built == ["a"]


def test_schema_row_counts_discovers_and_counts_tables(spark, tmp_path):
    spark.range(1).createOrReplaceTempView("a_view")
    pairs_df = create_df(spark, "a int, b string", [(1, "x"), (None, None)])
    for _ in range(2):
        tables = {"Pairs": pairs_df, "none": pairs_df.limit(0)}
        catalog.save_tables(spark, "counted", tables, str(tmp_path))
    expected = [("counted", "none", 0), ("counted", "pairs", 2)]
    assert rows(catalog.schema_row_counts(spark, "counted")) == expected

    catalog.overwrite_table(
        create_df(spark, "b string, a int", [("y", 2)]), "counted.pairs"
    )
    assert rows(spark.table("counted.pairs")) == [(2, "y")]


def test_schema_row_counts_match_extracts(spark, small_dir):
    expected = sorted(
        (name, df.count()) for name, df in read_extracts(spark, small_dir).items()
    )
    assert (
        rows(queries.schema_row_counts(spark, small_dir).drop("table_schema"))
        == expected
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (scratch_folder(spark, "job").path for _ in range(2))
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
