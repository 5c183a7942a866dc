"""Synthetic edge-case rows to append to the test input tables."""

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DAY = date(2020, 1, 15)
NEXT_DAY = date(2020, 1, 16)
SEEN = datetime(2020, 1, 15, 9)
TEN = Decimal("10.00")
HUGE = Decimal("9000000000000000.00")
REGION = "Greater Melbourne"


def _make_line_rows(source: str, *lines: str | None) -> list[tuple]:
    return [
        (f"awkward/{source}.csv", line_no, source, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_stop_time_row(
    trip_id: str | None, stop_id: str | None, sequence: str | None, distance: str = ""
) -> tuple:
    return (trip_id, "25:10:00", "", stop_id, sequence, "", "0", " 1 ", distance)


EDGE_CASE_ROWS = {
    "lookup_rows": [
        ("category", None, "No id"),
        ("category", 8, " lighting "),
        ("category", 15, None),
        ("category", None, "null"),
        ("category", 18, "   "),
        ("customer_type", 1, "Individual business"),
        ("customer_type", 6, None),
        ("customer_type", 2, "business "),
        ("staff", 9001, ""),
        ("staff", 9002, "\tTabbed"),
        ("staff", 9002, "Éa"),
        ("elsewhere", 1, "ignored"),
    ],
    "customer_accounts": [
        (900_001, None, None, None),
        (900_001, None, None, None),
        (900_001, 1, None, ""),
        (None, None, None, None),
    ],
    "equipment": [
        (900_001, None, 8),
        (900_001, "", 8),
        (900_001, "null", 14),
        (None, None, None),
        (None, None, 15),
    ],
    "equipment_sales": [
        (900_001, 900_001, 9001, 900_001, DAY, -(2**31), TEN, TEN, SEEN),
        (900_002, 900_001, 9002, 900_001, DAY, 2, HUGE, TEN, SEEN),
        (900_003, 900_001, 9002, 900_001, None, None, None, TEN, SEEN),
        (900_003, 900_001, 9002, 900_001, date(2016, 2, 29), None, TEN, TEN, SEEN),
        (152, 900_001, 9002, 900_001, DAY, -1, TEN, None, SEEN),
        (None, None, None, None, None, None, None, None, SEEN),
    ],
    "equipment_hires": [
        (900_001, 900_001, 9001, 900_001, DAY, DAY, -3, Decimal("25.00"), None, SEEN),
        (900_002, 900_001, 9001, 900_001, DAY, DAY, None, TEN, TEN, SEEN),
        (900_003, 900_001, 9002, 900_001, DAY, DAY, 4, HUGE, TEN, SEEN),
        (900_004, 900_001, 9002, 900_001, DAY, NEXT_DAY, 2**31 - 1, HUGE, TEN, SEEN),
        (None, 900_001, 9001, 900_001, DAY, NEXT_DAY, None, None, TEN, SEEN),
        (None, None, None, None, None, None, None, None, None, SEEN),
    ],
    "routes": [
        ("odd", None, None, None, 3, None, None),
        ("odd twin", None, None, None, 3, "", ""),
        ("untyped", "", "", "", None, None, None),
        (None, None, None, None, 3, None, None),
    ],
    "trips": [
        ("odd", "odd", "odd", ' a,"b"\\\r\nc ', None, ""),
        ("odd twin", "odd twin", "odd", "", 0, None),
        ("untyped", "untyped", "", None, 1, None),
        (None, None, None, None, None, None),
    ],
    "stops": [
        ("corner", "Corner", -38.0, 146.0),
        ("corner", None, -38.0, 146.0),
        ("in hole", "In a hole", -37.995, 146.005),
        ("slanted", "On a slanted edge", -37.997, 146.023),
        ("origin", "Next to the origin", -0.0, 1e-10),
        ("origin", "Not a number", float("nan"), 0.0),
        ("pole", "At the limits", 90.0, -180.0),
        (None, None, None, None),
    ],
    "stop_times_raw": [
        _make_stop_time_row("odd", "corner", "+1", '""'),
        _make_stop_time_row("odd", "in hole", "02", '"1e3'),
        _make_stop_time_row("odd", "slanted", " 3 ", " .5 "),
        _make_stop_time_row("odd", "slanted", "3", "0.50"),
        _make_stop_time_row("odd twin", "corner", "1", '"'),
        _make_stop_time_row("odd", "origin", "2147483648"),
        _make_stop_time_row("odd", "origin", "4\n"),
        _make_stop_time_row("odd", "origin", "5", "1e999"),
        _make_stop_time_row("odd", "origin", "6", "NaN"),
        _make_stop_time_row("odd", "origin", "7", '""1""'),
        _make_stop_time_row("untyped", "pole", " "),
        _make_stop_time_row(None, None, None),
    ],
    "mesh_blocks": [
        (code, "Industrial", REGION, area, wkt)
        for code, area, wkt in [
            (
                "holed",
                0.9,
                " polygon\n(( 146 -38,146.01\t-38,146.01 -37.99,146 -37.99,+1.46E2 -38. ) ,"
                "(146.004 -37.996,146.006 -37.996,146.005 -37.993,146.004 -37.996) ) ",
            ),
            (
                "triangle",
                0.0,
                "POLYGON((146.02 -38,146.03 -37.99,146.03 -38,146.02 -38))",
            ),
            (
                "remote",
                2.0,
                "POLYGON((146.2 -38.1,146.21 -38.1,146.2 -38.11,146.2 -38.1))",
            ),
            (
                "flat",
                None,
                "POLYGON((146.04 -38,146.05 -37.99,146.06 -37.98,146.04 -38))",
            ),
            ("open", 1.0, "POLYGON((146 -38,146.01 -38,146.01 -37.99,146 -37.99))"),
            ("short", 1.0, "POLYGON((146 -38,146.01 -38,146 -38))"),
            ("solid", 1.0, "POLYGON((0 0 0,1 0 0,1 1 0,0 0 0))"),
            ("off the globe", 1.0, "POLYGON((0 0,181 0,1 1,0 0))"),
            ("point", 1.0, "POINT(146 -38)"),
            ("blank", 1.0, " \t"),
        ]
    ],
    "block_suburbs": [
        (code, *[None] * 8)
        for code in ("holed", "remote", "open", "not a block at all")
    ],
    "csv_lines": [
        *_make_line_rows(
            "address",
            "1,header,1",
            ",,",
            '"7","",""',
            " 8 ,x,",
            '"",x,1',
            '9,a"b,1',
            None,
        ),
        *_make_line_rows("address 2", "a,b", "not a known source"),
        *_make_line_rows(
            "agency", None, '"","","","",', "a,,c,d,e", '"a" ,b,c,d,e', '"a,b,c,d,e'
        ),
        *_make_line_rows(
            "calendar",
            "header",
            "odd,1,1,1,1,1,0,0,20200229,20201231",
            "bad,1,1,1,1,1,0,0,20190229,20201231",
            "bad,1,1,1,1,1,0,0, 20200101,20201231",
            "bad,1,1,1,1,1,0,,20200101,20201231",
        ),
        *_make_line_rows(
            "calendar_dates",
            "",
            "odd,20200101,1",
            '"odd",20200101, 01',
            "odd,00000101,1",
        ),
        *_make_line_rows(
            "shapes",
            "header",
            "s,1,-0,1,",
            "s,1.0,2e0,1,",
            's,1,2,3,""',
            "s,inf,2,3,",
            "",
        ),
        *_make_line_rows(
            "lga",
            "header",
            'holed,1,"A ""B"", C",,,,,,',
            "holed,2,,,,,,1,",
            "open,1,,,,,,x,",
        ),
    ],
}


def with_awkward_rows(name: str, table: pa.Table) -> pa.Table:
    """Return the input table with its edge-case rows appended."""
    rows = [
        dict(zip(table.schema.names, row, strict=True)) for row in EDGE_CASE_ROWS[name]
    ]
    return pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])


def copy_inputs(
    source_dir: str, target_dir: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    """Write a transformed copy of every input table and return the target directory."""
    for name in EDGE_CASE_ROWS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(transform(name, table), target_dir / f"{name}.parquet")
    return str(target_dir)
