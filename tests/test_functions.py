"""Test scalar SQL helpers against hand-computed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallygrid.functions.dates import (
    to_month_key,
    month_key_range,
    season_from_month_key,
    year_from_month_key,
)
from tallygrid.functions.numbers import round_double, rounded_percent, rounded_ratio
from tallygrid.functions.sql import literal, is_in
from tallygrid.functions.text import try_parse, normalise_label, strip_outer_quotes
from tallygrid.functions.wkt import point_wkt


@pytest.fixture
def check(spark):
    """Return a function asserting that each SQL expression evaluates to its expected value."""

    def assert_values(cases: dict[str, object]) -> None:
        values = spark.range(1).selectExpr(*cases).first()
        assert dict(zip(cases, values)) == cases

    return assert_values


def test_literals_round_trip_through_sql_parser(check):
    strings = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "line\nbreak",
        "é–😀",
        "",
        "' OR true --",
    ]
    non_strings = [None, True, -(2**63), 1e-300, Decimal("-0.50"), date(2020, 2, 29)]
    check(
        {
            literal(value): value
            for value in [*strings, *non_strings, datetime(2020, 1, 2, 3, 4, 5, 6)]
        }
    )


def test_is_in_returns_false_for_empty_list(check):
    check({is_in("1", []): False, is_in("1", [2, 1]): True})


def test_doubles_round_half_away_from_zero_despite_floating_point_error(check):
    cases = {("1.005D", 2): 1.01, ("-2.5D", 0): -3.0, ("0.0149999999999D", 2): 0.02}
    check({round_double(*args): expected for args, expected in cases.items()})


def test_ratios_are_rounded_exactly(check):
    check(
        {
            rounded_ratio("1", "8", 2): 0.13,
            rounded_ratio("-1", "8", 2): -0.13,
            rounded_ratio("1", "0", 2): None,
            rounded_ratio("1", "int(NULL)", 2): None,
            rounded_percent("1249999999999.99", "100000000000000", 1): 1.2,
            rounded_percent("1250000000000.00", "100000000000000", 1): 1.3,
        }
    )


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {" +07 ": 7, "-2147483648": -(2**31)},
            ["2.5", "2147483648", " ", "1\n", "٣", "1e1"],
        ),
        (
            "double",
            {" .5": 0.5, "1.": 1.0, "-1E-2": -0.01},
            ["NaN", "1e999", "1d", "0x1p3", ".", ""],
        ),
        (
            "date",
            {"20200229": date(2020, 2, 29)},
            ["20190229", "2020-02-29", " 20200229", "00000101"],
        ),
    ],
)
def test_text_is_parsed_strictly(check, data_type, readable, unreadable):
    cases = readable | dict.fromkeys(unreadable)
    check(
        {
            try_parse(literal(text), data_type): expected
            for text, expected in cases.items()
        }
    )


def test_normalise_label_trims_only_outer_spaces(check):
    cases = {" zé  a ": "ZÉ  A", "  ": None, "\tb": "\tB"}
    check(
        {normalise_label(literal(text)): expected for text, expected in cases.items()}
    )


def test_one_quote_is_stripped_from_each_end(check):
    cases = {'"1"': "1", '1"': "1", '""1""': '"1"', '""': "", '"': "", '1"\n': '1"\n'}
    check(
        {
            strip_outer_quotes(literal(text)): expected
            for text, expected in cases.items()
        }
    )


def test_month_keys_and_southern_hemisphere_seasons(check):
    check(
        {
            to_month_key("DATE '2019-12-31'"): 201912,
            year_from_month_key("201912"): 2019,
            season_from_month_key("201912"): "Summer",
            season_from_month_key("202003"): "Autumn",
            season_from_month_key("202008"): "Winter",
            season_from_month_key("202011"): "Spring",
            season_from_month_key("int(NULL)"): None,
        }
    )
    assert month_key_range(201911, 202002) == [201911, 201912, 202001, 202002]


def test_point_wkt_omits_trailing_zeros_and_exponents(check):
    check(
        {
            point_wkt("145D", "-37.8D"): "POINT(145 -37.8)",
            point_wkt("1e-4", "-1e-10"): "POINT(0.0001 0)",
            point_wkt("100D", "0.1234567896D"): "POINT(100 0.12345679)",
            point_wkt("double(NULL)", "1D"): None,
        }
    )
