"""Tests for service calendars, route paths and hire fleet demand, using synthetic rows."""

import random
import re
from datetime import date, timedelta

import pytest

from tallygrid.transit import tables
from tallygrid.transit.paths import build_route_paths
from tallygrid.transit.service import build_service_day_bitmaps, service_frequency
from tallygrid.warehouse.fleet import peak_demand
from tests.brute_force import geodesic
from tests.support import assert_rows, create_df, physical_plan, rows

MONDAY = date(2024, 1, 1)


def date_at_offset(days: int) -> date:
    return MONDAY + timedelta(days)


def test_service_day_bitmaps_match_brute_force(spark):
    rng = random.Random(3)
    calendar = []
    exceptions = []
    expected = set()
    for service in map(str, range(60)):
        flags = rng.choices([0, 1, 1, 2], k=7)
        start, end = rng.randrange(99), rng.randrange(200)
        overrides = {n: rng.choice([1, 2, 3]) for n in rng.sample(range(-70, 270), 30)}
        calendar.append((service, *flags, date_at_offset(start), date_at_offset(end)))
        exceptions += [
            (service, date_at_offset(n), exception_type)
            for n, exception_type in overrides.items()
        ]
        for n in range(-70, 270):
            is_scheduled = start <= n <= end and flags[n % 7] == 1
            if overrides.get(n) == 1 or (is_scheduled and overrides.get(n) != 2):
                expected.add(
                    (
                        service,
                        {5: "saturday", 6: "sunday"}.get(n % 7, "weekday"),
                        date_at_offset(n),
                    )
                )
    result_df = build_service_day_bitmaps(
        create_df(spark, tables.CALENDAR.ddl(), calendar),
        create_df(spark, tables.CALENDAR_DATES.ddl(), exceptions),
    )
    assert expected == {
        (service, day_type, date.fromordinal(1 + 63 * word + bit))
        for service, word, day_type, bitmap in rows(result_df)
        for bit in range(64)
        if bitmap >> bit & 1
    }


def test_frequency_counts_distinct_trips_per_date_and_dates_per_block(spark):
    stop_times = [
        ("x", "t1", "7:00:00"),
        ("y", "t1", "25:10:00"),
        ("x", "t2", " 6:00:00"),
    ]
    stop_times += [
        ("x", "t2", "05:60:00"),
        ("x", "tram", "01:00:00"),
        ("far", "t1", "02:00:00"),
    ]
    trips = [
        ("t1", "bus", "weekdays"),
        ("t2", "bus", "six days"),
        ("tram", "tram", "six days"),
    ]
    calendar = [
        ("weekdays", 1, 1, 1, 1, 1, 0, 0, date_at_offset(0), date_at_offset(13)),
        ("six days", 1, 1, 1, 1, 1, 1, 0, date_at_offset(7), date_at_offset(20)),
    ]
    feed = {
        "stop_times": create_df(
            spark, "stop_id string, trip_id string, departure_time string", stop_times
        ),
        "trips": create_df(
            spark, "trip_id string, route_id string, service_id string", trips
        ),
        "routes": create_df(
            spark, "route_id string, route_type int", [("bus", 3), ("tram", 0)]
        ),
        "calendar": create_df(spark, tables.CALENDAR.ddl(), calendar),
        "calendar_dates": create_df(spark, tables.CALENDAR_DATES.ddl(), []),
    }
    nearby_df = create_df(
        spark, "mb_code21 string, stop_id string", [("a", "x"), ("a", "y")]
    )
    assert_rows(
        service_frequency(nearby_df.limit(1), nearby_df, feed).drop("mb_code21"),
        [
            ("weekday", 20, 15, 25_200, 90_600),
            ("saturday", 2, 2, None, None),
            ("sunday", 0, 0, None, None),
        ],
    )


def test_route_path_orders_by_sequence_and_skips_invalid_coordinates(spark):
    points = [("a", -37.9, 145.0, 10), ("a", -37.8, 144.5, 9), ("a", 145.0, -37.8, 3)]
    points += [("a", -37.9, 145.0, 11), ("lone", 1.0, 1.0, 1), ("lost", 91.0, 0.0, 1)]
    shapes_df = create_df(
        spark, tables.SHAPES.ddl(), [(*point, None) for point in points]
    )
    trips_df = create_df(
        spark, "shape_id string, route_id string", [("a", "r"), ("a", "r"), (None, "r")]
    )
    valid_path, *degenerate_paths = sorted(rows(build_route_paths(shapes_df, trips_df)))
    length_m = pytest.approx(geodesic((144.5, -37.8), (145.0, -37.9)), abs=0.001)
    assert valid_path == (
        "a",
        3,
        "LINESTRING(144.5 -37.8,145 -37.9,145 -37.9)",
        length_m,
        2,
        1,
    )
    assert degenerate_paths == [
        ("lone", 1, None, None, 0, 0),
        ("lost", 0, None, None, 0, 0),
    ]


def test_peak_demand_allows_same_day_rehire_of_returned_units(spark):
    intervals = [(0, 2, 4), (2, 4, 3), (3, 3, 2), (9, 10, 5), (0, 9, 0), (0, 9, -7)]
    hires = [
        (1, date_at_offset(start), date_at_offset(end), n)
        for start, end, n in intervals
    ] + [(1, date_at_offset(0), None, 9)]
    ddl = "equipment_id bigint, start_date date, end_date date, quantity int"
    assert rows(peak_demand(create_df(spark, ddl, hires))) == [
        (1, 4, 21, 5, 5, date_at_offset(3))
    ]


def _make_single_route_feed(spark, n_trips: int) -> dict:
    """Build a five-stop feed with trips a minute apart; odd trips are Saturday-only loops."""
    stop_times = [
        (f"s{stop}", f"t{n}", f"{6 + stop}:{n:02d}:00")
        for n in range(n_trips)
        for stop in ([0, 1, 0] if n % 2 else range(5))
    ]
    trips = [
        (f"t{n}", "bus", "saturdays" if n % 2 else "daily") for n in range(n_trips)
    ]
    calendar = [
        ("daily", 1, 1, 1, 1, 1, 1, 1, date_at_offset(0), date_at_offset(139)),
        ("saturdays", 0, 0, 0, 0, 0, 1, 0, date_at_offset(70), date_at_offset(209)),
    ]
    return {
        "stop_times": create_df(
            spark, "stop_id string, trip_id string, departure_time string", stop_times
        ),
        "trips": create_df(
            spark, "trip_id string, route_id string, service_id string", trips * 2
        ),
        "routes": create_df(spark, "route_id string, route_type int", [("bus", 3)]),
        "calendar": create_df(spark, tables.CALENDAR.ddl(), calendar),
        "calendar_dates": create_df(spark, tables.CALENDAR_DATES.ddl(), []),
    }


def test_block_join_size_does_not_grow_with_trips_per_stop_pattern(spark, monkeypatch):
    pairs = [
        ("town", "s0"),
        ("town", "s1"),
        ("farm", "s3"),
        ("farm", "s4"),
        ("idle", "s9"),
    ]
    nearby_df = create_df(spark, "mb_code21 string, stop_id string", pairs)
    joined_dfs = []
    original_join = type(nearby_df).join
    row_counts = []

    def spy_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(type(nearby_df), "join", spy_join)
    for n_trips in (2, 60):
        joined_dfs.clear()
        result_df = service_frequency(
            nearby_df, nearby_df, _make_single_route_feed(spark, n_trips)
        )
        row_counts.append(
            sum(df.count() for df in joined_dfs if "mb_code21" in df.columns)
        )
    assert row_counts[1] == row_counts[0] > 0
    assert_rows(
        result_df,
        [
            ("town", "weekday", 3_000, 100, 21_600, 28_680),
            ("town", "saturday", 1_200, 30, 21_600, 28_740),
            ("town", "sunday", 600, 20, 21_600, 28_680),
            ("farm", "weekday", 3_000, 100, 32_400, 39_480),
            ("farm", "saturday", 600, 20, 32_400, 39_480),
            ("farm", "sunday", 600, 20, 32_400, 39_480),
            *(
                ("idle", day_type, 0, 0, None, None)
                for day_type in ("weekday", "saturday", "sunday")
            ),
        ],
    )


def test_dates_and_departures_share_one_shuffle_by_stop_and_one_by_block(
    spark, no_broadcasts
):
    nearby_df = create_df(
        spark, "mb_code21 string, stop_id string", [("town", "s0"), ("town", "s1")]
    )
    plan = physical_plan(
        service_frequency(nearby_df, nearby_df, _make_single_route_feed(spark, 2))
    )
    shuffle_keys = re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert not [key for key in shuffle_keys if "word" in key]
    # Of the other shuffles on stop_id, two join stop patterns to blocks and one repartitions the pairs.
    assert shuffle_keys.count("stop_id") <= 4 and shuffle_keys.count("mb_code21") == 1


@pytest.mark.parametrize("last_day", [-1, 200, 2_000])
def test_frequency_matches_brute_force_for_any_calendar_length(
    spark, either_join, last_day
):
    # Synthetic data with null, duplicate and unmatched IDs.
    day_ranges = {"early": (0, last_day // 2), "late": (abs(last_day) // 3, last_day)}
    calendar = [
        (name, *[1] * 7, date_at_offset(start), date_at_offset(end))
        for name, (start, end) in day_ranges.items()
    ]
    trips = [("t1", "early")] * 2 + [
        ("t2", "late"),
        ("t3", None),
        (None, "late"),
        ("t4", "gone"),
    ]
    departures = [("x", "t1", 7)] * 2 + [
        ("y", "t1", 8),
        ("y", "t2", 9),
        ("z", "t2", None),
    ]
    departures += [(None, "t1", 1), ("x", None, 2), ("x", "t3", 3), ("x", "t4", 4)]
    stops_by_block = {
        "both": ["x", "x", "y"],
        "one": ["x"],
        None: ["z"],
        "idle": [None, "unused"],
    }
    stop_times = [
        (stop, trip, hour and f"{hour}:00:00") for stop, trip, hour in departures
    ]
    bus_trips = [(trip, "bus", service) for trip, service in trips]
    feed = {
        "stop_times": create_df(
            spark, "stop_id string, trip_id string, departure_time string", stop_times
        ),
        "trips": create_df(
            spark, "trip_id string, route_id string, service_id string", bus_trips
        ),
        "routes": create_df(spark, "route_id string, route_type int", [("bus", 3)]),
        "calendar": create_df(spark, tables.CALENDAR.ddl(), calendar),
        "calendar_dates": create_df(spark, tables.CALENDAR_DATES.ddl(), []),
    }
    expected = []
    for block, stops in stops_by_block.items():
        for day_type, weekdays in {
            "weekday": range(5),
            "saturday": [5],
            "sunday": [6],
        }.items():
            served = {
                (trip, n, hour)
                for trip, (start, end) in {
                    "t1": day_ranges["early"],
                    "t2": day_ranges["late"],
                }.items()
                for stop, departure_trip, hour in departures
                for n in range(start, end + 1)
                if departure_trip == trip
                and stop
                and stop in stops
                and n % 7 in weekdays
            }
            counts = len({(trip, n) for trip, n, _ in served}), len(
                {n for _, n, _ in served}
            )
            times = [3_600 * hour for *_, hour in served if hour] or [None]
            expected.append((block, day_type, *counts, min(times), max(times)))
    pairs = [(block, stop) for block, stops in stops_by_block.items() for stop in stops]
    nearby_df = create_df(spark, "mb_code21 string, stop_id string", pairs)
    assert_rows(service_frequency(nearby_df, nearby_df, feed), expected)
