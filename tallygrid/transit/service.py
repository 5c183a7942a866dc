"""Service calendars, and the service frequency and first and last departures for each block.

Service days are stored as bitmaps, with 63 days (nine full weeks) per word. A year takes six
words instead of 365 rows, and the days of multiple services can be merged with a bitwise OR.
"""

from pyspark.sql import DataFrame

from tallygrid.functions.dates import parse_service_seconds
from tallygrid.operators.frames import aggregate, extend, union_all
from tallygrid.operators.joins import HotKeySample, lookup_join
from tallygrid.sources.scratch import checkpoint_df, checkpoint_with_aggregates
from tallygrid.sources.tables import Tables
from tallygrid.transit.stops import (
    BLOCK_KEY,
    BUS_ROUTE_TYPE,
    RouteTypes,
    filter_trips_by_route_type,
)
from tallygrid.transit.tables import WEEKDAYS

# Day-of-week bitmask for each day type, with Monday as the least significant bit.
DAY_TYPE_MASKS = {"weekday": 0b0011111, "saturday": 0b0100000, "sunday": 0b1000000}

# GTFS exception types.
_ADDED, _REMOVED = 1, 2

_DAYS_PER_WORD = 63
_WEEKLY_REPEAT_MASK = sum(1 << day for day in range(0, _DAYS_PER_WORD, 7))

# Maximum number of bitmap words pivoted into one row (a *page*, covering just over two years).
_WORDS_PER_PAGE = 12

# A trip's stop pattern is the set of distinct stops it serves.
_STOP_PATTERN_EXPR = "sort_array(array_distinct(calls.stop_id))"


def build_service_day_bitmaps(
    calendar: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Build a ``days`` bitmap of active dates for each ``service_id``, ``day_type`` and ``word``.

    Active dates are the flagged days of the week in the service's date range, plus added dates
    and minus removed dates.
    """
    week_mask_expr = " + ".join(
        f"{1 << i} * int({day} = 1)" for i, day in enumerate(WEEKDAYS)
    )
    date_ranges = extend(
        calendar.filter("start_date <= end_date"),
        first_day=_day_number_expr("start_date"),
        last_day=_day_number_expr("end_date"),
    )
    service_words = extend(
        date_ranges,
        word=f"explode(sequence({_word_index_expr('first_day')}, {_word_index_expr('last_day')}))",
    )
    start_mask_expr = (
        f"shiftleft(-1L, int(greatest(first_day - word * {_DAYS_PER_WORD}, 0)))"
    )
    end_mask_expr = f"~shiftleft(-2L, int(least(last_day - word * {_DAYS_PER_WORD}, {_DAYS_PER_WORD - 1})))"
    regular_days_expr = f"(({week_mask_expr}) * {_WEEKLY_REPEAT_MASK}L) & {start_mask_expr} & {end_mask_expr}"

    date_bit_expr = f"shiftleft(1L, {_day_number_expr('date')} % {_DAYS_PER_WORD})"
    exception_bits = calendar_dates.selectExpr(
        "service_id",
        f"{_word_index_expr(_day_number_expr('date'))} AS word",
        f"if(exception_type = {_ADDED}, {date_bit_expr}, 0) AS added",
        f"if(exception_type = {_REMOVED}, {date_bit_expr}, 0) AS removed",
    )
    combined = exception_bits.union(
        service_words.selectExpr("service_id", "word", regular_days_expr, "0")
    )
    bitmaps = aggregate(
        combined, ["service_id", "word"], all_days="bit_or(added) & ~bit_or(removed)"
    )
    stack_args = ", ".join(
        f"'{name}', all_days & {mask * _WEEKLY_REPEAT_MASK}L"
        for name, mask in DAY_TYPE_MASKS.items()
    )
    unpivot_expr = f"stack({len(DAY_TYPE_MASKS)}, {stack_args}) AS (day_type, days)"
    return bitmaps.selectExpr("service_id", "word", unpivot_expr).filter("days != 0")


def service_frequency(
    blocks: DataFrame,
    nearby_stops: DataFrame,
    feed: Tables,
    route_types: RouteTypes = (BUS_ROUTE_TYPE,),
) -> DataFrame:
    """Compute trip runs, days served, and first and last departure per block and day type.

    A trip counts once per date, even if it serves several of the block's stops. Departures are
    in seconds from the start of the service date, so they can exceed 86,400.

    Individual stop times are never joined to blocks. Runs are pre-aggregated by stop pattern.
    Dates and departures, whose aggregates are unaffected by duplicates, are pre-aggregated by stop.

    Args:
        nearby_stops: Pairs of a block code and a ``stop_id`` that serves the block.
        feed: The loaded feed tables.
    """
    block_stops = checkpoint_df(nearby_stops.select(BLOCK_KEY, "stop_id"))
    bitmaps, (word_indices,) = checkpoint_with_aggregates(
        build_service_day_bitmaps(feed["calendar"], feed["calendar_dates"]),
        "collect_set(word)",
    )
    trips = checkpoint_df(_trips_with_calls(feed, route_types, bitmaps))
    run_aggs = _expand_day_type_templates(runs="sum({day}_runs)")
    pattern_totals = aggregate(
        extend(trips, stops=_STOP_PATTERN_EXPR),
        ["stops"],
        services="collect_set(service_id)",
        **run_aggs,
    )
    patterns = checkpoint_df(
        extend(pattern_totals, pattern="monotonically_increasing_id()")
    )
    pattern_stops = patterns.selectExpr(
        "pattern", *run_aggs, "explode(stops) AS stop_id"
    )
    block_runs = (
        lookup_join(pattern_stops, block_stops, ["stop_id"]).drop("stop_id").distinct()
    )

    pivoted_bitmaps, page_cols, word_aggs = _pivot_bitmap_words(bitmaps, word_indices)
    block_stop_service = _aggregate_stop_service(
        trips, patterns, pivoted_bitmaps, page_cols, word_aggs
    ).join(block_stops, "stop_id")
    departure_aggs = _expand_day_type_templates(
        first="min({day}_first)", last="max({day}_last)"
    )
    combined = union_all([block_runs, block_stop_service, blocks.select(BLOCK_KEY)])
    block_service = aggregate(
        combined, [BLOCK_KEY, *page_cols], **run_aggs, **word_aggs, **departure_aggs
    )
    day_count_template = " + ".join(
        f"bit_count({word_col} & {{mask}})" for word_col in word_aggs
    )
    totals = extend(
        block_service,
        **_expand_day_type_templates(days=f"bigint({day_count_template})"),
    )
    if page_cols:
        day_aggs = _expand_day_type_templates(days="sum({day}_days)")
        totals = aggregate(
            totals, [BLOCK_KEY], **run_aggs, **day_aggs, **departure_aggs
        )
    row_exprs = _expand_day_type_templates(
        row="""struct('{day}' AS day_type,
                      coalesce({day}_runs, 0) AS trip_runs, coalesce({day}_days, 0) AS served_days,
                      {day}_first AS first_departure_s, {day}_last AS last_departure_s)"""
    )
    return totals.selectExpr(
        BLOCK_KEY, f"inline(array({', '.join(row_exprs.values())}))"
    )


def _trips_with_calls(
    feed: Tables, route_types: RouteTypes, bitmaps: DataFrame
) -> DataFrame:
    """Return one row per active trip with its service, stop times (``calls``) and runs per day type.

    Trips are partitioned by stop pattern so that tasks can partially aggregate them before a shuffle.
    """
    stop_time_expr = (
        f"struct(stop_id, {parse_service_seconds('departure_time')} AS departure)"
    )
    stop_times = feed["stop_times"].selectExpr(
        "trip_id", f"{stop_time_expr} AS timed_call"
    )
    trip_stop_times = aggregate(
        stop_times, ["trip_id"], calls="collect_list(timed_call)"
    )
    service_runs = aggregate(
        bitmaps,
        ["service_id"],
        **_expand_day_type_templates(runs="sum(bit_count(days & {mask}))"),
    )
    trips = (
        filter_trips_by_route_type(feed, route_types)
        .select("trip_id", "service_id")
        .distinct()
    )
    active_trips = lookup_join(
        trips, service_runs, ["service_id"], keys_from=feed["trips"]
    )
    joined = extend(
        trip_stop_times.join(active_trips.hint("merge"), "trip_id"),
        _alike=f"hash({_STOP_PATTERN_EXPR})",
    )
    return joined.drop("trip_id").hint("rebalance", "_alike").drop("_alike")


def _pivot_bitmap_words(
    bitmaps: DataFrame, word_indices: list[int]
) -> tuple[DataFrame, list[str], dict[str, str]]:
    """Pivot each service's bitmap words into columns.

    Return the pivoted DataFrame, its extra key columns and the SQL aggregates that merge the words.
    ``page`` is a key only when the calendar needs multiple pages. Without it, the shuffle that
    groups rows by pattern or stop is reused by the subsequent join.
    """
    if len(word_indices) <= _WORDS_PER_PAGE:
        page_cols, conditions = [], [
            f"word = {word_index}" for word_index in sorted(word_indices or [0])
        ]
    else:
        page_cols, conditions = ["page"], [
            f"word = page + {offset}" for offset in range(_WORDS_PER_PAGE)
        ]
    paged = extend(bitmaps, page=f"word - pmod(word, {_WORDS_PER_PAGE})")
    pivot_aggs = {
        f"word_{i}": f"bit_or(if({condition}, days, 0))"
        for i, condition in enumerate(conditions)
    }
    pivoted_bitmaps = aggregate(paged, ["service_id", *page_cols], **pivot_aggs)
    return pivoted_bitmaps, page_cols, {name: f"bit_or({name})" for name in pivot_aggs}


def _aggregate_stop_service(
    trips: DataFrame,
    patterns: DataFrame,
    pivoted_bitmaps: DataFrame,
    page_cols: list[str],
    word_aggs: dict[str, str],
) -> DataFrame:
    """Aggregate service day bitmaps and each day type's first and last departure by stop and page."""
    pattern_services = patterns.selectExpr("pattern", "explode(services) AS service_id")
    service_bitmaps = lookup_join(pattern_services, pivoted_bitmaps, ["service_id"])
    pattern_bitmaps = aggregate(service_bitmaps, ["pattern", *page_cols], **word_aggs)
    stop_bitmaps = pattern_bitmaps.join(patterns, "pattern").selectExpr(
        *page_cols, *word_aggs, "explode(stops) AS stop_id"
    )
    stop_times = trips.selectExpr("*", "inline(calls)")
    departure_template = "if({day}_runs > 0, departure, NULL)"
    departure_aggs = _expand_day_type_templates(
        first=f"min({departure_template})", last=f"max({departure_template})"
    )
    return aggregate(
        union_all([stop_bitmaps, stop_times]),
        ["stop_id", *page_cols],
        **word_aggs,
        **departure_aggs,
    )


def _expand_day_type_templates(**templates: str) -> dict[str, str]:
    """Render each SQL template per day type, with its name as ``day`` and its bitmask as ``mask``."""
    return {
        f"{day_type}_{name}": template.format(
            day=day_type, mask=f"{week_mask * _WEEKLY_REPEAT_MASK}L"
        )
        for name, template in templates.items()
        for day_type, week_mask in DAY_TYPE_MASKS.items()
    }


def _day_number_expr(date_col: str) -> str:
    """Return a SQL expression for the number of days since 0001-01-01, which was a Monday."""
    return f"datediff({date_col}, DATE '0001-01-01')"


def _word_index_expr(day_number: str) -> str:
    return f"({day_number} DIV {_DAYS_PER_WORD})"
