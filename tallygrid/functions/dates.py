"""Helpers for month keys (``year * 100 + month``), seasons and durations."""

from datetime import date

from tallygrid.functions.sql import case_when, literal, is_in

# Southern Hemisphere seasons, by month number.
SEASONS = {
    "Summer": (12, 1, 2),
    "Autumn": (3, 4, 5),
    "Winter": (6, 7, 8),
    "Spring": (9, 10, 11),
}


def to_month_key(date_expr: str) -> str:
    """Convert a date or timestamp to a month key."""
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def in_month_range(date_expr: str, first_month: int, last_month: int) -> str:
    """Build a date filter for an inclusive month key range that allows Parquet predicate pushdown."""
    start, last_month_start = (
        literal(date(*divmod(key, 100), 1)) for key in (first_month, last_month)
    )
    return (
        f"({date_expr} >= {start} AND {date_expr} < add_months({last_month_start}, 1))"
    )


def year_from_month_key(month_key: str) -> str:
    """Extract the calendar year from a month key."""
    return f"int(floor({month_key} / 100))"


def season_from_month_key(month_key: str, undated: str | None = None) -> str:
    """Map a month key to its season, or to ``undated`` if the key is null."""
    month = f"pmod({month_key}, 100)"
    return case_when(
        {name: is_in(month, months) for name, months in SEASONS.items()}, undated
    )


def elapsed_days(start: str, end: str, data_type: str = "date") -> str:
    """Compute the days from ``start`` to ``end``: whole for dates, fractional for timestamps."""
    if data_type == "date":
        return f"datediff({end}, {start})"
    return f"(cast(timestampdiff(SECOND, {start}, {end}) AS decimal(18,6)) / 86400)"


def parse_service_seconds(time_expr: str) -> str:
    """Parse ``H:MM:SS`` or ``HH:MM:SS`` to seconds, or null if invalid. Times may exceed 24:00:00."""
    time_pattern = literal(r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z")
    parts = (
        f"{60 ** (3 - n)} * int(split_part({time_expr}, ':', {n}))" for n in (1, 2, 3)
    )
    return f"CASE WHEN {time_expr} RLIKE {time_pattern} THEN {' + '.join(parts)} END"


def month_key_range(first_month: int, last_month: int) -> list[int]:
    """Return a Python list of the month keys from ``first_month`` to ``last_month``, inclusive."""
    years = range(first_month // 100, last_month // 100 + 1)
    keys = (year * 100 + month for year in years for month in range(1, 13))
    return [key for key in keys if first_month <= key <= last_month]
