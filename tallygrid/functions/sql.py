"""Build Spark SQL literals and expressions from Python values."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

LiteralValue = str | bool | int | float | Decimal | date | None

# The parser expands ${name} even inside quotes, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: LiteralValue) -> str:
    """Render a Python value as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case float():
            return f"double('{value}')"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case Decimal():
            return f"{value:f}BD"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for a {type(value).__name__}")


def quoted(name: str) -> str:
    """Quote a column, table or schema identifier so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[LiteralValue]) -> str:
    """Build ``value IN (choices)``, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_not_null(*values: str) -> str:
    """Build a predicate that is true when all values are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def case_when(cases: Mapping[LiteralValue, str], otherwise: LiteralValue = None) -> str:
    """Build a ``CASE`` expression returning the first key of ``cases`` whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in cases.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def decode(
    value: str,
    labels: Mapping[LiteralValue, LiteralValue],
    otherwise: LiteralValue = None,
) -> str:
    """Build a ``CASE`` expression that maps a code to its label using a small constant lookup."""
    branches = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in labels.items()
    )
    return f"CASE {value} {branches} ELSE {literal(otherwise)} END"
