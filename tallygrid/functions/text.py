"""Label normalisation and strict parsing of strings to numbers and dates."""

from tallygrid.functions.sql import literal

# Spark's casts also accept 'NaN', '1d', hexadecimal floats and partial dates; these patterns do not.
_INTEGER_PATTERN = literal(r"\A *[+-]?[0-9]+ *\z")
_DECIMAL_PATTERN = literal(
    r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
)
_COMPACT_DATE_PATTERN = literal(r"\A(?!0000)[0-9]{8}\z")


def empty_as_null(text: str) -> str:
    """Convert empty strings to null."""
    return f"nullif({text}, '')"


def trim_label(text: str) -> str:
    """Trim leading and trailing spaces from a label; null if the result is empty."""
    return empty_as_null(f"trim({text})")


def normalise_label(text: str) -> str:
    """Trim and uppercase a label so that variants of the same name group together."""
    return f"upper({trim_label(text)})"


def strip_outer_quotes(text: str) -> str:
    """Remove one leading and one trailing double quote, each if present."""
    quote_pattern = literal(r'\A"|"\z')
    return f"""if(contains({text}, '"'), regexp_replace({text}, {quote_pattern}, ''), {text})"""


def try_parse(text: str, data_type: str) -> str:
    """Parse text as a string, int, bigint, finite double or yyyyMMdd date; null if invalid."""
    value = f"try_cast({text} AS {data_type})"
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            is_valid = f"{text} RLIKE {_INTEGER_PATTERN}"
        case "double":
            is_valid = (
                f"{text} RLIKE {_DECIMAL_PATTERN} AND abs({value}) < double('inf')"
            )
        case "date":
            is_valid = f"{text} RLIKE {_COMPACT_DATE_PATTERN}"
            iso_date = f"concat_ws('-', left({text}, 4), substr({text}, 5, 2), right({text}, 2))"
            value = f"try_cast({iso_date} AS date)"
        case _:
            raise ValueError(f"cannot parse text as {data_type}")
    return f"CASE WHEN {is_valid} THEN {value} END"
