"""Monetary types and rounding helpers. Ties always round away from zero (HALF_UP)."""

PRICE_TYPE = "decimal(18,2)"
REVENUE_TYPE = "decimal(28,2)"

_FLOAT_NOISE_DECIMALS = 9


def as_price(amount: str) -> str:
    """Cast an amount to the per-transaction price type; null on overflow."""
    return f"try_cast({amount} AS {PRICE_TYPE})"


def as_revenue(amount: str) -> str:
    """Cast an amount to the wider decimal type used for sums of prices."""
    return f"cast({amount} AS {REVENUE_TYPE})"


def revenue_sum(amount: str) -> str:
    """Build an aggregate for the exact sum of an amount; 0 if there are no non-null values."""
    return as_revenue(f"coalesce(sum({amount}), 0)")


def round_double(value: str, places: int) -> str:
    """Round a double to ``places`` decimals, first removing float error that could mask a tie."""
    return f"round(round({value}, {_FLOAT_NOISE_DECIMALS}), {places})"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Compute the ratio of two amounts or counts as a double, rounded to ``places`` decimals.

    Decimal division can keep as few as six places, which can turn a near tie into a tie, so this
    uses integer division to round exactly. The result is null if the denominator is null or 0.
    """
    scale = 10**places
    dividend = (
        f"(abs({as_revenue(numerator)}) * {2 * scale} + abs({as_revenue(denominator)}))"
    )
    divisor = f"(abs({as_revenue(denominator)}) * 2)"
    quotient = f"try_divide({dividend} - try_mod({dividend}, {divisor}), {divisor})"
    return f"(double(if(({numerator} < 0) = ({denominator} < 0), 1, -1) * {quotient}) / {scale})"


def rounded_percent(part: str, total: str, places: int) -> str:
    """Compute ``part`` as a percentage of ``total``; see :func:`rounded_ratio`."""
    return rounded_ratio(f"(({part}) * 100)", total, places)


def min_max_scaled(value: str, low: str, high: str) -> str:
    """Scale ``value`` so that ``low`` maps to 0 and ``high`` to 1; null if the bounds are equal."""
    return f"try_divide({value} - {low}, {high} - {low})"
