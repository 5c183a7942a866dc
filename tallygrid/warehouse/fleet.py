"""Concurrent hire demand per equipment model, used for fleet capacity planning."""

from pyspark.sql import DataFrame

from tallygrid.operators.frames import aggregate, extend


def peak_demand(hire: DataFrame) -> DataFrame:
    """Compute hire count, unit days, days on hire, peak units and peak date per ``equipment_id``.

    Units are on hire from the start date (inclusive) to the end date (exclusive); a same-day
    return counts as one day. Hires are pre-aggregated to a net change per model and day, so the
    running total sees at most one row per date, regardless of key skew or hire duration.

    Args:
        hire: Cleaned hires. Rows without a model, both dates or a positive quantity are excluded.
    """
    valid_hires = hire.filter(
        "equipment_id IS NOT NULL AND start_date <= end_date AND quantity > 0"
    )
    start_day = "unix_date(start_date)"
    end_day = f"greatest(unix_date(end_date), {start_day} + 1)"
    deltas = valid_hires.selectExpr(
        "equipment_id",
        f"stack(2, {start_day}, quantity, {end_day}, -quantity) AS (day, units)",
    )
    daily = aggregate(
        deltas, ["equipment_id", "day"], net="sum(units)", hires="count_if(units > 0)"
    )
    window = "OVER (PARTITION BY equipment_id ORDER BY day)"
    return aggregate(
        extend(daily, units=f"sum(net) {window}", days=f"lead(day) {window} - day"),
        ["equipment_id"],
        hire_count="sum(hires)",
        unit_days="sum(units * days)",
        days_out="sum(days) FILTER (WHERE units > 0)",
        peak_units="max(units)",
        peak_date="date_from_unix_date(min(struct(-units, day)).day)",
    )
