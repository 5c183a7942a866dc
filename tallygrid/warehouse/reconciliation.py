"""Reconcile row counts and revenue between the raw transactions and the fact tables."""

from pyspark.sql import DataFrame

from tallygrid.functions.numbers import revenue_sum
from tallygrid.functions.sql import case_when, literal, is_in
from tallygrid.operators.frames import aggregate, extend, union_all
from tallygrid.operators.joins import lookup_join
from tallygrid.sources.tables import Tables
from tallygrid.warehouse import cleaning

_PARENT_TABLE_BY_KEY = {
    "staff_id": "staff",
    "equipment_id": "equipment",
    "customer_id": "customer",
}


def reconcile_revenue(
    raw: Tables, rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES
) -> DataFrame:
    """Return row counts and totals by ``kind`` and ``outcome``.

    The outcome is ``removed`` (dropped by cleaning), ``not_positive`` (no positive total),
    ``no_id`` (a sale with a null id), ``unmatched`` (no parent row), ``counted`` (included once)
    or ``multiplied`` (join fan-out from duplicate parent keys). For each kind, ``source_rows``
    sums to the source row count and ``fact_revenue`` sums to the fact table's revenue.
    """
    clean = cleaning.clean_sources(raw, rules)
    sales = cleaning.reprice_sales(extend(raw["sales"], raw_total="total_sales_price"))
    hires = cleaning.assess_hires(raw["hire"], clean["customer"], clean["staff"], rules)
    is_void = is_in("sales_id", rules.void_sales)
    txns = union_all(
        [
            _classify_exclusions(
                sales, "sale", "total_sales_price", is_void, no_id="sales_id IS NULL"
            ),
            _classify_exclusions(
                hires, "hire", "total_hire_price", "drop_reason IS NOT NULL"
            ),
        ]
    )
    join_keys = (
        raw["sales"]
        .select(*_PARENT_TABLE_BY_KEY)
        .union(raw["hire"].select(*_PARENT_TABLE_BY_KEY))
    )
    for key, parent in _PARENT_TABLE_BY_KEY.items():
        parent_counts = aggregate(clean[parent], [key], **{f"{key}_rows": "count(*)"})
        txns = lookup_join(txns, parent_counts, [key], "left", keys_from=join_keys)

    fan_out = "(" + " * ".join(f"{key}_rows" for key in _PARENT_TABLE_BY_KEY) + ")"
    match_conditions = {"counted": f"{fan_out} = 1", "multiplied": f"{fan_out} > 1"}
    join_outcome = case_when(match_conditions, otherwise="unmatched")
    return aggregate(
        extend(txns, outcome=f"coalesce(set_aside, {join_outcome})"),
        ["kind", "outcome"],
        source_rows="count(*)",
        raw_total=revenue_sum("raw_total"),
        clean_total=revenue_sum("if(outcome = 'removed', NULL, clean_total)"),
        fact_revenue=revenue_sum(
            f"if(set_aside IS NULL, clean_total * {fan_out}, NULL)"
        ),
    )


def _classify_exclusions(
    txns: DataFrame, kind: str, total_col: str, is_removed: str, **extra_conditions: str
) -> DataFrame:
    conditions = {
        "removed": is_removed,
        "not_positive": f"({total_col} > 0) IS NOT TRUE",
        **extra_conditions,
    }
    return txns.selectExpr(
        f"{literal(kind)} AS kind",
        *_PARENT_TABLE_BY_KEY,
        "raw_total",
        f"{total_col} AS clean_total",
        f"{case_when(conditions)} AS set_aside",
    )
