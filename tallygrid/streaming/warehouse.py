"""Streaming jobs over raw sales and hires. Late-arriving rows are never dropped.

``clean_tables`` is the static side of the joins: the cleaned customer, equipment and staff tables,
keyed by source name.
"""

from functools import partial

from pyspark.sql import DataFrame

from tallygrid.functions.dates import to_month_key, year_from_month_key
from tallygrid.functions.numbers import PRICE_TYPE, REVENUE_TYPE, revenue_sum
from tallygrid.functions.text import normalise_label
from tallygrid.operators.frames import add_up, aggregate, union_with_labels, union_all
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.loading import QUARANTINE
from tallygrid.sources.batched import AppendOnlyTable, UpsertTable
from tallygrid.sources.scratch import checkpoint_df
from tallygrid.sources.specs import TableSpec
from tallygrid.sources.tables import TableFolder, Tables
from tallygrid.streaming.job import StreamingJob
from tallygrid.warehouse import cleaning, star
from tallygrid.warehouse.cleaning import DEFAULT_RULES, CleaningRules
from tallygrid.warehouse.slices import union_transactions
from tallygrid.warehouse.sources import HIRE, SALES

DAILY_REVENUE = TableSpec(
    "daily_revenue",
    {
        "business_date": "date",
        "company_branch": "string",
        "sales_revenue": REVENUE_TYPE,
        "sales_count": "bigint",
        "hire_revenue": REVENUE_TYPE,
        "hire_count": "bigint",
    },
    key=("business_date", "company_branch"),
)

_ASSESSED_HIRE = TableSpec(
    "hire", {**HIRE.columns, "raw_total": PRICE_TYPE, "drop_reason": "string"}
)
_RECEIVED_TRANSACTIONS = TableSpec(
    "received", {"kind": "string", **SALES.columns, **HIRE.columns}
)


class SalesFactStream(StreamingJob):
    """Incrementally maintains the sales fact table to match a full build over all received sales."""

    def __init__(
        self,
        folder: TableFolder,
        clean_tables: Tables,
        rules: CleaningRules = DEFAULT_RULES,
        bands: star.PriceBands = star.DEFAULT_BANDS,
    ) -> None:
        super().__init__(folder)
        merge_fn = partial(add_up, star.FACT_SALES)
        self._fact = UpsertTable(
            folder, star.FACT_SALES, year_from_month_key("month_id"), merge_fn
        )
        self._lookups = star.build_grain_lookups(clean_tables)
        self._rules = rules
        self._bands = bands

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        sales = cleaning.clean_sales(batch, self._rules)
        self._fact.merge(batch_id, star.fact_sales(sales, self._lookups, self._bands))

    def result(self) -> DataFrame:
        return self._fact.read()


class HireCleaningStream(StreamingJob):
    """Writes valid hires to ``cleaned`` and rejected hires, with a reason, to ``quarantine``."""

    def __init__(
        self,
        folder: TableFolder,
        clean_tables: Tables,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(folder)
        self.cleaned = AppendOnlyTable(folder, _ASSESSED_HIRE)
        self.quarantine = AppendOnlyTable(folder.subfolder(QUARANTINE), _ASSESSED_HIRE)
        self._clean = clean_tables
        self._rules = rules

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        assessed = checkpoint_df(
            cleaning.assess_hires(
                batch, self._clean["customer"], self._clean["staff"], self._rules
            )
        )
        rejected_hires = assessed.filter("drop_reason IS NOT NULL")
        self.cleaned.write(batch_id, assessed.filter("drop_reason IS NULL"))
        self.quarantine.write(
            batch_id,
            rejected_hires.withColumn("total_hire_price", rejected_hires.raw_total),
        )

    def result(self) -> DataFrame:
        """Return row counts and totals for both outputs, by recorded month and outcome."""
        month_expr = f"{to_month_key('recorded_at')} AS recorded_month"
        valid_hires = self.cleaned.read().selectExpr(
            month_expr,
            "if(total_hire_price <=> raw_total, 'unchanged', 'repriced') AS outcome",
            "raw_total",
            "total_hire_price AS clean_total",
        )
        rejected_hires = self.quarantine.read().selectExpr(
            month_expr, "drop_reason AS outcome", "raw_total"
        )
        return aggregate(
            union_all([valid_hires, rejected_hires]),
            ["recorded_month", "outcome"],
            row_count="count(*)",
            raw_total=revenue_sum("raw_total"),
            clean_total=revenue_sum("clean_total"),
        )


def union_sales_and_hires(sales: DataFrame, hires: DataFrame) -> DataFrame:
    """Union the raw sales and hire streams into the input for :class:`DailyRevenueStream`."""
    return union_with_labels({"sale": sales, "hire": hires}, "kind")


class DailyRevenueStream(StreamingJob):
    """Maintains revenue by business date and branch, deduplicating redelivered rows.

    A row may be redelivered at any time, so no watermark can bound the deduplication state. Seen
    rows are stored in a Parquet table instead of the state store. A duplicate has the same
    ``recorded_at`` as its original, so a batch can skip stored data outside its own time range.
    """

    def __init__(
        self,
        folder: TableFolder,
        clean_tables: Tables,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(folder)
        merge_fn = partial(add_up, DAILY_REVENUE)
        self._daily = UpsertTable(
            folder, DAILY_REVENUE, "year(business_date)", merge_fn
        )
        self._received = AppendOnlyTable(folder, _RECEIVED_TRANSACTIONS)
        self._clean = clean_tables
        self._rules = rules

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_rows = self._received.write_unseen(
            batch_id, batch, in_order_of="recorded_at"
        )
        self._daily.merge(batch_id, self._daily_totals(new_rows))

    def result(self) -> DataFrame:
        return self._daily.read()

    def _daily_totals(self, raw_txns: DataFrame) -> DataFrame:
        customer = self._clean["customer"]
        staff = self._clean["staff"]
        txns = union_transactions(
            cleaning.clean_sales(raw_txns.filter("kind = 'sale'"), self._rules),
            cleaning.clean_hires(
                raw_txns.filter("kind = 'hire'"), customer, staff, self._rules
            ),
        ).filter("total_price > 0 AND txn_date IS NOT NULL")
        min_branch_expr = f"min({normalise_label('company_branch')})"
        branches = aggregate(staff, ["staff_id"], company_branch=min_branch_expr)
        txns_with_branch = lookup_join(
            txns, branches, ["staff_id"], "left", keys_from=raw_txns
        )
        return aggregate(
            txns_with_branch.withColumnRenamed("txn_date", "business_date"),
            DAILY_REVENUE.key,
            sales_revenue=revenue_sum("if(kind = 'sale', total_price, NULL)"),
            sales_count="count_if(kind = 'sale')",
            hire_revenue=revenue_sum("if(kind = 'hire', total_price, NULL)"),
            hire_count="count_if(kind = 'hire')",
        )
