"""Update stored tables incrementally, one batch at a time, instead of rebuilding them."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tallygrid.functions.dates import year_from_month_key
from tallygrid.operators.frames import add_up, aggregate, extend
from tallygrid.operators.loading import QUARANTINE
from tallygrid.operators.quality import find_nulls
from tallygrid.operators.repair import drop_null_keys
from tallygrid.sources.batched import AppendOnlyTable, UpsertTable
from tallygrid.sources.tables import TableFolder, Tables
from tallygrid.warehouse.cleaning import DEFAULT_RULES, CleaningRules, repair_hires
from tallygrid.warehouse.sources import SALES
from tallygrid.warehouse.star import FACT_HIRE, fact_hire

# Deduplication keeps the row of each sale that sorts highest by these columns; nulls sort lowest.
SALE_DEDUP_ORDER = (
    "recorded_at",
    "total_sales_price",
    "quantity",
    "unit_sales_price",
    "sales_date",
    "customer_id",
    "staff_id",
    "equipment_id",
)


class HireFact:
    """Stored hire fact table, updated incrementally from batches of raw hires.

    Args:
        lookups: See :func:`tallygrid.warehouse.star.build_grain_lookups`.
    """

    def __init__(
        self, folder: TableFolder, lookups: Tables, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        spec = replace(FACT_HIRE, columns={**FACT_HIRE.columns, "last_batch": "int"})
        merge_fn = partial(add_up, spec, last_batch="max(last_batch)")
        self.table = UpsertTable(
            folder, spec, year_from_month_key("month_id"), merge_fn
        )
        self._lookups = lookups
        self._rules = rules

    def merge(self, batch_id: int, hires: DataFrame) -> None:
        """Aggregate a batch into the fact rows by start month, unless it was already applied."""
        if batch_id in self.table.applied_batches():
            return
        batch_facts = fact_hire(repair_hires(hires, self._rules), self._lookups)
        self.table.merge(batch_id, extend(batch_facts, last_batch=f"int({batch_id})"))


class CurrentSales:
    """Stored table holding the latest raw record for each sale.

    Ids are issued in ascending order, so the table is partitioned by id range: a batch rewrites
    only the newest partitions and those that contain a correction.

    Args:
        ids_per_run: Number of consecutive ids per range. Must not change once the table exists.
        num_partitions: Number of ranges after which partition values wrap around. Must not
            change either.
    """

    def __init__(
        self,
        folder: TableFolder,
        ids_per_run: int = 100_000,
        num_partitions: int = 100_000,
    ) -> None:
        partition_expr = f"pmod(sales_id DIV {ids_per_run}, {num_partitions})"
        self.table = UpsertTable(folder, SALES, partition_expr, latest_sales)
        self.quarantine = AppendOnlyTable(folder.subfolder(QUARANTINE), SALES)

    def merge(self, batch_id: int, sales: DataFrame) -> None:
        """Upsert a batch of sales and quarantine rows with a null id."""
        if batch_id in self.table.applied_batches():
            return
        self.quarantine.write(batch_id, find_nulls(sales, "sales_id"))
        self.table.merge(batch_id, latest_sales(drop_null_keys(sales, "sales_id")))


def latest_sales(sales: DataFrame) -> DataFrame:
    """Return the latest record for each sale, regardless of input order or duplicates."""
    latest = aggregate(
        sales, ["sales_id"], latest=f"max(struct({', '.join(SALE_DEDUP_ORDER)}))"
    )
    return latest.selectExpr(
        *(c if c in SALES.key else f"latest.{c}" for c in SALES.columns)
    )
