"""Schemas and readers for the eight operational source tables."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.numbers import PRICE_TYPE
from tallygrid.functions.sql import literal
from tallygrid.operators.loading import get_accepted_rows
from tallygrid.sources.csv import parse_lines, read_lines
from tallygrid.sources.specs import TableSpec, index_by_name
from tallygrid.sources.tables import LazyTables, Tables, read_input

ADDRESS = TableSpec(
    "address",
    {"address_id": "bigint", "suburb": "string", "postcode": "string"},
    key=("address_id",),
)
CATEGORY = TableSpec(
    "category",
    {"category_id": "bigint", "category_description": "string"},
    key=("category_id",),
)
CUSTOMER = TableSpec(
    "customer",
    {
        "customer_id": "bigint",
        "customer_type_id": "bigint",
        "address_id": "bigint",
        "gender": "string",
    },
    key=("customer_id",),
    links={"customer_type_id": "customer_type", "address_id": "address"},
)
CUSTOMER_TYPE = TableSpec(
    "customer_type",
    {"customer_type_id": "bigint", "description": "string"},
    key=("customer_type_id",),
)
EQUIPMENT = TableSpec(
    "equipment",
    {"equipment_id": "bigint", "equipment_name": "string", "category_id": "bigint"},
    key=("equipment_id",),
    links={"category_id": "category"},
)
HIRE = TableSpec(
    "hire",
    {
        "hire_id": "bigint",
        "customer_id": "bigint",
        "staff_id": "bigint",
        "equipment_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "quantity": "int",
        "unit_hire_price": PRICE_TYPE,
        "total_hire_price": PRICE_TYPE,
        "recorded_at": "timestamp_ntz",
    },
    key=("hire_id",),
    links={"customer_id": "customer", "staff_id": "staff"},
)
SALES = TableSpec(
    "sales",
    {
        "sales_id": "bigint",
        "customer_id": "bigint",
        "staff_id": "bigint",
        "equipment_id": "bigint",
        "sales_date": "date",
        "quantity": "int",
        "unit_sales_price": PRICE_TYPE,
        "total_sales_price": PRICE_TYPE,
        "recorded_at": "timestamp_ntz",
    },
    key=("sales_id",),
    links={"customer_id": "customer", "staff_id": "staff"},
)
STAFF = TableSpec(
    "staff", {"staff_id": "bigint", "company_branch": "string"}, key=("staff_id",)
)

SOURCES = index_by_name(
    ADDRESS, CATEGORY, CUSTOMER, CUSTOMER_TYPE, EQUIPMENT, HIRE, SALES, STAFF
)


def read_sources(spark: SparkSession, data_dir: str) -> Tables:
    """Lazily read the raw source tables from a directory of Parquet extracts.

    Categories, customer types and staff share the ``lookup_rows`` table. Addresses are parsed from
    raw CSV lines, and malformed lines are dropped.
    """

    @cache
    def read_lookup_rows() -> DataFrame:
        ddl = "source_name string, lookup_id bigint, lookup_text string"
        return read_input(spark, data_dir, "lookup_rows", ddl)

    def read_lookup_table(spec: TableSpec) -> DataFrame:
        key_col, label_col = spec.columns
        df = read_lookup_rows().filter(f"source_name = {literal(spec.name)}")
        return df.selectExpr(f"lookup_id AS {key_col}", f"lookup_text AS {label_col}")

    return LazyTables(
        address=lambda: get_accepted_rows(
            parse_lines(read_lines(spark, data_dir), ADDRESS), ADDRESS
        ),
        category=partial(read_lookup_table, CATEGORY),
        customer=partial(
            read_input, spark, data_dir, "customer_accounts", CUSTOMER.ddl()
        ),
        customer_type=partial(read_lookup_table, CUSTOMER_TYPE),
        equipment=partial(read_input, spark, data_dir, "equipment", EQUIPMENT.ddl()),
        hire=partial(read_input, spark, data_dir, "equipment_hires", HIRE.ddl()),
        sales=partial(read_input, spark, data_dir, "equipment_sales", SALES.ddl()),
        staff=partial(read_lookup_table, STAFF),
    )
