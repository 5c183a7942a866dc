"""Read and write tables in a Spark catalog schema."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.concurrency import map_concurrently
from tallygrid.functions.sql import literal, quoted
from tallygrid.operators.quality import table_row_counts
from tallygrid.sources.tables import Tables


def save_tables(
    spark: SparkSession, schema: str, tables: Tables, location: str | None = None
) -> None:
    """Create or replace tables in a schema, creating the schema at ``location`` if needed."""
    location_clause = f"LOCATION {literal(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} {location_clause}")

    def save_table(name: str) -> None:
        tables[name].write.saveAsTable(
            _qualify_table_name(schema, name), format="parquet", mode="overwrite"
        )

    map_concurrently(spark, save_table, tables)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Overwrite an existing table, preserving its schema; columns are matched by name."""
    columns = df.sparkSession.table(table).columns
    df.selectExpr(*map(quoted, columns)).write.insertInto(table, overwrite=True)


def schema_tables(spark: SparkSession, schema: str) -> dict[str, DataFrame]:
    """Return all tables in a schema, keyed by lowercase name and excluding temporary views."""
    table_rows = spark.sql(f"SHOW TABLES IN {quoted(schema)}").collect()
    names = [row.tableName for row in table_rows if not row.isTemporary]
    return {
        name.lower(): spark.table(_qualify_table_name(schema, name)) for name in names
    }


def schema_row_counts(spark: SparkSession, schema: str) -> DataFrame:
    """Return the exact row count of every table in a schema."""
    return (
        table_row_counts(spark, schema_tables(spark, schema))
        .selectExpr(
            f"{literal(schema)} AS table_schema", "table_name", "row_count AS rows_n"
        )
        .orderBy("table_name")
    )


def _qualify_table_name(schema: str, table: str) -> str:
    return f"{quoted(schema)}.{quoted(table)}"
