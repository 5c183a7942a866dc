"""Warehouse pipeline: clean the sources, build the star schema, then generate the reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.frames import extend
from tallygrid.operators.quality import compute_control_counts
from tallygrid.plans.stages import Stage, run_stages
from tallygrid.sources.tables import Reader, TableFolder, Tables
from tallygrid.warehouse.audit import run_audits
from tallygrid.warehouse.cleaning import DEFAULT_RULES, CleaningRules, clean_sources
from tallygrid.warehouse.reports import (
    REPORTS,
    compute_control_totals,
    build_standard_reports,
)
from tallygrid.warehouse.sources import SOURCES, read_sources
from tallygrid.warehouse.star import (
    DEFAULT_BANDS,
    STAR_TABLES,
    PriceBands,
    build_star,
    key_violations,
    summarize_star,
)

# For each source, a struct of the columns that cleaning may modify.
_REPAIRED_VALUE_EXPRS = {
    "category": "struct(category_description)",
    "hire": "struct(total_hire_price)",
    "sales": "struct(quantity, total_sales_price)",
}


def run_warehouse(
    spark: SparkSession,
    source: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    bands: PriceBands = DEFAULT_BANDS,
    stop_after: str | None = None,
    resume: bool = True,
    read: Reader = read_sources,
) -> TableFolder:
    """Run the ``clean``, ``star`` and ``reports`` stages in order, each writing its own subfolder.

    See :func:`tallygrid.plans.stages.run_stages` for ``stop_after`` and ``resume``.

    Args:
        read: Reads the eight raw tables at ``source``. The default expects a folder of extracts;
            :func:`tallygrid.sources.catalog.schema_tables` expects a catalog schema.
    """
    output = TableFolder(spark, output_dir)
    raw = read(spark, source)
    star = build_star(spark, output.subfolder("clean"), bands)
    stages = [
        Stage("clean", SOURCES, partial(publish_clean, raw, rules=rules)),
        Stage("star", STAR_TABLES, partial(publish_star, star)),
        Stage("reports", REPORTS, partial(publish_reports, output.subfolder("star"))),
    ]
    run_stages(
        stages, output, (read.__name__, source, rules, bands), stop_after, resume
    )
    return output


def publish_clean(
    raw: Tables, folder: TableFolder, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write the cleaned sources, and return input, output and changed row counts per source.

    The sources are first copied to ``snapshot``, so the checks in ``audit`` and the cleaning step
    read the same rows even if the sources change during the run.
    """
    snapshot = folder.subfolder("snapshot").write_all(raw)
    cleaned = folder.write_all(clean_sources(snapshot, rules))
    folder.subfolder("audit").write_all(run_audits(snapshot, cleaned))

    with_raw_values = {
        name: extend(snapshot[name], _raw=expr)
        for name, expr in _REPAIRED_VALUE_EXPRS.items()
    }
    cleaned_with_raw = clean_sources(snapshot | with_raw_values, rules)
    return compute_control_counts(
        folder.spark,
        [(name, df, {"rows_in": "1"}) for name, df in snapshot.items()]
        + [(name, df, {"rows_out": "1"}) for name, df in cleaned.items()]
        + [
            (
                name,
                cleaned_with_raw[name],
                {"rows_changed": f"_raw IS DISTINCT FROM {expr}"},
            )
            for name, expr in _REPAIRED_VALUE_EXPRS.items()
        ],
    )


def publish_star(star: Tables, folder: TableFolder) -> DataFrame:
    """Write the star schema and its key constraint violations, and return counts per table.

    Violations are reported under ``audit``; they do not drop rows or fail the build.
    """
    written = folder.write_all(star)
    violations = folder.subfolder("audit").write(
        "key_violations", key_violations(written)
    )
    return summarize_star(folder.spark, written, violations)


def publish_reports(star: Tables, folder: TableFolder) -> DataFrame:
    """Write the standard reports for a persisted star schema, and return their control totals."""
    return compute_control_totals(folder.write_all(build_standard_reports(star)))
