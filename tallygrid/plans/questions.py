"""Read-only ad hoc queries against the output folder of a completed run.

Each query reads only the tables it needs, and fails if one is missing or partially written.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallygrid.functions.numbers import REVENUE_TYPE
from tallygrid.sources.tables import TableFolder, Tables
from tallygrid.transit import reports
from tallygrid.warehouse import slices
from tallygrid.warehouse.slices import STANDARD_SLICES


@dataclass(frozen=True)
class Question:
    """A query over the tables of one ``stage``. It accepts an argument only if ``parse`` is set."""

    stage: str
    answer: Callable[..., DataFrame]
    parse: Callable[[str], object] | None = None


def _make_slice_question(
    preset: str, filter_field: str, parse: Callable = str
) -> Question:
    """Build a question from a standard star schema slice; its argument overrides one filter."""

    def run_query(star: Tables, *args: object) -> DataFrame:
        slice_spec = replace(STANDARD_SLICES[preset], **dict(zip([filter_field], args)))
        return slices.compute_single_slice_metric(star, slice_spec)

    return Question("star", run_query, parse)


def _make_distance_question(
    report: Callable, *extra_tables: str, parse: Callable | None = None
) -> Question:
    def run_query(access: Tables, *args: object) -> DataFrame:
        return report(
            access["nearest"], *(access[name] for name in extra_tables), *args
        )

    return Question("access", run_query, parse)


QUESTIONS = {
    "sales_in_month": _make_slice_question("sales_jan_2020", "month_id", int),
    "units_sold_in_season": _make_slice_question("units_sold_winter_2018", "season"),
    "units_hired_by_customer_type": _make_slice_question(
        "units_hired_business", "customer_type", str.upper
    ),
    "hire_revenue_at_branch": _make_slice_question(
        "hire_revenue_branch", "company_branch"
    ),
    "summer_hires_in_category": _make_slice_question(
        "trailers_hired_summer", "category", str.upper
    ),
    "avg_sale_in_category": _make_slice_question(
        "avg_sale_lighting_2019", "category", str.upper
    ),
    "avg_hire_in_category": _make_slice_question(
        "avg_hire_vehicles_individual", "category", str.upper
    ),
    "high_sales_in_season": _make_slice_question("high_sales_summer", "season"),
    "sales_by_scale_in_season": Question("star", slices.sales_by_scale, str),
    "farthest_blocks": _make_distance_question(reports.farthest_blocks, parse=int),
    "isolated_blocks": _make_distance_question(
        reports.isolated_blocks, "block_suburbs", parse=int
    ),
    "suburbs_beyond": _make_distance_question(
        reports.suburbs_beyond, "block_suburbs", parse=int
    ),
    "distance_bands": _make_distance_question(reports.distance_bands),
    "distance_stats": _make_distance_question(reports.distance_stats),
    "distance_quantiles": _make_distance_question(reports.distance_quantiles),
}


def answer_question(
    output: TableFolder, question: str, argument: str | None = None
) -> DataFrame:
    """Run one of ``QUESTIONS``. If ``argument`` is omitted, use the standard report's default."""
    query = QUESTIONS[question]
    if argument is None:
        return query.answer(output.subfolder(query.stage))
    if query.parse is None:
        raise ValueError(f"{question} takes no argument")
    return query.answer(output.subfolder(query.stage), query.parse(argument))


def extract_primary_metric(df: DataFrame) -> DataFrame:
    """Return the first metric as a decimal ``answer`` and any preceding column as ``label``."""
    *label_cols, metric_col = df.columns[:2]
    return df.selectExpr(
        f"string({label_cols[0] if label_cols else 'NULL'}) AS label",
        f"cast({metric_col} AS {REVENUE_TYPE}) AS answer",
    )
