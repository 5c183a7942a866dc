"""A predefined query across both pipelines that takes a session and an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.concurrency import run_concurrently
from tallygrid.functions.sql import literal
from tallygrid.operators.frames import union_all
from tallygrid.plans.questions import answer_question, extract_primary_metric
from tallygrid.plans.transit import publish_layers
from tallygrid.sources.scratch import scratch_folder
from tallygrid.transit.tables import read_unvalidated_feed
from tallygrid.warehouse.sources import read_sources
from tallygrid.warehouse.star import build_star_from_raw

_SAMPLE_QUESTIONS = (
    ("sales_in_month", "202001"),
    ("hire_revenue_at_branch", "CLAYTON"),
    ("sales_by_scale_in_season", "Summer"),
    ("suburbs_beyond", "800"),
    ("suburbs_beyond", "400"),
    ("distance_bands", None),
)


def published_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and access tables once, then run six sample queries against them."""
    output = scratch_folder(spark, "published")
    star = build_star_from_raw(spark, read_sources(spark, data_dir))
    run_concurrently(
        spark,
        lambda: output.subfolder("star").write_all(star),
        lambda: publish_layers(read_unvalidated_feed(spark, data_dir), output),
    )
    return union_all(
        extract_primary_metric(answer_question(output, question, argument)).selectExpr(
            f"{literal(question)} AS question",
            f"string({literal(argument)}) AS argument",
            "*",
        )
        for question, argument in _SAMPLE_QUESTIONS
    )
