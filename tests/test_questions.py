"""Test individual question queries against published tables."""

from pathlib import Path

import pytest

from tallygrid.plans import queries
from tallygrid.plans.questions import QUESTIONS, answer_question
from tallygrid.plans.sql import PUBLISHED_ANSWERS
from tallygrid.sources.tables import TableFolder
from tallygrid.transit import sql as transit_sql
from tallygrid.warehouse.sql import STAR_SLICES
from tests.support import assert_matches_sql, assert_rows, rows, sql_rows


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    folder = TableFolder(spark, str(tmp_path_factory.mktemp("published")))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "scratch_folder", lambda *_: folder)
        return folder, queries.published_question(spark, awkward_dir)


def test_published_answers_match_reference_sql_on_raw_tables(published, awkward_dir):
    assert_matches_sql(published[1], PUBLISHED_ANSWERS, awkward_dir)


def test_questions_with_default_arguments_match_standard_reports(
    published, awkward_dir
):
    folder, _ = published
    slices = [
        rows(answer_question(folder, question))[0] for question in list(QUESTIONS)[:8]
    ]
    expected = [row[1:] for row in sql_rows(STAR_SLICES, awkward_dir)]
    assert_rows([(value and float(value),) for (value,) in slices], expected)
    assert_matches_sql(
        answer_question(folder, "isolated_blocks"),
        transit_sql.ISOLATED_BLOCKS,
        awkward_dir,
    )
    assert_matches_sql(
        answer_question(folder, "distance_stats"),
        transit_sql.DISTANCE_STATS,
        awkward_dir,
    )


def test_arguments_are_safe_from_sql_injection(published):
    folder, _ = published
    assert rows(
        answer_question(folder, "hire_revenue_at_branch", "x' OR 'a' = 'a")
    ) == [(None,)]
    for question, argument in [
        ("suburbs_beyond", "0 OR true"),
        ("distance_bands", "400"),
    ]:
        with pytest.raises(ValueError):
            answer_question(folder, question, argument)


def test_question_requires_only_its_input_tables_to_be_committed(published, folder):
    star_folder = folder.subfolder("star")
    star_folder.write_all(
        {name: published[0][f"star/{name}"] for name in ("fact_sales", "fact_hire")}
    )
    Path(star_folder.path_of("fact_hire/_SUCCESS")).unlink()
    assert rows(answer_question(folder, "sales_in_month")) == rows(
        answer_question(published[0], "sales_in_month")
    )
    for question in (
        "hire_revenue_at_branch",
        "avg_sale_in_category",
        "distance_bands",
    ):
        with pytest.raises(KeyError, match="no finished table"):
            answer_question(folder, question)
