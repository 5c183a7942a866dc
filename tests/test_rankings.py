"""Test top-N suburb rankings with more suburbs than the limit and ties at the cutoff."""

import pytest

from tallygrid.transit import reports
from tests.support import create_df, rows

# Thirty suburbs in tied groups of up to seven. Groups with a higher level rank first.
LEVELS = {f"suburb {n * 7 % 30:02d}": 4 - n // 7 for n in range(30)}


@pytest.mark.parametrize(
    ("report", "density", "listed"),
    [
        (reports.suburb_concentration, 0, 20),
        (reports.high_density_suburbs, 11, 15),
        (reports.mid_density_suburbs, 3, 30),
        (reports.low_density_suburbs, 1, 20),
        (reports.coverage_gaps, 0, 15),
        (reports.suburb_scores, 0, 15),
    ],
)
def test_ranking_breaks_ties_by_name_before_applying_limit(
    spark, report, density, listed
):
    block_suburbs = [
        (f"{name}/{n}", name)
        for name, level in LEVELS.items()
        for n in range(10 + level)
    ]
    blocks_df = create_df(
        spark,
        f"""mb_code21 string, areasqkm21 double, stop_count bigint, {reports.DENSITY_COL} double,
            covered boolean, access_score double""",
        [
            (code, 1.0, 1, density + LEVELS[suburb] / 8, False, LEVELS[suburb] / 8)
            for code, suburb in block_suburbs
        ],
    )
    ranking_df = report(
        blocks_df,
        create_df(spark, "mb_code_2021 string, sal_name_2021 string", block_suburbs),
    )
    expected = sorted(LEVELS, key=lambda name: (-LEVELS[name], name))[:listed]
    assert [row[0] for row in rows(ranking_df)] == expected
