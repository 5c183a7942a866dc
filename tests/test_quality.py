"""Test data quality checks and generic repair operations, with a focus on null handling."""

import pytest

from tallygrid.operators import quality, repair
from tallygrid.sources.sizes import estimate_size_bytes
from tests.support import assert_rows, create_df, physical_plan


@pytest.fixture
def keys(spark):
    return lambda *values: create_df(spark, "key int", [(value,) for value in values])


@pytest.mark.parametrize(
    ("parent", "orphans", "survivors"),
    [
        ([1, 1], [(2, False)], [1, None]),
        ([1, None], [(2, True)], [1, 2, None]),
        ([], [(1, False), (2, False), (None, False)], []),
    ],
)
def test_orphan_detection_follows_not_in_null_semantics(
    keys, parent, orphans, survivors
):
    child_df = keys(1, 2, None)
    assert_rows(quality.find_orphans(child_df, keys(*parent), "key"), orphans)
    assert_rows(repair.drop_orphans(child_df, keys(*parent), "key"), zip(survivors))


def test_foreign_key_check_allows_null_child_keys_and_ignores_null_parent_keys(keys):
    assert_rows(
        quality.check_foreign_key(keys(1, 2, 2, None), keys(1, None), "key"), [(2, 2)]
    )


def test_primary_key_must_be_non_null_and_unique(spark):
    data = [(1, 1, "x"), (1, 1, "x"), (1, 1, None), (1, 2, "x"), (2, None, "x")]
    violations_df = quality.check_primary_key(
        create_df(spark, "a int, b int, c string", data), ["a", "b"]
    )
    assert_rows(violations_df, [(1, 1, 3, 2), (2, None, 1, 1)])


def test_null_condition_neither_deletes_nor_updates(keys):
    assert_rows(repair.delete_where(keys(1, 2, None), "key != 1"), [(1,), (None,)])
    assert_rows(
        repair.update_where(keys(1, 2, None), "key != 1", {"key": "0"}),
        zip([1, 0, None]),
    )


def test_update_evaluates_assignments_against_original_row(spark):
    df = create_df(spark, "a int, b int", [(1, 2)])
    assert_rows(repair.update_where(df, "a < b", {"a": "b", "b": "a"}), [(2, 1)])
    with pytest.raises(ValueError, match="typo"):
        repair.update_where(df, "true", {"typo": "1"})


def test_column_profile_measures_string_length_in_bytes(spark):
    df = create_df(spark, "n int, text string", [(None, "é–"), (1, "abcd")])
    assert_rows(
        quality.profile_columns({"full": df, "empty": df.limit(0)}),
        [
            ("empty", "n", 1, "int", 0, None),
            ("empty", "text", 2, "string", 0, None),
            ("full", "n", 1, "int", 1, None),
            ("full", "text", 2, "string", 0, 5),
        ],
        ordered=True,
    )


def test_foreign_key_check_does_not_broadcast_large_parent_keys(
    spark, folder, keys, spark_setting
):
    parent_df = folder.write(
        "parent", spark.range(20_000).selectExpr("int(id) AS key", "'a' AS name")
    )
    spark_setting(
        "spark.sql.autoBroadcastJoinThreshold", str(estimate_size_bytes(parent_df) - 1)
    )
    violations_df = quality.check_foreign_key(keys(1, -1, -1, None), parent_df, "key")
    assert "Broadcast" not in physical_plan(violations_df)
    assert_rows(violations_df, [(-1, 2)])
