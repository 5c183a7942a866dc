"""Test size-checked broadcast joins and salting of hot keys across tasks."""

import pytest

from tallygrid.operators import joins
from tallygrid.operators.joins import (
    HotKeySample,
    fits_in_broadcast,
    lookup_join,
    salted_join,
)
from tallygrid.sources import sizes
from tallygrid.sources.scratch import checkpoint_df
from tests.support import assert_rows, create_df, physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 1000 END AS key"
    return spark.range(0, 120_000, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    data = [(key, "a") for key in range(900)] + [(7, "b"), (None, "c")]
    return create_df(spark, "key bigint, label string", data)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, no_broadcasts, how):
    salted_df = salted_join(skewed, lookup, ["key"], how)
    unsalted_df = skewed.join(lookup, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_rows(
        salted_df.groupBy(unsalted_df.columns).count(),
        rows(unsalted_df.groupBy(unsalted_df.columns).count()),
    )


def test_salting_reduces_partition_skew(skewed, lookup, no_broadcasts, spark_setting):
    spark_setting("spark.sql.adaptive.enabled", "false")

    def max_partition_fraction(joined_df) -> float:
        partition_sizes_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        counts = [count for _, count in rows(partition_sizes_df)]
        return max(counts) / sum(counts)

    assert max_partition_fraction(skewed.join(lookup, "key", "left")) > 0.5
    assert max_partition_fraction(lookup_join(skewed, lookup, ["key"], "left")) < 0.3


def test_all_hot_keys_are_salted_for_each_join_key(spark, spark_setting):
    spark_setting("spark.sql.shuffle.partitions", "1000")
    df = spark.range(6_000_000).selectExpr("id % 700 AS a", "id % 2 AS b", "id")
    sample = HotKeySample(df, ["a"], ["b"], ["id"])
    hot_key_counts = [sum(map(len, sample.salts([key]).values())) for key in df.columns]
    assert hot_key_counts == [700, 2, 0]


def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcasts
):
    df = spark.range(400_000)
    keys_df = spark.range(0, 400_000, 4).selectExpr("int(id) AS id")
    candidates_df = joins.flag_possible_matches(df, keys_df, ["id"]).filter(
        "_may_match"
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id % 4 = 0)", "count_if(id % 4 > 0)"
    ).first()
    assert true_positives == joins.semi_join(df, keys_df, ["id"]).count() == 100_000
    assert false_positives < 100


def test_repartition_for_compute_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(sizes, "_MAX_TASK_BYTES", 80)
    for n_rows in (1_000, 10_000):
        assert f", {n_rows // 10})" in physical_plan(
            sizes.repartition_for_compute(spark.range(n_rows), "id")
        )


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, lookup, ["key"], "full")


def test_lookup_is_broadcast_only_within_threshold(skewed, lookup, spark_setting):
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(skewed, lookup, ["key"], "left")
    )
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "Broadcast" not in physical_plan(
        lookup_join(skewed, lookup, ["key"], "left")
    )


def test_checkpoint_size_is_estimated_from_files_not_source_plan(spark, spark_setting):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "100k")
    exploded_df = (
        spark.range(10)
        .selectExpr("explode(sequence(id, 10000)) AS n")
        .selectExpr("hash(n)")
    )
    assert not fits_in_broadcast(checkpoint_df(exploded_df))
    filtered_df = spark.range(1_000_000).filter("id < 5")
    assert not fits_in_broadcast(filtered_df)
    assert fits_in_broadcast(checkpoint_df(filtered_df))
