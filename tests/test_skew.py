"""Test that skew-aware operators match their standard equivalents and distribute work across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import skew
from skyledger.operators.imputation import impute_with_means
from skyledger.runtime import job_settings, create_literal_df
from tests.builders import values
from tests.plans import get_physical_plan


@pytest.fixture
def skewed(spark):
    rng = random.Random(2)
    rows = [("hub", rng.choice([None, *range(30)])) for _ in range(200)] + [
        (None, 7)
    ] * 150
    rows += [(f"s{rng.randrange(20)}", rng.randrange(5)) for _ in range(60)]
    rng.shuffle(rows)
    return create_literal_df(spark, rows, "key string, value int")


def test_number_rows_matches_row_number_with_hot_keys_and_duplicates(
    skewed, tiny_limits
):
    expected_df = skewed.withColumn(
        "number", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert values(skew.number_rows(skewed, ["key"], ["value"], "number")) == values(
        expected_df
    )


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(0, 800, numPartitions=8).select(
        F.lit("hub").alias("key"), (F.col("id") * 0).alias("value")
    )
    numbered_df = skew.number_skewed_rows(duplicates_df, ["key"], ["value"], "number")
    assert values(numbered_df, "number") == [(number,) for number in range(1, 801)]
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 400
    )


def test_split_skewed_groups_isolates_only_hot_keys(skewed, tiny_limits):
    regular_df, hot_key_df = skew.split_skewed_groups(skewed, ["key"])
    assert values(hot_key_df.groupBy("key").count()) == [(None, 150), ("hub", 200)]
    assert regular_df.count() == 60


@pytest.mark.parametrize(
    ("text_bytes", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, skewed, monkeypatch, text_bytes, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 500)
    lookup_df = create_literal_df(
        spark,
        [("hub", {"text": "x" * text_bytes})],
        "key string, note struct<text: string>",
    )
    assert join in get_physical_plan(
        skewed.join(skew.materialize_lookup(lookup_df), "key", "left")
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = skew.top_per_group(skewed, ["key"], ["value"], 3)
    assert "Partial" in get_physical_plan(top_df)


def test_large_group_is_not_split_when_small_relative_to_rows_per_task(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 20)
    uniform_df = spark.range(4000).selectExpr("id % 40 AS key")
    assert skew.split_skewed_groups(uniform_df, ["key"])[1] is None
    _, hot_key_df = skew.split_skewed_groups(
        uniform_df.union(spark.range(2000).selectExpr("7L")), ["key"]
    )
    assert values(hot_key_df.groupBy("key").count()) == [(7, 2100)]


def test_imputation_uses_aqe_skew_join_when_means_exceed_broadcast_limit(
    spark, tiny_limits
):
    station_expr = "IF(id % 3 = 0, '0', string(id % 100)) AS station"
    reports_df = spark.range(60_000).selectExpr(
        station_expr, "IF(id % 10 = 0, NULL, rand(1)) AS tmpf"
    )
    means_df = skew.materialize_lookup(
        spark.range(100).selectExpr("string(id) AS station", "2D AS avg_tmpf")
    )
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with job_settings(spark, skew_join_settings):
        counts_df = (
            impute_with_means(reports_df, means_df, ["tmpf"])
            .groupBy("station")
            .agg(F.count("tmpf"))
        )
        assert (
            sum(non_null_count for _, non_null_count in counts_df.collect()) == 60_000
        )
        assert "skew=true" in get_physical_plan(counts_df)
