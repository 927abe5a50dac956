"""Tests that ranks, medians and joins stay exact and well distributed under data skew."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, median, row_number, spark_partition_id

from tests.support import assert_same_rows
from weekahead.ml.splits import with_stratified_folds
from weekahead.operators import joins
from weekahead.operators.ordering import exact_median, with_rank


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with half its rows in group 0 and a third of its values tied."""
    return spark.range(0, 6000, numPartitions=4).selectExpr(
        "id",
        "if(id % 2 = 0, 0, int(log2(id))) AS part",
        "if(id % 3 = 0, 0.25D, sin(id)) AS value",
    )


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("group", [["part"], []])
def test_with_rank_matches_row_number_window(skewed, as_if_large, group):
    order_by = [desc("value"), "id"]
    expected_rank = (
        row_number().over(Window.partitionBy(*group).orderBy(*order_by)).cast("bigint")
    )
    assert_same_rows(
        with_rank(skewed, group, order_by), skewed.withColumn("rank_no", expected_rank)
    )


def test_medians_are_exact_for_large_and_small_groups(skewed, as_if_large):
    small_groups_df = skewed.selectExpr(
        "id", "100 + int(sqrt(id)) AS part", "exp(9 * cos(id)) AS value"
    )
    df = skewed.union(small_groups_df)
    expected_df = df.groupBy("part").agg(median("value").alias("median"))
    assert_same_rows(exact_median(df, ["part"], "value"), expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    spark, skewed, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    lookup_df = spark.range(16).selectExpr("int(id % 11) AS part", "id AS detail")
    assert_same_rows(
        joins.salted_join(skewed, lookup_df, ["part"], how),
        skewed.join(lookup_df, "part", how),
    )


def test_salting_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(20).selectExpr("int(id) AS part")
    assert max(count_rows_per_partition(skewed.join(lookup_df, "part"))) >= 3000
    assert (
        max(count_rows_per_partition(joins.lookup_join(skewed, lookup_df, ["part"])))
        < 1500
    )


def test_stratified_folds_assign_minority_class_to_lowest_folds(spark):
    df = spark.range(16).selectExpr(
        "format_string('S%02d', id) AS symbol",
        "DATE '2023-01-06' AS trade_date",
        "int(id < 3) AS label",
    )
    folds = with_stratified_folds(df, 5).orderBy("symbol").toArrow()["fold"].to_numpy()
    assert folds[:3].tolist() == [0, 1, 2]
    assert np.bincount(folds[3:]).tolist() == [3, 3, 3, 2, 2]
