"""Model-free market and single-feature signals, used as baselines for the models."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, year

from weekahead.defaults import BENCHMARK, SCREEN_THRESHOLD
from weekahead.functions.numeric import finite
from weekahead.operators.cleaning import is_outcome_known
from weekahead.operators.indicators import (
    price_change_columns,
    with_daily_return,
    with_outperformance,
)
from weekahead.operators.joins import join_by_date
from weekahead.operators.labels import friday_labels
from weekahead.operators.metrics import roc_auc
from weekahead.operators.ordering import exact_median
from weekahead.operators.picks import select_top_picks
from weekahead.operators.rows import deduplicate_rows
from weekahead.schemas import BAR_KEY, CANDIDATE_FEATURES, FORWARD_RETURNS
from weekahead.sources.storage import materialize
from weekahead.sources.tables import create_small_df

DIRECTIONS = ("highest", "lowest")

# Spark sizes tasks by their input, before the unpivot expands each row to one row per feature.
VALUES_PER_TASK = 750_000


def select_momentum_picks(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Select each Friday's top symbols by ten-bar rate of change, with their forward returns."""
    fridays = friday_labels(
        bars.withColumn("roc_10", price_change_columns()["roc_10"]), benchmark
    )
    columns = ["trade_date", "symbol", "roc_10", *FORWARD_RETURNS, "label"]
    candidates = materialize(fridays.filter(col("symbol") != benchmark).select(columns))
    return select_top_picks(candidates, score="roc_10").select(columns)


def compute_market_breadth(
    bars: DataFrame, benchmark: str = BENCHMARK, threshold: int = SCREEN_THRESHOLD
) -> DataFrame:
    """Compute each day's median return and how many symbols outperform or pass the screen."""
    member_returns = materialize(
        with_outperformance(with_daily_return(bars), benchmark)
        .filter(col("symbol") != benchmark)
        .select(
            "trade_date",
            finite("daily_return").alias("daily_return"),
            "bench_daily_return",
            "daily_outperformed",
            "outperform_5",
        )
    )
    daily = member_returns.groupBy("trade_date").agg(
        count("*").alias("n_symbols"),
        F.sum("daily_outperformed").alias("n_outperformed"),
        count_if(col("outperform_5") > threshold).alias("n_passing"),
        F.max("bench_daily_return").alias("bench_daily_return"),
    )
    return join_by_date(
        daily, exact_median(member_returns, ["trade_date"], "daily_return")
    ).select(
        "trade_date",
        "n_symbols",
        "n_outperformed",
        "n_passing",
        col("median").alias("median_return"),
        "bench_daily_return",
    )


def backtest_feature_rules(
    weekly: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Backtest buying the symbols with the highest, or lowest, value of each feature every Friday.

    Weeks are weighted equally in ``win_rate``, regardless of how many symbols are tied.
    """
    extremes = (
        _unpivot_features(weekly, ["trade_date"], features)
        .groupBy("trade_date", "feature")
        .agg(F.max("value").alias("highest"), F.min("value").alias("lowest"))
        .unpivot(["trade_date", "feature"], list(DIRECTIONS), "direction", "value")
    )
    labeled = _unpivot_features(
        weekly.filter(is_outcome_known()), [*BAR_KEY, "label"], features
    )
    rule_keys = ["feature", "direction"]
    weekly_stats = (
        deduplicate_rows(
            join_by_date(labeled, extremes, "inner", ["feature", "value"]), *rule_keys
        )
        .groupBy(*rule_keys, "trade_date")
        .agg(count("*").alias("n_picks"), avg("label").alias("win_rate"))
    )
    all_rules = create_small_df(
        weekly.sparkSession,
        [(feature, direction, 0) for feature in features for direction in DIRECTIONS],
        "feature string, direction string, n_picks bigint",
    )
    return (
        weekly_stats.unionByName(all_rules, allowMissingColumns=True)
        .groupBy(rule_keys)
        .agg(
            count("trade_date").alias("n_weeks"),
            F.sum("n_picks").alias("n_picks"),
            avg("win_rate").alias("win_rate"),
        )
    )


def compute_feature_auc(
    weekly: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Compute each feature's univariate ROC AUC by year. Below 0.5, low values predict wins."""
    labeled = weekly.filter(is_outcome_known())
    parallelism = weekly.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(labeled.count() * len(features) / VALUES_PER_TASK), parallelism
    )
    deduplicated = deduplicate_rows(labeled).repartition(n_partitions, *BAR_KEY)
    with_year = deduplicated.withColumn("trade_year", year("trade_date"))
    unpivoted = _unpivot_features(with_year, ["trade_year", "label"], features)
    return roc_auc(unpivoted, ["feature", "trade_year"], "value", n_partitions)


def _unpivot_features(
    weekly: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot the features into ``feature`` and ``value`` columns, nullifying non-finite values."""
    as_doubles = weekly.selectExpr(
        *id_cols, *(f"double({name}) AS {name}" for name in features)
    )
    unpivoted = as_doubles.unpivot(list(id_cols), list(features), "feature", "value")
    return unpivoted.withColumn("value", finite("value"))
