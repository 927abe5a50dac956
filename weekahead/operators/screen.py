"""Screening for symbols that have recently outperformed the benchmark.

There are two scopes. ``latest`` evaluates the table's last Friday and removes an underperformer's
entire history; this suits live runs but introduces look-ahead bias in a backtest. ``each_week``
removes only the rows whose own outperformance count is too low. A null count passes in both scopes.
"""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    max_by,
    try_divide,
    when,
)

from weekahead.defaults import SCREEN_BARS, SCREEN_THRESHOLD
from weekahead.functions.numeric import without_nan
from weekahead.operators.cleaning import is_outcome_known
from weekahead.operators.rows import deduplicate_rows
from weekahead.schemas import BAR_KEY
from weekahead.sources.tables import create_small_df

ScreenScope = Literal["latest", "each_week"]
SCREEN_SCOPES = get_args(ScreenScope)


def latest_date(weekly: DataFrame) -> Column:
    """Return the table's maximum trade date as a scalar subquery."""
    return weekly.select(F.max("trade_date")).scalar()


def filter_latest_week(weekly: DataFrame) -> DataFrame:
    """Return the rows on the table's latest date, omitting symbols whose history ends earlier."""
    return weekly.filter(col("trade_date") == latest_date(weekly))


def find_underperformers(
    weekly: DataFrame, threshold: int = SCREEN_THRESHOLD
) -> DataFrame:
    """Return the symbols whose ``outperform_5`` is at most the threshold in the latest week."""
    underperformers = filter_latest_week(weekly).filter(
        col("outperform_5") <= threshold
    )
    return underperformers.select("symbol").distinct()


def apply_screen(
    weekly: DataFrame, threshold: int = SCREEN_THRESHOLD, scope: ScreenScope = "latest"
) -> DataFrame:
    """Return the rows that pass the screen. The benchmark never beats itself, so it is removed."""
    if scope == "latest":
        return weekly.join(
            find_underperformers(weekly, threshold), "symbol", "left_anti"
        )
    if scope == "each_week":
        return weekly.filter(_passes_screen(col("outperform_5"), threshold))
    raise ValueError(
        f"The screen's scope must be one of {SCREEN_SCOPES}, not {scope!r}."
    )


def explain_screen_results(
    weekly: DataFrame, threshold: int = SCREEN_THRESHOLD
) -> DataFrame:
    """Report each symbol's result under the ``latest`` screen and the count that determined it."""
    symbol_stats = (
        deduplicate_rows(weekly)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_weeks"),
            F.max("trade_date").alias("last_date"),
            max_by(without_nan("outperform_5"), "trade_date").alias("last_count"),
        )
    )
    in_latest_week = col("last_date") == col("latest_date")
    verdict = (
        when(~in_latest_week, "absent")
        .when(col("last_count") <= threshold, "removed")
        .when(col("last_count") > threshold, "passed")
        .otherwise("no_count")
    )
    return symbol_stats.withColumn("latest_date", latest_date(weekly)).select(
        "symbol",
        "latest_date",
        when(in_latest_week, col("last_count")).alias("latest_count"),
        verdict.alias("verdict"),
        "n_weeks",
        when(verdict == "removed", 0).otherwise(col("n_weeks")).alias("n_weeks_kept"),
    )


def sweep_thresholds(
    weekly: DataFrame, thresholds: Sequence[int] = range(SCREEN_BARS)
) -> DataFrame:
    """Compute the retained symbol and row counts and the win rate per scope and threshold."""
    outcomes = weekly.select(
        *BAR_KEY,
        without_nan("outperform_5").alias("own_count"),
        when(is_outcome_known(), col("label")).alias("outcome"),
    )
    stats_by_count = (
        deduplicate_rows(outcomes)
        .groupBy("symbol", "own_count")
        .agg(
            F.max("trade_date").alias("last_date"),
            F.count("*").alias("n_rows"),
            F.count("outcome").alias("n_known"),
            F.sum("outcome").alias("n_wins"),
        )
    )
    latest_count = when(col("last_date") == latest_date(weekly), col("own_count"))
    scoped_count = expr("if(screen_scope = 'latest', latest_count, own_count)")
    retained = (
        stats_by_count.withColumn("latest_count", latest_count)
        .withColumn(
            "latest_count", F.max("latest_count").over(Window.partitionBy("symbol"))
        )
        .withColumn("screen_scope", explode(lit(list(SCREEN_SCOPES))))
        .withColumn("threshold", explode(lit(list(thresholds))))
        .filter(_passes_screen(scoped_count, col("threshold")))
    )
    param_grid = create_small_df(
        weekly.sparkSession,
        [(scope, threshold) for scope in SCREEN_SCOPES for threshold in thresholds],
        "screen_scope string, threshold int",
    )
    return (
        retained.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(param_grid.columns)
        .agg(
            count_distinct("symbol").alias("n_symbols"),
            coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
            coalesce(F.sum("n_known"), lit(0)).alias("n_known"),
            try_divide(F.sum("n_wins"), F.sum("n_known")).alias("win_rate"),
        )
    )


def _passes_screen(count: Column, threshold: Column | int) -> Column:
    return count.isNull() | (count > threshold)
