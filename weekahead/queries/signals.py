"""Queries for rule-based signals and market statistics that do not require a model."""

from pyspark.sql import DataFrame, SparkSession

from weekahead.operators import signals
from weekahead.operators.rows import clean_bars, deduplicate_rows
from weekahead.operators.sketches import estimate_feature_quantiles
from weekahead.queries import sql_parts as sql
from weekahead.queries.indicators import WINDOWED_SQL
from weekahead.queries.weekly import WEEKLY_LABELS_SQL
from weekahead.schemas import CANDIDATE_FEATURES
from weekahead.sources.tables import load


def momentum_pick_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Friday's top symbol by 10-bar ROC with the benchmark over the next week."""
    return signals.select_momentum_picks(
        clean_bars(load(spark, data_dir, "daily_bars"))
    )


MOMENTUM_PICK_BACKTEST_SQL = f"""
WITH {sql.BARS_CTE}, {WINDOWED_SQL}
SELECT trade_date, symbol, roc_10, fwd_pct_change, bench_fwd_pct_change, label
FROM ({WEEKLY_LABELS_SQL}) JOIN windowed USING (symbol, trade_date)
WHERE isfinite(roc_10) AND NOT {sql.IS_BENCHMARK}
QUALIFY roc_10 = max(roc_10) OVER (PARTITION BY trade_date)"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily median return and counts of symbols that outperform or pass the screen."""
    return signals.compute_market_breadth(
        clean_bars(load(spark, data_dir, "daily_bars"))
    )


MARKET_BREADTH_SQL = f"""
WITH {sql.BARS_CTE}, {WINDOWED_SQL}
SELECT trade_date, count(*) AS n_symbols,
    count(*) FILTER (daily_outperformed = 1) AS n_outperformed,
    count(*) FILTER (outperform_5 >= 4) AS n_passing,
    median(daily_return) FILTER (isfinite(daily_return)) AS median_return, bench_daily_return
FROM windowed WHERE NOT {sql.IS_BENCHMARK} GROUP BY ALL"""


def indicator_pick_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates for the 54 rules that buy each Friday's top or bottom symbol by feature."""
    return signals.backtest_feature_rules(load(spark, data_dir, "weekly_features"))


_FEATURE_VALUES_SQL = f"""{sql.WEEKS_CTE},
feature_values AS (
    SELECT trade_date, label, coalesce({sql.OUTCOME_IS_KNOWN}, false) AS known,
        unnest([{sql.format_each("'{}'", CANDIDATE_FEATURES)}]) AS feature,
        unnest([{sql.format_each("if(isfinite({0}), {0}::DOUBLE, NULL)", CANDIDATE_FEATURES)}]) AS amount
    FROM weeks
)"""

INDICATOR_PICK_LEADERBOARD_SQL = f"""
WITH {_FEATURE_VALUES_SQL},
directed AS (
    SELECT *, unnest(['highest', 'lowest']) AS direction, unnest([amount, -amount]) AS appeal
    FROM feature_values
), picked AS (
    SELECT *,
        known AND appeal = max(appeal) OVER (PARTITION BY feature, direction, trade_date) AS chosen
    FROM directed
)
SELECT feature, direction, count(share) AS n_weeks, sum(n)::BIGINT AS n_picks,
    avg(share) AS win_rate
FROM (
    SELECT feature, direction, trade_date, count(*) FILTER (chosen) AS n,
        avg(label) FILTER (chosen) AS share
    FROM picked GROUP BY ALL)
GROUP BY ALL"""


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC against next week's outcome, by year."""
    return signals.compute_feature_auc(load(spark, data_dir, "weekly_features"))


SINGLE_FEATURE_AUC_SQL = f"""
WITH {_FEATURE_VALUES_SQL},
settled AS (SELECT *, year(trade_date)::INT AS trade_year FROM feature_values WHERE known)
{sql.auc_by("feature, trade_year", "amount", "settled")}"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature quantiles to detect scale differences and outliers that affect training."""
    weekly_features = deduplicate_rows(load(spark, data_dir, "weekly_features"))
    return estimate_feature_quantiles(weekly_features, CANDIDATE_FEATURES)
