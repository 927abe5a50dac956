"""Queries that compute daily technical indicators from the stored panel."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession

from weekahead.operators import indicators
from weekahead.operators.rows import clean_bars
from weekahead.operators.series import apply_per_symbol
from weekahead.plans.refresh import refresh_features
from weekahead.queries import sql_parts as sql
from weekahead.schemas import BAR_KEY, INDICATORS
from weekahead.sources.storage import new_scratch_path
from weekahead.sources.tables import load, table_path


def _load_bars(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    return clean_bars(
        load(spark, data_dir, "daily_bars").select(*BAR_KEY, "close_price", *values)
    )


def _select_with_keys(bars: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return bars.withColumns(columns).select(*BAR_KEY, *columns)


def _pct_change_sql(column: str, bars: int) -> str:
    return (
        f"({sql.divide(column, f'lag({column}, {bars}) OVER {sql.SYMBOL_WINDOW}')} - 1)"
    )


def _full_window_sql(
    agg_func: str, bars: int, allow_partial_when: str = "false"
) -> str:
    window = sql.trailing_window(bars)
    return f"""CASE WHEN {allow_partial_when} OR count(close_price) OVER {window} = {bars}
        THEN {agg_func}(close_price) OVER {window} END"""


def _ema_step_sql(prev_ema: str, value: str, span: int, gap: str) -> str:
    alpha = f"(2 / {span + 1})"
    decay = f"pow(1 - 2 / {span + 1}, {gap} + 1)"
    weighted_avg = f"({decay} * {prev_ema} + {alpha} * {value}) / ({decay} + {alpha})"
    return f"coalesce({weighted_avg}, {prev_ema}, {value})"


# CTEs that add all indicators except the EMA-based ones to a table named "bars".
WINDOWED_SQL = f"""
filled AS (
    SELECT *, row_number() OVER {sql.SYMBOL_WINDOW} AS bar_no,
        last_value(close_price IGNORE NULLS) OVER {sql.SYMBOL_WINDOW} AS known_close,
        last_value(volume IGNORE NULLS) OVER {sql.SYMBOL_WINDOW} AS known_volume
    FROM bars
), own AS (
    SELECT *, {_pct_change_sql("known_close", 1)} AS daily_return,
        100 * {_pct_change_sql("known_close", 5)} AS weekly_pct_change,
        100 * {_pct_change_sql("known_close", 10)} AS roc_10,
        close_price - lag(close_price, 5) OVER {sql.SYMBOL_WINDOW} AS momentum_5,
        {_pct_change_sql("known_volume", 5)} AS volume_change_5,
        {sql.divide("close_price", "volume")} AS price_to_volume,
        {_full_window_sql("avg", 5)} AS ma_5,
        {_full_window_sql("avg", 10)} AS ma_10,
        {_full_window_sql("stddev_samp", 5)} AS volatility_5,
        {_full_window_sql("max", 52, "bar_no <= 52")} AS high_52,
        {_full_window_sql("min", 52, "bar_no <= 52")} AS low_52
    FROM filled
), compared AS (
    SELECT own.*, bench.daily_return AS bench_daily_return,
        CASE WHEN own.daily_return > bench.daily_return THEN 1 ELSE 0 END AS daily_outperformed
    FROM own LEFT JOIN (SELECT * FROM own WHERE {sql.IS_BENCHMARK}) bench USING (trade_date)
), windowed AS (
    SELECT *, {sql.percent_change("high_52", "close_price")} AS pct_from_high,
        {sql.percent_change("low_52", "close_price")} AS pct_from_low,
        CASE WHEN bar_no >= 5 THEN sum(daily_outperformed) OVER {sql.trailing_window(5)} END::DOUBLE
            AS outperform_5
    FROM compared
)"""

# CTEs that compute the EMAs and MACD recursively, bar by bar, from a table named "bars".
SMOOTHED_SQL = f"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER {sql.SYMBOL_WINDOW} AS bar_no FROM bars),
smoothed AS (
    SELECT symbol, trade_date, bar_no, 0 AS gap, close_price AS ema_12, close_price AS ema_26,
        close_price - close_price AS macd, close_price - close_price AS macd_signal
    FROM numbered WHERE bar_no = 1
    UNION ALL
    SELECT symbol, trade_date, bar_no, new_gap, fast, slow, fast - slow,
        {_ema_step_sql("old_signal", "(fast - slow)", 9, "0")}
    FROM (
        SELECT n.*, CASE WHEN close_price IS NULL THEN gap + 1 ELSE 0 END AS new_gap,
            {_ema_step_sql("ema_12", "close_price", 12, "gap")} AS fast,
            {_ema_step_sql("ema_26", "close_price", 26, "gap")} AS slow,
            macd_signal AS old_signal
        FROM smoothed s JOIN numbered n ON n.symbol = s.symbol AND n.bar_no = s.bar_no + 1)
)"""


def _windowed_sql(columns: str) -> str:
    return f"WITH {sql.BARS_CTE}, {WINDOWED_SQL} SELECT symbol, trade_date, {columns} FROM windowed"


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return, 5- and 10-bar percent change and 5-bar momentum for each bar."""
    return _select_with_keys(
        _load_bars(spark, data_dir), indicators.price_change_columns()
    )


PRICE_CHANGES_SQL = _windowed_sql("daily_return, weekly_pct_change, roc_10, momentum_5")


def moving_averages_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5- and 10-bar moving averages and 5-bar standard deviation of the close."""
    return _select_with_keys(
        _load_bars(spark, data_dir), indicators.moving_average_columns()
    )


MOVING_AVERAGES_AND_VOLATILITY_SQL = _windowed_sql("ma_5, ma_10, volatility_5")


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar volume change and price-to-volume ratio; zero volume yields infinity."""
    return _select_with_keys(
        _load_bars(spark, data_dir, "volume"), indicators.volume_columns()
    )


VOLUME_INDICATORS_SQL = _windowed_sql("volume_change_5, price_to_volume")


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, MACD and signal line over each symbol's full history."""
    return indicators.with_macd(_load_bars(spark, data_dir)).drop("close_price")


MACD_LINES_SQL = f"""
WITH RECURSIVE {sql.BARS_CTE}, {SMOOTHED_SQL}
SELECT symbol, trade_date, ema_12, ema_26, macd, macd_signal FROM smoothed"""


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a symbol's MACD crossed its signal line."""
    return indicators.find_signal_crossovers(macd_lines(spark, data_dir))


MACD_CROSSOVERS_SQL = f"""
WITH RECURSIVE {sql.BARS_CTE}, {SMOOTHED_SQL},
crossings AS (
    SELECT *, CASE WHEN macd > macd_signal THEN 'up' ELSE 'down' END AS direction
    FROM smoothed WHERE abs(macd - macd_signal) > 1e-9
    QUALIFY direction <> lag(direction) OVER {sql.SYMBOL_WINDOW}
)
SELECT symbol, trade_date, direction, macd, macd_signal,
    bar_no - lag(bar_no) OVER {sql.SYMBOL_WINDOW} AS bars_since
FROM crossings"""


def high_low_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-bar high and low of the close, and the close's percent distance from each."""
    high_low = _load_bars(spark, data_dir).withColumns(indicators.high_low_columns())
    return high_low.withColumns(indicators.high_low_distance_columns()).drop(
        "close_price"
    )


HIGH_LOW_DISTANCE_SQL = _windowed_sql("high_52, low_52, pct_from_high, pct_from_low")


def yearly_and_running_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the highest and lowest close over the trailing 52 calendar weeks and to date."""
    return indicators.compute_calendar_high_low(_load_bars(spark, data_dir))


YEARLY_AND_RUNNING_EXTREMES_SQL = f"""
WITH {sql.BARS_CTE}
SELECT symbol, trade_date,
    max(close_price) OVER one_year AS high_year, min(close_price) OVER one_year AS low_year,
    max(close_price) OVER {sql.SYMBOL_WINDOW} AS high_ever,
    min(close_price) OVER {sql.SYMBOL_WINDOW} AS low_ever
FROM bars
WINDOW one_year AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 363 DAYS PRECEDING)"""


def benchmark_outperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars that outperformed the benchmark and add a rolling 5-bar count per symbol."""
    outperformance = indicators.with_outperformance(
        indicators.with_daily_return(_load_bars(spark, data_dir))
    )
    return outperformance.select(
        *BAR_KEY,
        "daily_return",
        "bench_daily_return",
        "daily_outperformed",
        "outperform_5",
    )


BENCHMARK_OUTPERFORMANCE_SQL = _windowed_sql(
    "daily_return, bench_daily_return, daily_outperformed, outperform_5"
)


def daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 20 indicators for every bar, on all weekdays, in one pass over the panel."""
    bars = _load_bars(spark, data_dir, "volume")
    return indicators.with_indicators(bars).selectExpr(*BAR_KEY, *INDICATORS)


def _all_indicators_sql(bars: str) -> str:
    return f"""
WITH RECURSIVE bars AS ({bars}), {WINDOWED_SQL}, {SMOOTHED_SQL}
SELECT symbol, trade_date, {sql.format_each("{}", INDICATORS)}
FROM windowed JOIN smoothed USING (symbol, trade_date)"""


DAILY_INDICATORS_SQL = _all_indicators_sql(sql.STORED_BARS)


def refresh_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all 20 indicators for the panel, then refresh them from the feed."""
    panel_path = table_path(data_dir, "daily_bars")
    feed_path = table_path(data_dir, "bar_feed")
    return refresh_features(
        spark, panel_path, feed_path, new_scratch_path(spark, "daily-features")
    )


REFRESH_DAILY_FEATURES_SQL = _all_indicators_sql(sql.MERGED_BARS)


def _compute_rsi_and_atr(history: pd.DataFrame) -> dict[str, np.ndarray]:
    close, high, low = (history[name].to_numpy() for name in history)
    prev_close = np.append(np.nan, close[:-1])
    change = close - prev_close
    true_range = np.fmax(high, prev_close) - np.fmin(low, prev_close)
    true_range[np.isnan(high - low)] = np.nan
    components = pd.DataFrame(
        np.column_stack([np.maximum(change, 0), abs(change), true_range])
    )
    smoothed = components.ewm(alpha=1 / 14, adjust=False, min_periods=14).mean()
    avg_gain, avg_abs_change, atr = smoothed.to_numpy().T
    return {
        "rsi_14": 100 * avg_gain / np.where(avg_abs_change > 0, avg_abs_change, np.nan),
        "atr_14": atr,
    }


def custom_series_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI and ATR as an example of a user-defined transform.

    Both indicators are recursive. The relative strength index reads one column and the average
    true range reads three. Pass a similar function to ``apply_per_symbol`` to add a custom
    indicator.
    """
    input_cols = ("close_price", "high_price", "low_price")
    output_cols = ("rsi_14", "atr_14")
    bars = _load_bars(spark, data_dir, "high_price", "low_price")
    return apply_per_symbol(bars, input_cols, _compute_rsi_and_atr, output_cols).select(
        *BAR_KEY, *output_cols
    )
