"""Tests for indicators against hand-computed values, and against pandas on generated series."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr
from pytest import approx

from tests.support import (
    assert_same_rows,
    create_bars_df,
    collect_columns,
    to_sorted_pandas,
    generate_weekdays,
)
from weekahead.defaults import BENCHMARK
from weekahead.operators import indicators
from weekahead.operators.rows import clean_bars
from weekahead.operators.series import apply_per_symbol, transform_series
from weekahead.queries.indicators import custom_series_transform
from weekahead.sources.tables import load


def compute_features(bars_df):
    return collect_columns(indicators.with_indicators(bars_df).where("symbol = 'A'"))


def test_indicators_are_null_until_window_is_full(spark):
    features = compute_features(
        create_bars_df(spark, close_price=[10.0 + i for i in range(12)])
    )
    assert features["ma_5"][:5] == [None] * 4 + [12]
    assert features["volatility_5"][:5] == [None] * 4 + [approx(math.sqrt(2.5))]
    assert features["outperform_5"][:5] == [None] * 4 + [0]
    assert features["momentum_5"][:6] == [None] * 5 + [5]
    assert features["weekly_pct_change"][:6] == [None] * 5 + [50]
    assert features["ma_10"][:10] == [None] * 9 + [14.5]
    assert features["roc_10"][:11] == [None] * 10 + [100]
    first_macd, second_macd = (
        [features[name][i] for name in indicators.MACD_COLUMNS] for i in (0, 1)
    )
    assert first_macd == [10, 10, 0, 0]
    assert second_macd == approx([10.153846, 10.074074, 0.079772, 0.015954], abs=1e-6)


def test_null_close_is_forward_filled_for_returns_and_decays_ema_weight(spark):
    features = compute_features(
        create_bars_df(spark, close_price=[None, 10.0, None, 12.0])
    )
    assert features["daily_return"] == [None, None, 0, approx(0.2)]
    old_weight, new_weight = (11 / 13) ** 2, 2 / 13
    assert features["ema_12"] == [
        None,
        10,
        10,
        approx((old_weight * 10 + new_weight * 12) / (old_weight + new_weight)),
    ]


def test_trading_halt_gives_infinite_ratios_and_zero_volatility(spark):
    features = compute_features(
        create_bars_df(spark, close_price=[0.1] * 7, volume=[0, 0, 5, 5, 5, 5, 0])
    )
    assert features["price_to_volume"][:3] == [math.inf, math.inf, 0.02]
    assert features["volume_change_5"][5:] == [math.inf, None]
    assert features["volatility_5"][4:] == [0, 0, 0]


def test_rolling_high_uses_52_bar_window(spark):
    features = compute_features(
        create_bars_df(spark, close_price=[100.0] + [10.0] * 53 + [None])
    )
    assert features["high_52"][51:] == [100, 10, 10, None]
    assert features["pct_from_high"][51:53] == [-90, 0]


def test_outperformance_requires_return_strictly_above_benchmark(spark):
    stock_df = create_bars_df(spark, close_price=[8.0, 16.0, 32.0, 64.0, 32.0])
    days = generate_weekdays("2023-01-02", 5)
    benchmark_df = create_bars_df(
        spark, BENCHMARK, days[:3] + days[4:], close_price=[1.0, 2.0, 3.0, 0.75]
    )
    features = compute_features(stock_df.union(benchmark_df))
    assert features["bench_daily_return"] == [None, 1, 0.5, None, -0.75]
    assert features["daily_outperformed"] == [0, 0, 1, 0, 1]
    assert features["outperform_5"][4] == 2


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(1, 500) | st.floats(50, 60) | st.none(), min_size=15, max_size=70
    )
)
def test_indicators_match_pandas_on_generated_series(spark, closes):
    features = pd.DataFrame(compute_features(create_bars_df(spark, close_price=closes)))
    close = pd.Series(closes, dtype=float)
    expected = {
        "roc_10": 100 * (close.ffill() / close.ffill().shift(10) - 1),
        "momentum_5": close.diff(5),
        "ma_10": sum(close.shift(lag) for lag in range(10)) / 10,
        "volatility_5": np.std([close.shift(lag) for lag in range(5)], axis=0, ddof=1),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            features[name].astype(float), values, atol=1e-9, err_msg=name
        )


def test_indicators_have_no_lookahead_bias(spark, awkward_data):
    bars_df = clean_bars(load(spark, awkward_data, "daily_bars"))
    before_cutoff = col("trade_date") < "2023-08-15"
    assert_same_rows(
        indicators.with_indicators(bars_df).where(before_cutoff),
        indicators.with_indicators(bars_df.where(before_cutoff)),
    )


def test_transform_series_passes_full_symbol_history_in_date_order(
    spark, awkward_data, as_if_large
):
    bars_df = clean_bars(load(spark, awkward_data, "daily_bars"))
    numbered_df = transform_series(
        bars_df, "close_price", lambda close: close.index + 1, "bar_no"
    )
    expected_bar_no = expr(
        "double(row_number() OVER (PARTITION BY symbol ORDER BY trade_date))"
    )
    assert_same_rows(numbered_df, bars_df.withColumn("bar_no", expected_bar_no))


def test_series_transforms_reject_wrong_length_and_existing_output_column(spark):
    bars_df = create_bars_df(spark, close_price=[1.0, 2.0, 3.0])
    with pytest.raises(PythonException, match="one value of level per bar"):
        transform_series(
            bars_df, "close_price", lambda close: close[:1], "level"
        ).collect()
    with pytest.raises(ValueError, match="already have"):
        apply_per_symbol(bars_df, ["volume"], dict, ["close_price"])


def reference_ewma(values, alpha=1 / 14, min_periods=14):
    ewma, weight, n_observed = math.nan, 1.0, 0
    for value in values:
        weight *= 1 - alpha
        if not math.isnan(value):
            ewma = (
                (weight * ewma + alpha * value) / (weight + alpha)
                if n_observed
                else value
            )
            weight, n_observed = 1.0, n_observed + 1
        yield ewma if n_observed >= min_periods else math.nan


def test_custom_series_transform_matches_reference_rsi_and_atr(spark, awkward_data):
    result = to_sorted_pandas(
        custom_series_transform(spark, awkward_data), "symbol", "trade_date"
    )
    bars = to_sorted_pandas(
        clean_bars(load(spark, awkward_data, "daily_bars")), "symbol", "trade_date"
    )
    assert len(result) == len(bars) and result["rsi_14"].count() > 100
    for _, history in bars.groupby("symbol"):
        price_changes = history["close_price"].diff()
        avg_gains = np.array(list(reference_ewma(price_changes.clip(lower=0))))
        avg_losses = np.array(list(reference_ewma(-price_changes.clip(upper=0))))
        true_ranges = [
            (
                high - low
                if math.isnan(prev_close + high + low)
                else max(high, prev_close) - min(low, prev_close)
            )
            for high, low, prev_close in zip(
                history["high_price"],
                history["low_price"],
                history["close_price"].shift(),
            )
        ]
        symbol_result = result.loc[history.index]
        np.testing.assert_allclose(
            symbol_result["rsi_14"], 100 * avg_gains / (avg_gains + avg_losses)
        )
        np.testing.assert_allclose(
            symbol_result["atr_14"], list(reference_ewma(true_ranges))
        )


@pytest.mark.parametrize("days", [1, 10, 364])
def test_calendar_high_low_matches_range_window(spark, days):
    bars_df = (
        spark.range(-400, 500)
        .where("id % 11 > 1")
        .selectExpr(
            "'A' AS symbol",
            "date_from_unix_date(int(id)) AS trade_date",
            "if(id % 13 = 0, NULL, id + 3 * sin(id)) AS close_price",
        )
    )
    window_sql = f"OVER (PARTITION BY symbol ORDER BY unix_date(trade_date) RANGE {days - 1} PRECEDING)"
    expected_df = bars_df.selectExpr(
        "trade_date",
        f"max(close_price) {window_sql} AS high_year",
        f"min(close_price) {window_sql} AS low_year",
    )
    assert_same_rows(
        indicators.compute_calendar_high_low(bars_df, days).select(expected_df.columns),
        expected_df,
    )
