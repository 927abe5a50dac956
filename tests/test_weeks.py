"""Tests for date helpers, labels and the laggard screen, using hand-computed results."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import create_bars_df, collect_columns, create_df
from weekahead.defaults import BENCHMARK
from weekahead.functions.dates import friday_on_or_before, last_friday
from weekahead.operators.benchmark import append_benchmark
from weekahead.operators.labels import (
    friday_labels,
    filter_weekday,
    with_forward_return,
    with_label,
)
from weekahead.operators.screen import apply_screen
from weekahead.schemas import WEEKLY_FEATURES
from weekahead.sources.tables import create_small_df


def days(*month_days):
    return [date.fromisoformat(f"2023-{month_day}") for month_day in month_days]


def test_last_friday_is_inclusive(spark):
    input_dates = days("10-05", "10-06", "10-08", "10-09")
    expected = days("09-29", "10-06", "10-06", "10-06")
    assert [last_friday(day) for day in input_dates] == expected
    result_df = create_small_df(spark, zip(input_dates), "day date").select(
        friday_on_or_before(col("day"))
    )
    assert [row[0] for row in result_df.collect()] == expected


def test_label_compares_forward_return_with_benchmark(spark):
    trade_dates = days("09-08", "09-11", "09-15")
    stock_df = create_bars_df(
        spark,
        "A",
        trade_dates,
        open_price=[1.0, 100.0, 1.0],
        close_price=[1.0, 1.0, 105.0],
    )
    benchmark_df = create_bars_df(
        spark,
        BENCHMARK,
        trade_dates,
        open_price=[1.0, 200.0, 1.0],
        close_price=[1.0, 1.0, 204.0],
    )
    panel_df = append_benchmark(stock_df, benchmark_df.drop("dividends"))
    actual = collect_columns(friday_labels(panel_df))
    assert actual["fwd_pct_change"] == [5, None, 2, None]
    assert actual["bench_fwd_pct_change"] == [2, None, 2, None]
    assert actual["label"] == [1, 0, 0, 0]
    nullable_labels_df = with_label(
        filter_weekday(with_forward_return(panel_df)), unknown=None
    )
    assert collect_columns(nullable_labels_df)["label"] == [1, None, 0, None]


def test_holidays_shift_entry_and_exit_dates(spark):
    trade_dates = days("03-31", "04-04", "04-06", "04-14")
    bars_df = create_bars_df(
        spark,
        "A",
        trade_dates,
        open_price=[1.0, 50.0, 2.0, 3.0],
        close_price=[4.0, 5.0, 6.0, 55.0],
    )
    trade = with_forward_return(bars_df).orderBy("trade_date").first()
    assert (trade.next_open, trade.exit_date, trade.fwd_pct_change) == (
        50,
        trade_dates[3],
        10,
    )


def test_screen_removes_only_known_laggards(spark):
    latest_date = date(2023, 10, 6)
    outperform_counts = {
        "LOW": [3.0, 5.0],
        "HIGH": [4.0, 0.0],
        "NEW": [None],
        "GONE": [..., 1.0],
    }
    records = [
        {
            "symbol": symbol,
            "trade_date": latest_date - timedelta(weeks=weeks_back),
            "outperform_5": count,
        }
        for symbol, history in outperform_counts.items()
        for weeks_back, count in enumerate(history)
        if count is not ...
    ]
    weekly_df = create_df(spark, records, WEEKLY_FEATURES)
    assert collect_columns(apply_screen(weekly_df))["symbol"] == [
        "GONE",
        "HIGH",
        "HIGH",
        "NEW",
    ]
    assert collect_columns(apply_screen(weekly_df, scope="each_week"))["symbol"] == [
        "HIGH",
        "LOW",
        "NEW",
    ]
    with pytest.raises(ValueError, match="scope"):
        apply_screen(weekly_df, scope="sometimes")
