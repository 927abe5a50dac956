"""Data quality checks for downloads and the stored panel. All accept duplicate and dirty rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    when,
)

from weekahead.defaults import BENCHMARK
from weekahead.functions.indicators import symbol_window
from weekahead.functions.numeric import any_missing
from weekahead.operators.joins import join_by_date
from weekahead.operators.rows import clean_bars, get_latest_rows, nullify_non_finite
from weekahead.schemas import BAR_KEY, BAR_VALUES, PRICES
from weekahead.sources.downloads import get_download_status


def get_ingest_status(expected_symbols: DataFrame, files: DataFrame) -> DataFrame:
    """Return each expected symbol's latest download status, or ``empty`` if it has no download.

    Files are validated before the latest is selected, so their contents are never shuffled.
    """
    latest_status = get_latest_rows(
        get_download_status(files), ["symbol"], ["fetched_at", "file_id"]
    )
    report = expected_symbols.join(latest_status.drop("fetched_at"), "symbol", "left")
    return report.fillna({"status": "empty", "n_rows": 0})


def summarize_panel_quality(panel: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Count, per symbol, the bars with each quality issue that makes indicators missing or wrong."""
    checks = _bar_quality_checks()
    bars = (
        nullify_non_finite(panel)
        .groupBy(*BAR_KEY, *(check.alias(name) for name, check in checks.items()))
        .agg(count("*").alias("copies"))
    )
    sessions = (
        panel.filter(col("symbol") == benchmark)
        .select("trade_date", lit(True).alias("is_session"))
        .distinct()
    )
    return (
        join_by_date(bars, sessions)
        .groupBy("symbol")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            count("*").alias("n_bars"),
            F.sum(col("copies") - 1).alias("n_repeats"),
            *(count_if(name).alias(f"n_{name}") for name in checks),
            count_if(col("is_session").isNull()).alias("n_no_benchmark"),
        )
    )


def _bar_quality_checks() -> dict[str, Column]:
    max_price = greatest(*PRICES)
    min_price = least(*PRICES)
    return {
        "missing": any_missing([*PRICES, "volume"]),
        "zero_volume": col("volume") == 0,
        "bad_price": min_price <= 0,
        "bad_range": (max_price > col("high_price")) | (min_price < col("low_price")),
    }


def find_session_gaps(panel: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Find ranges of consecutive benchmark trading days on which a listed symbol has no bar.

    Each bar is joined to its session number, and a gap is a jump in that number between consecutive
    bars, so the missing dates are never generated. Bars on non-session days do not end a gap and
    are dropped unless they are the symbol's first or last bar.
    """
    bars = join_by_date(
        panel.select(*BAR_KEY).distinct(), _build_trading_calendar(panel, benchmark)
    )
    is_first_or_last = lag("trade_date").over(symbol_window()).isNull()
    is_first_or_last |= lead("trade_date").over(symbol_window()).isNull()
    anchor_bars = bars.withColumn(
        "is_anchor", col("is_session") | is_first_or_last
    ).filter("is_anchor")
    gaps = anchor_bars.select(
        "symbol",
        lag("next_session").over(symbol_window()).alias("gap_start"),
        col("previous_session").alias("gap_end"),
        (col("sessions_before") - lag("sessions_through").over(symbol_window())).alias(
            "n_sessions"
        ),
    )
    return gaps.filter("n_sessions > 0")


def _build_trading_calendar(panel: DataFrame, benchmark: str) -> DataFrame:
    """Build a calendar with one row per panel date, small enough for unpartitioned windows."""
    is_session = bool_or(col("symbol") == benchmark).alias("is_session")
    dates_df = panel.groupBy("trade_date").agg(is_session)
    session_date = when(col("is_session"), col("trade_date"))
    preceding_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    following_window = Window.orderBy(desc("trade_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return dates_df.withColumns(
        {
            "sessions_before": count(session_date).over(preceding_window),
            "sessions_through": count(session_date).over(cumulative_window),
            "previous_session": F.max(session_date).over(preceding_window),
            "next_session": F.min(session_date).over(following_window),
        }
    )


def get_latest_bars(bars: DataFrame, n_bars: int) -> DataFrame:
    """Return each symbol's last ``n_bars`` distinct bars, with ``bars_back`` 0 for the latest."""
    latest_first_window = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    return (
        bars.withColumn("bars_back", row_number().over(latest_first_window))
        .filter(col("bars_back") <= n_bars)
        .withColumn("bars_back", col("bars_back") - 1)
    )


def get_panel_tail(panel: DataFrame, n_bars: int = 10) -> DataFrame:
    """Return each symbol's latest bars, for inspecting recent data before a run."""
    return get_latest_bars(clean_bars(panel), n_bars).select(
        *BAR_KEY, "bars_back", *BAR_VALUES
    )
