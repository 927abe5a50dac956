"""The 20 daily indicators. Every function takes clean bars and adds columns to them."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    row_number,
    stddev_samp,
    unix_date,
    when,
)

from weekahead.defaults import BENCHMARK, SCREEN_BARS
from weekahead.functions.indicators import (
    expanding,
    symbol_window,
    momentum,
    relative_change,
    rolling,
    rolling_with_warmup,
)
from weekahead.functions.numeric import exceeds_flag, percent_change, safe_divide
from weekahead.operators.benchmark import with_benchmark
from weekahead.operators.series import apply_per_symbol

CLOSE = "close_price"
MACD_COLUMNS = ("ema_12", "ema_26", "macd", "macd_signal")

# MACD and its signal line are treated as equal, not crossed, within this tolerance.
CROSSING_TOLERANCE = 1e-9


def price_change_columns() -> dict[str, Column]:
    """Return expressions for the change in close price over one, five and ten bars."""
    return {
        "daily_return": relative_change(CLOSE, 1),
        "weekly_pct_change": 100 * relative_change(CLOSE, 5),
        "roc_10": 100 * relative_change(CLOSE, 10),
        "momentum_5": momentum(CLOSE, 5),
    }


def moving_average_columns() -> dict[str, Column]:
    """Return moving averages of the close and its five-bar sample standard deviation."""
    return {
        "ma_5": rolling(avg, CLOSE, 5),
        "ma_10": rolling(avg, CLOSE, 10),
        "volatility_5": rolling(stddev_samp, CLOSE, 5),
    }


def volume_columns() -> dict[str, Column]:
    """Return volume indicators. They are infinite around halts, so training can drop those weeks."""
    return {
        "volume_change_5": relative_change("volume", 5),
        "price_to_volume": safe_divide(col(CLOSE), col("volume")),
    }


def high_low_columns(bars: int = 52) -> dict[str, Column]:
    """Return the rolling high and low close, by default over 52 bars. Pass 252 for about a year."""
    return {
        "high_52": rolling_with_warmup(F.max, CLOSE, bars),
        "low_52": rolling_with_warmup(F.min, CLOSE, bars),
    }


def high_low_distance_columns() -> dict[str, Column]:
    """Return the close's percent distance from :func:`high_low_columns`, which must be added first."""
    return {
        "pct_from_high": percent_change(col("high_52"), col(CLOSE)),
        "pct_from_low": percent_change(col("low_52"), col(CLOSE)),
    }


def compute_calendar_high_low(bars: DataFrame, window_days: int = 52 * 7) -> DataFrame:
    """Compute the trailing 52-calendar-week and all-time high and low close as of each bar.

    A sliding frame would rescan a year of bars for every row. Instead, dates are split into blocks
    of ``window_days``, so a bar's window is a prefix of its own block plus a suffix of the previous
    one, and both are running aggregates. To get the suffix, each bar is copied into the next block.
    """
    block_window = Window.partitionBy("symbol", "block")
    prefix_window = block_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    reverse_window = block_window.orderBy(desc("place"), "is_copy")
    suffix_window = reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    prev_block_close = when(col("is_copy"), col(CLOSE))
    epoch_day = unix_date("trade_date")
    blocked_df = bars.repartition("symbol").withColumns(
        {"block": floor(epoch_day / window_days), "place": pmod(epoch_day, window_days)}
    )
    return (
        blocked_df.withColumns(
            {
                "high_year": F.max(CLOSE).over(prefix_window),
                "low_year": F.min(CLOSE).over(prefix_window),
                "high_ever": expanding(F.max, CLOSE),
                "low_ever": expanding(F.min, CLOSE),
            }
        )
        .withColumn("is_copy", explode(lit([False, True])))
        .withColumn("block", col("block") + col("is_copy").cast("int"))
        .withColumns(
            {
                "high_year": greatest(
                    "high_year", F.max(prev_block_close).over(suffix_window)
                ),
                "low_year": least(
                    "low_year", F.min(prev_block_close).over(suffix_window)
                ),
            }
        )
        .where("NOT is_copy")
        .select(
            "symbol", "trade_date", "high_year", "low_year", "high_ever", "low_ever"
        )
    )


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return``: the close's change since the previous bar, as a fraction."""
    return bars.withColumn("daily_return", relative_change(CLOSE, 1))


def with_outperformance(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Flag the bars whose ``daily_return`` beat the benchmark's, and count them over five bars."""
    outperformed = exceeds_flag(col("daily_return"), col("bench_daily_return"))
    outperform_count = rolling(F.sum, "daily_outperformed", SCREEN_BARS).cast("double")
    return (
        with_benchmark(returns, "daily_return", benchmark)
        .withColumn("daily_outperformed", outperformed)
        .withColumn("outperform_5", outperform_count)
    )


def with_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Add the fast and slow EMAs of the close, their difference (MACD) and its signal line.

    Each EMA is seeded with the first close and is recursive over the full history, so no window
    aggregate can compute it. A null close carries the EMA forward while the old weight decays.
    """

    def compute_macd(symbol_bars: pd.DataFrame) -> dict[str, pd.Series]:
        fast_ema, slow_ema = (_ema(symbol_bars[CLOSE], span) for span in (fast, slow))
        macd = fast_ema - slow_ema
        return dict(zip(MACD_COLUMNS, (fast_ema, slow_ema, macd, _ema(macd, signal))))

    return apply_per_symbol(bars, [CLOSE], compute_macd, MACD_COLUMNS)


def resume_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the :func:`with_macd` columns incrementally from each symbol's first bar.

    Only that bar may have the columns populated already. If it does, and has a close, its values
    seed the EMAs in place of the earlier history.
    """
    seed_cols = {name: f"_known_{name}" for name in ("ema_12", "ema_26", "macd_signal")}

    def compute_macd(symbol_bars: pd.DataFrame) -> dict[str, pd.Series]:
        def resume_ema(name: str, values: pd.Series, span: int) -> pd.Series:
            return _ema(symbol_bars[seed_cols[name]].fillna(values), span)

        fast_ema = resume_ema("ema_12", symbol_bars[CLOSE], fast)
        slow_ema = resume_ema("ema_26", symbol_bars[CLOSE], slow)
        macd = fast_ema - slow_ema
        return dict(
            zip(
                MACD_COLUMNS,
                (fast_ema, slow_ema, macd, resume_ema("macd_signal", macd, signal)),
            )
        )

    seeded_df = bars.drop("macd").withColumnsRenamed(seed_cols)
    macd_df = apply_per_symbol(
        seeded_df, [CLOSE, *seed_cols.values()], compute_macd, MACD_COLUMNS
    )
    return macd_df.drop(*seed_cols.values())


def _ema(values: pd.Series, span: int) -> pd.Series:
    return values.ewm(span=span, adjust=False).mean()


def with_indicators(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Add all 20 indicators, which share one shuffle by symbol and one sort.

    Cleaning the bars takes another shuffle, by symbol and date. Collecting each symbol's bars into
    a set would avoid it, but was slower in benchmarks.
    """
    window_cols = (
        price_change_columns()
        | moving_average_columns()
        | volume_columns()
        | high_low_columns()
    )
    indicators_df = bars.withColumns(window_cols).withColumns(
        high_low_distance_columns()
    )
    return with_macd(with_outperformance(indicators_df, benchmark))


def find_signal_crossovers(macd_df: DataFrame) -> DataFrame:
    """Return the bars on which MACD crossed its signal line.

    ``direction`` is up or down, and ``bars_since`` counts the bars since the previous crossover.
    """
    histogram = col("macd") - col("macd_signal")
    direction = when(histogram > CROSSING_TOLERANCE, "up").when(
        histogram < -CROSSING_TOLERANCE, "down"
    )
    return (
        macd_df.withColumns(
            {"bar_no": row_number().over(symbol_window()), "direction": direction}
        )
        .where(col("direction").isNotNull())
        .withColumn("previous_side", lag("direction").over(symbol_window()))
        .where(col("direction") != col("previous_side"))
        .withColumn("bars_since", momentum("bar_no", 1).cast("bigint"))
        .select(
            "symbol", "trade_date", "direction", "macd", "macd_signal", "bars_since"
        )
    )
