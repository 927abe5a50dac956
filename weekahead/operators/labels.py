"""Forward returns and labels for holding a symbol over the week after each Friday."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, desc, expr, lead, lit, max_by, min_by

from weekahead.defaults import BENCHMARK
from weekahead.functions.dates import FRIDAY, day_of_week, week_start
from weekahead.functions.indicators import symbol_window
from weekahead.functions.numeric import percent_change
from weekahead.operators.benchmark import with_benchmark
from weekahead.operators.rows import nullify_non_finite
from weekahead.schemas import BAR_KEY

_IS_FRIDAY = f"weekday(trade_date) = {FRIDAY}"


def filter_weekday(bars: DataFrame, weekday: int = FRIDAY) -> DataFrame:
    """Add ``day_of_week`` and filter to one weekday. A week without such a bar has no row."""
    df = bars.withColumn("day_of_week", day_of_week("trade_date"))
    return df.filter(col("day_of_week") == weekday)


def with_forward_return(bars: DataFrame) -> DataFrame:
    """Add each bar's forward return: buy at the next open, sell at the next Friday's close.

    The columns are ``next_open``, ``exit_date`` and ``fwd_pct_change``. After a Monday holiday the
    trade opens on Tuesday; a Friday holiday extends it by another week.
    """
    return _with_trade_columns(
        bars,
        lead("open_price").over(symbol_window()),
        _next_bar(_IS_FRIDAY, symbol_window()),
    )


def join_forward_returns_asof(entries: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the :func:`with_forward_return` columns for symbols and dates that may have no bar.

    This is a forward as-of join: the entries are unioned and sorted with the bars instead of being
    joined to every later bar.
    """
    prices = bars.select(
        *BAR_KEY, "open_price", "close_price", lit(True).alias("is_bar")
    )
    combined_df = prices.unionByName(
        entries.withColumn("is_bar", lit(False)), allowMissingColumns=True
    )
    window = Window.partitionBy("symbol").orderBy("trade_date", desc("is_bar"))
    trades = _with_trade_columns(
        combined_df,
        _next_bar("is_bar", window)["open_price"],
        _next_bar(f"is_bar AND {_IS_FRIDAY}", window),
    )
    return trades.filter("NOT is_bar").select(
        *entries.columns, "next_open", "exit_date", "fwd_pct_change"
    )


def with_label(
    trades: DataFrame, benchmark: str = BENCHMARK, unknown: int | None = 0
) -> DataFrame:
    """Add the benchmark's forward return and ``label``: 1 if the symbol's is greater, else 0.

    If either return is not available yet, the label is ``unknown``; pass None to distinguish such
    weeks from actual losses.
    """
    outperformed = (col("fwd_pct_change") > col("bench_fwd_pct_change")).cast("int")
    joined_df = with_benchmark(trades, "fwd_pct_change", benchmark)
    return joined_df.withColumn("label", coalesce(outperformed, lit(unknown)))


def friday_labels(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return the Friday rows of clean bars, with their forward returns and labels."""
    return with_label(filter_weekday(with_forward_return(bars)), benchmark)


def count_trading_days() -> Column:
    """Count a week's distinct trading days with a bitmask aggregate, avoiding an extra shuffle."""
    return expr("bigint(bit_count(bit_or(shiftleft(1, weekday(trade_date)))))")


def compute_weekly_outperformance(
    bars: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Flag whether each symbol beat the benchmark from a calendar week's first open to last close.

    ``bars`` may contain duplicates, which do not affect any of the aggregates.
    """
    weekly_df = (
        nullify_non_finite(bars)
        .groupBy("symbol", week_start("trade_date").alias("week_start"))
        .agg(
            count_trading_days().alias("n_bars"),
            min_by("open_price", "trade_date").alias("week_open"),
            max_by("close_price", "trade_date").alias("week_close"),
        )
        .withColumn("pct_change", percent_change(col("week_open"), col("week_close")))
    )
    joined_df = with_benchmark(
        weekly_df.withColumn("trade_date", col("week_start")), "pct_change", benchmark
    )
    outperformed = (col("pct_change") > col("bench_pct_change")).cast("int")
    return joined_df.select(
        *weekly_df.columns, "bench_pct_change", outperformed.alias("won")
    )


def _next_bar(condition: str, window: WindowSpec) -> Column:
    """Return the next bar matching the condition, as a struct so null prices are not skipped."""
    bar = f"if({condition}, struct(trade_date, open_price, close_price), null)"
    return expr(f"lead({bar}) IGNORE NULLS").over(window)


def _with_trade_columns(
    df: DataFrame, next_open: Column, exit_bar: Column
) -> DataFrame:
    forward_return = percent_change(col("next_open"), col("_exit.close_price"))
    return (
        df.withColumns({"next_open": next_open, "_exit": exit_bar})
        .withColumns(
            {"exit_date": col("_exit.trade_date"), "fwd_pct_change": forward_return}
        )
        .drop("_exit")
    )
