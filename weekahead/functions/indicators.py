"""Technical indicators as window expressions, partitioned by symbol and ordered by date.

Offsets count bars, not days. The input must have one row per symbol and date, which also limits
each window partition to the number of dates, regardless of the number of symbols. All frames share
the same partitioning and ordering, so any number of them need only one shuffle and sort.
"""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, count, lag, last, row_number, when

from weekahead.functions.numeric import safe_divide

Aggregate = Callable[[str], Column]


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def _trailing_window(n_bars: int) -> WindowSpec:
    return symbol_window().rowsBetween(1 - n_bars, 0)


def lag_forward_filled(column: str, offset: int = 0) -> Column:
    """Return the value ``offset`` bars ago, forward-filling nulls."""
    frame = symbol_window().rowsBetween(Window.unboundedPreceding, -offset)
    return last(column, ignorenulls=True).over(frame)


def relative_change(column: str, n_bars: int) -> Column:
    """Return the fractional change over ``n_bars`` bars, forward-filling nulls."""
    return (
        safe_divide(lag_forward_filled(column), lag_forward_filled(column, n_bars)) - 1
    )


def momentum(column: str, n_bars: int) -> Column:
    """Return the difference from the value ``n_bars`` bars ago, or null if either value is null."""
    return col(column) - lag(column, n_bars).over(symbol_window())


def rolling(aggregate: Aggregate, column: str, n_bars: int) -> Column:
    """Aggregate the last ``n_bars`` values; null unless all are present and non-null."""
    frame = _trailing_window(n_bars)
    return when(count(column).over(frame) == n_bars, aggregate(column).over(frame))


def expanding(aggregate: Aggregate, column: str) -> Column:
    """Aggregate all values up to and including the current bar."""
    return aggregate(column).over(
        symbol_window().rowsBetween(Window.unboundedPreceding, 0)
    )


def rolling_with_warmup(aggregate: Aggregate, column: str, n_bars: int) -> Column:
    """Like :func:`rolling`, but use an expanding window for a symbol's first ``n_bars`` bars."""
    frame = _trailing_window(n_bars)
    is_valid = (row_number().over(symbol_window()) <= n_bars) | (
        count(column).over(frame) == n_bars
    )
    return when(is_valid, aggregate(column).over(frame))
