"""Transformations for the raw quote feed, which can contain duplicate and revised bars.

The benchmark is refetched with every batch, so the feed can be heavily skewed toward one symbol, or
even one bar. These operators avoid shuffling all of a bar's deliveries to a single task.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    lag,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    struct,
    try_divide,
    when,
)

from weekahead.defaults import HISTORY_START
from weekahead.functions.dates import parse_trading_date, truncate_to_utc_hour
from weekahead.functions.numeric import finite, is_finite
from weekahead.operators.joins import fits_broadcast, lookup_join
from weekahead.operators.ordering import RANGE_PARTITION_COL, with_range_partition_id
from weekahead.operators.rows import clean_bars, get_latest_rows, nullify_non_finite
from weekahead.schemas import BAR_KEY, BAR_VALUES, DELIVERY_ORDER, PRICES

DELIVERY_ERROR_FLAGS = ("bad_time", "no_close", "zero_volume")


def parse_delivery_dates(feed_df: DataFrame) -> DataFrame:
    """Replace ``bar_time`` with a parsed ``trade_date``, dropping deliveries that fail to parse."""
    parsed_df = feed_df.withColumn("trade_date", parse_trading_date(col("bar_time")))
    return parsed_df.filter(col("trade_date").isNotNull()).drop("bar_time")


def get_invalid_date_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return deduplicated deliveries with an unparseable ``bar_time``, for quarantine."""
    return feed_df.filter(parse_trading_date(col("bar_time")).isNull()).dropDuplicates(
        ["feed_id"]
    )


def filter_date_range(feed_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return deliveries with a trading date from ``start`` (inclusive) to ``end`` (exclusive).

    ISO dates sort lexicographically, and comparing the raw string allows predicate pushdown to the
    Parquet scan.
    """
    bar_time = col("bar_time")
    return feed_df.filter(
        (bar_time >= start.isoformat()) & (bar_time < end.isoformat())
    )


def current_bars(feed_df: DataFrame) -> DataFrame:
    """Return the latest delivery of each bar, cleaned, with its ``feed_id`` and ``fetched_at``."""
    latest_df = get_latest_rows(parse_delivery_dates(feed_df), BAR_KEY, DELIVERY_ORDER)
    return nullify_non_finite(latest_df).select(
        *BAR_KEY, *BAR_VALUES, "feed_id", "fetched_at"
    )


def prune_panel_for_merge(panel_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Drop panel rows before each symbol's earliest date in the feed, since they cannot change.

    If there are too many symbols to broadcast, pruning would not save a shuffle, so the panel is
    returned unchanged.
    """
    start_dates_df = (
        parse_delivery_dates(feed_df)
        .groupBy("symbol")
        .agg(F.min("trade_date").alias("_start"))
    )
    if not fits_broadcast(start_dates_df):
        return panel_df
    return (
        panel_df.join(broadcast(start_dates_df), "symbol")
        .filter("trade_date >= _start")
        .drop("_start")
    )


def get_panel_changes(panel_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the new or newer feed bars to upsert into the clean panel, with a ``merge_action``.

    A stored bar without ``fetched_at`` is treated as older than any delivery. A newer delivery with
    identical values is marked ``unchanged``; it must still be written, or a late-arriving delivery
    fetched between the two could overwrite the bar.
    """
    values = struct(*BAR_VALUES)
    version = struct(*DELIVERY_ORDER)
    stored_df = panel_df.select(
        *BAR_KEY, values.alias("_values"), version.alias("_delivery")
    )
    is_new = col("_values").isNull()
    is_changed = ~values.eqNullSafe(col("_values"))
    action = when(is_new, "inserted").when(is_changed, "updated").otherwise("unchanged")
    return (
        current_bars(feed_df)
        .join(stored_df, list(BAR_KEY), "left")
        .filter(is_new | (version > col("_delivery")))
        .withColumn("merge_action", action)
        .drop("_values", "_delivery")
    )


def adjust_for_corporate_actions(panel_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Back-adjust panel bars for feed splits and dividends after each symbol's last stored date.

    Volume is multiplied by ``split_factor``, the product of a symbol's new splits. Prices are
    divided by ``price_factor``, which also reinvests each new dividend at that day's close.
    """
    last_stored_df = panel_df.groupBy("symbol").agg(
        F.max("trade_date").alias("last_stored")
    )
    dividends, close, splits = map(col, ("dividends", "close_price", "stock_splits"))
    split_ratio = when(splits > 0, splits).otherwise(1.0)
    dividend_factor = when(
        (dividends > 0) & (close > 0), 1 + dividends / close
    ).otherwise(1.0)
    factors_df = (
        current_bars(feed_df)
        .filter((splits > 0) | (dividends > 0))
        .join(last_stored_df, "symbol")
        .filter("trade_date > last_stored")
        .groupBy("symbol")
        .agg(
            product(split_ratio).alias("split_factor"),
            product(split_ratio * dividend_factor).alias("price_factor"),
        )
    )
    bars_df = (
        clean_bars(panel_df)
        .join(factors_df, "symbol", "left")
        .fillna(1.0, factors_df.columns[1:])
    )
    adjusted_prices = {name: try_divide(name, "price_factor") for name in PRICES}
    return bars_df.withColumns(
        {**adjusted_prices, "volume": col("volume") * col("split_factor")}
    )


def find_restatements(feed_df: DataFrame) -> DataFrame:
    """Return bars whose close changed between deliveries, with change count and last change time.

    A cheap aggregation first finds the few bars with more than one distinct close. Their deliveries
    are range-partitioned and summarized per partition, and the same logic then merges those
    summaries per bar.
    """
    priced_df = parse_delivery_dates(feed_df.filter(is_finite("close_price")))
    deliveries_df = priced_df.select(*BAR_KEY, *DELIVERY_ORDER, "close_price")
    restated_keys_df = (
        deliveries_df.groupBy(*BAR_KEY)
        .agg((F.min("close_price") < F.max("close_price")).alias("differs"))
        .filter("differs")
        .select(*BAR_KEY)
    )
    restated_df = lookup_join(
        deliveries_df.distinct(), restated_keys_df, BAR_KEY, "left_semi"
    )
    segments_df = with_range_partition_id(
        restated_df, [*BAR_KEY, *DELIVERY_ORDER]
    ).withColumns(
        {
            "n_deliveries": lit(1),
            "n_changes": lit(0),
            "first_close": col("close_price"),
            "last_close": col("close_price"),
            "last_changed_at": lit(None).cast("timestamp"),
        }
    )
    partial_agg_df = _merge_delivery_segments(
        segments_df, (*BAR_KEY, RANGE_PARTITION_COL), DELIVERY_ORDER
    )
    return _merge_delivery_segments(
        partial_agg_df, BAR_KEY, (RANGE_PARTITION_COL,)
    ).drop("fetched_at")


def _merge_delivery_segments(
    segments_df: DataFrame, group_cols: tuple[str, ...], order_cols: tuple[str, ...]
) -> DataFrame:
    """Merge consecutive delivery segments, each timestamped by its first fetch, per group."""
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    close_changed = col("first_close") != lag("last_close").over(window)
    changed_at = when(col("jump"), col("fetched_at"))
    return (
        segments_df.withColumns(
            {"jump": close_changed, "place": row_number().over(window)}
        )
        .groupBy(*group_cols)
        .agg(
            F.min("fetched_at").alias("fetched_at"),
            F.sum("n_deliveries").alias("n_deliveries"),
            (F.sum("n_changes") + count_if("jump")).alias("n_changes"),
            min_by("first_close", "place").alias("first_close"),
            max_by("last_close", "place").alias("last_close"),
            F.max(coalesce("last_changed_at", changed_at)).alias("last_changed_at"),
        )
    )


def build_fetch_plan(
    symbols_df: DataFrame,
    panel_df: DataFrame,
    feed_df: DataFrame,
    start: date = HISTORY_START,
) -> DataFrame:
    """Return the fetch start date and reason for each requested symbol.

    The source back-adjusts all earlier prices after a dividend or split, so a corporate action
    after the last stored date requires a full refetch of that symbol from ``start``.
    """
    last_stored_df = panel_df.groupBy("symbol").agg(
        F.max("trade_date").alias("last_stored")
    )
    last_action_df = (
        parse_delivery_dates(
            feed_df.filter((finite("dividends") > 0) | (finite("stock_splits") > 0))
        )
        .groupBy("symbol")
        .agg(F.max("trade_date").alias("last_action"))
    )
    reason = (
        when(col("last_stored").isNull(), "new")
        .when(col("last_action") > col("last_stored"), "restated")
        .otherwise("top_up")
    )
    fetch_from = when(reason == "top_up", date_add("last_stored", 1)).otherwise(start)
    return (
        symbols_df.join(last_stored_df, "symbol", "left")
        .join(last_action_df, "symbol", "left")
        .select(
            "symbol",
            "last_stored",
            reason.alias("reason"),
            fetch_from.alias("fetch_from"),
        )
    )


def flag_delivery_errors(feed_df: DataFrame) -> DataFrame:
    """Return deduplicated deliveries with their fetch hour and one flag per data quality error."""
    return feed_df.select(
        truncate_to_utc_hour("fetched_at").alias("hour_start"),
        "feed_id",
        "symbol",
        parse_trading_date(col("bar_time")).isNull().alias("bad_time"),
        (~is_finite("close_price")).alias("no_close"),
        col("volume").eqNullSafe(0).alias("zero_volume"),
    ).distinct()


def aggregate_hourly_health(flagged_df: DataFrame) -> DataFrame:
    """Aggregate :func:`flag_delivery_errors` output into hourly row, symbol and error counts."""
    return flagged_df.groupBy("hour_start").agg(
        count("*").alias("n_rows"),
        count_distinct("symbol").alias("n_symbols"),
        *(count_if(flag).alias(f"n_{flag}") for flag in DELIVERY_ERROR_FLAGS),
    )
