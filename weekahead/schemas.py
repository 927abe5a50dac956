"""Column groups and explicit schemas. Tables are never read with schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BAR_KEY = ("symbol", "trade_date")
PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*PRICES, "volume", "dividends", "stock_splits")
INDICATORS = (
    "weekly_pct_change",
    "ma_5",
    "ma_10",
    "daily_return",
    "bench_daily_return",
    "daily_outperformed",
    "outperform_5",
    "momentum_5",
    "volume_change_5",
    "volatility_5",
    "price_to_volume",
    "ema_12",
    "ema_26",
    "macd",
    "macd_signal",
    "roc_10",
    "high_52",
    "low_52",
    "pct_from_high",
    "pct_from_low",
)

# Features available at Friday's close. Models select from this list only, which prevents
# target leakage from the forward-looking columns.
CANDIDATE_FEATURES = (*BAR_VALUES, *INDICATORS)
FORWARD_RETURNS = ("fwd_pct_change", "bench_fwd_pct_change")
OUTCOMES = ("next_open", *FORWARD_RETURNS, "label")

# Ordering columns for deduplicating deliveries of the same bar; the greatest is the latest.
DELIVERY_ORDER = ("fetched_at", "feed_id")

_COLUMN_TYPES: dict[str, DataType] = {
    **dict.fromkeys((*CANDIDATE_FEATURES, *OUTCOMES, "predicted"), DoubleType()),
    **dict.fromkeys(
        ("daily_outperformed", "day_of_week", "label", "line_no"), IntegerType()
    ),
    **dict.fromkeys(
        ("volume", "index_id", "file_id", "feed_id", "rank_no"), LongType()
    ),
    **dict.fromkeys(("trade_date", "snapshot_date"), DateType()),
    **dict.fromkeys(("fetched_at", "scored_at"), TimestampType()),
    **dict.fromkeys(
        ("symbol", "tickers", "bar_time", "error_text", "csv_text", "model"),
        StringType(),
    ),
}


def build_schema(*standard_columns: str, **extra_columns: DataType) -> StructType:
    """Build a schema from standard column names, followed by explicitly typed extra columns."""
    types = {name: _COLUMN_TYPES[name] for name in standard_columns} | extra_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


INDEX_SNAPSHOTS = build_schema("index_id", "snapshot_date", "tickers")
PRICE_FILES = build_schema("file_id", "symbol", "fetched_at", "error_text", "csv_text")
BAR_FEED = build_schema("feed_id", "symbol", "bar_time", *BAR_VALUES, "fetched_at")
DAILY_BARS = build_schema(*BAR_KEY, *BAR_VALUES)
DAILY_FEATURES = build_schema(*BAR_KEY, *INDICATORS)
WEEKLY_LABELS = build_schema(*BAR_KEY, *OUTCOMES)
WEEKLY_FEATURES = build_schema(
    *BAR_KEY, *CANDIDATE_FEATURES, "next_open", "day_of_week", *FORWARD_RETURNS, "label"
)
BACKTEST_SCORES = build_schema(
    *BAR_KEY, "model", "predicted", "outperform_5", *FORWARD_RETURNS, "label"
)
BACKTEST_PICKS = build_schema("trade_date", "symbol", "predicted", "label")
WEEKLY_FORECASTS = build_schema(*BAR_KEY, "predicted", "scored_at")
WEEKLY_RANKING = build_schema(*WEEKLY_FEATURES.names, "predicted", "rank_no")
