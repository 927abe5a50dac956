"""Streaming queries. Each starts from empty state and processes all available input."""

from pyspark.sql import DataFrame, SparkSession

from weekahead.queries import sql_parts as sql
from weekahead.queries.indicators import SMOOTHED_SQL, WINDOWED_SQL
from weekahead.queries.weekly import CALENDAR_WEEKS_SQL
from weekahead.sources.storage import new_scratch_path
from weekahead.sources.tables import table_path
from weekahead.streaming import bars, members, scores


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert provisional, corrected and late quotes, and return the latest version of each bar."""
    feed_path = table_path(data_dir, "bar_feed")
    return bars.follow_bars(spark, feed_path, new_scratch_path(spark, "stream"))


STREAM_UPSERT_BARS_SQL = sql.FEED_BARS


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct symbols and invalid records per fetch hour."""
    feed_path = table_path(data_dir, "bar_feed")
    return bars.follow_feed_health(spark, feed_path, new_scratch_path(spark, "stream"))


STREAM_FEED_HEALTH_SQL = f"""
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_rows,
    count(DISTINCT symbol) AS n_symbols, count(*) FILTER (trade_date IS NULL) AS n_bad_time,
    count(*) FILTER (NOT coalesce(isfinite(close_price), false)) AS n_no_close,
    count(*) FILTER (volume = 0) AS n_zero_volume
FROM ({sql.DELIVERIES}) GROUP BY ALL"""


def stream_week_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's return from the week's first open to its latest close."""
    feed_path = table_path(data_dir, "bar_feed")
    return bars.follow_week_returns(spark, feed_path, new_scratch_path(spark, "stream"))


STREAM_WEEK_RETURNS_SQL = f"""
WITH bars AS ({sql.FEED_BARS}), {CALENDAR_WEEKS_SQL} SELECT * FROM calendar_weeks"""


def stream_latest_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest MACD and signal line, reflecting corrections to older bars."""
    feed_path = table_path(data_dir, "bar_feed")
    return bars.follow_macd(spark, feed_path, new_scratch_path(spark, "stream"))


STREAM_LATEST_MACD_SQL = f"""
WITH RECURSIVE bars AS ({sql.FEED_BARS}), {SMOOTHED_SQL}
SELECT symbol, trade_date AS last_date, bar_no AS n_bars, ema_12, ema_26, macd, macd_signal
FROM smoothed QUALIFY bar_no = max(bar_no) OVER (PARTITION BY symbol)"""


def stream_screen_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols that outperformed the benchmark on at least four of their last five bars."""
    feed_path = table_path(data_dir, "bar_feed")
    return bars.follow_watchlist(spark, feed_path, new_scratch_path(spark, "stream"))


STREAM_SCREEN_WATCHLIST_SQL = f"""
WITH bars AS ({sql.FEED_BARS}), {WINDOWED_SQL}
SELECT symbol, trade_date AS last_date, outperform_5
FROM windowed QUALIFY bar_no = max(bar_no) OVER (PARTITION BY symbol) AND outperform_5 > 3"""


def stream_index_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's current members, excluding symbols that have been removed."""
    snapshots_path = table_path(data_dir, "index_snapshots")
    return members.follow_members(
        spark, snapshots_path, new_scratch_path(spark, "stream")
    )


STREAM_INDEX_MEMBERS_SQL = f"""
WITH {sql.MEMBERS_CTE} SELECT index_id, symbol, snapshot_date FROM named WHERE lapses IS NULL"""


def stream_top_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Friday's top pick from its latest scoring run."""
    forecasts_path = table_path(data_dir, "weekly_forecasts")
    return scores.follow_top_pick(
        spark, forecasts_path, new_scratch_path(spark, "stream")
    )


STREAM_TOP_PICK_SQL = f"""
WITH {sql.LATEST_RUNS_CTE}
SELECT trade_date, symbol, predicted, scored_at, count(predicted) OVER friday AS n_scored
FROM runs WINDOW friday AS (PARTITION BY trade_date)
QUALIFY predicted = max(predicted) OVER friday"""


def stream_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probabilities for weekly rows from the cutoff on with the saved logistic model."""
    weekly_path = table_path(data_dir, "weekly_features")
    return scores.follow_scores(
        spark, weekly_path, weekly_path, new_scratch_path(spark, "stream")
    )
