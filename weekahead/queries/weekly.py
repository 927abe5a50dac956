"""Queries for weekly labels, the weekly feature table and the laggard screen."""

from pyspark.sql import DataFrame, SparkSession

from weekahead.operators.labels import friday_labels, compute_weekly_outperformance
from weekahead.operators.rows import clean_bars, deduplicate_rows, nullify_nan
from weekahead.operators.screen import (
    apply_screen,
    explain_screen_results,
    sweep_thresholds,
)
from weekahead.plans.refresh import refresh_labels
from weekahead.plans.weekly_table import build_weekly
from weekahead.queries import sql_parts as sql
from weekahead.queries.indicators import SMOOTHED_SQL, WINDOWED_SQL
from weekahead.schemas import BAR_KEY, WEEKLY_FEATURES, WEEKLY_LABELS
from weekahead.sources.csv_files import read_csv, write_csv
from weekahead.sources.storage import new_scratch_path
from weekahead.sources.tables import load, table_path


def weekly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each Friday bar by whether the symbol outperformed the benchmark the next week."""
    bars = load(spark, data_dir, "daily_bars").select(
        *BAR_KEY, "open_price", "close_price"
    )
    return friday_labels(clean_bars(bars)).select(WEEKLY_LABELS.names)


def _labels_sql(bars: str) -> str:
    return f"""
WITH trades AS (
    SELECT symbol, trade_date, next_open,
        {sql.percent_change("next_open", f"lead(close_price) OVER {sql.SYMBOL_WINDOW}")} AS fwd_pct_change
    FROM (SELECT *, lead(open_price) OVER {sql.SYMBOL_WINDOW} AS next_open FROM ({bars}))
    WHERE isodow(trade_date) = 5
)
SELECT own.*, bench.fwd_pct_change AS bench_fwd_pct_change,
    CASE WHEN own.fwd_pct_change > bench.fwd_pct_change THEN 1 ELSE 0 END AS label
FROM trades own
LEFT JOIN (SELECT * FROM trades WHERE {sql.IS_BENCHMARK}) bench USING (trade_date)"""


WEEKLY_LABELS_SQL = _labels_sql(sql.STORED_BARS)


def refresh_weekly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the panel's stored labels with new and corrected bars from the feed."""
    panel_path = table_path(data_dir, "daily_bars")
    feed_path = table_path(data_dir, "bar_feed")
    return refresh_labels(
        spark, panel_path, feed_path, new_scratch_path(spark, "weekly-labels")
    )


REFRESH_WEEKLY_LABELS_SQL = f"""
SELECT fresh.*, earlier.label AS previous_label
FROM ({_labels_sql(sql.MERGED_BARS)}) fresh
LEFT JOIN ({WEEKLY_LABELS_SQL}) earlier USING (symbol, trade_date)"""


def calendar_week_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each symbol outperformed the benchmark per calendar week, short or full."""
    return compute_weekly_outperformance(load(spark, data_dir, "daily_bars"))


# Aggregates a table named "bars" to one row per symbol and calendar week.
CALENDAR_WEEKS_SQL = f"""
calendar_weeks AS (
    SELECT *, {sql.percent_change("week_open", "week_close")} AS pct_change
    FROM (
        SELECT symbol, date_trunc('week', trade_date)::DATE AS week_start,
            max(trade_date) AS last_date, count(*) AS n_bars,
            first(open_price ORDER BY trade_date) AS week_open,
            last(close_price ORDER BY trade_date) AS week_close
        FROM bars GROUP BY ALL)
)"""

CALENDAR_WEEK_RESULTS_SQL = f"""
WITH {sql.BARS_CTE}, {CALENDAR_WEEKS_SQL}
SELECT own.* EXCLUDE (last_date), bench.pct_change AS bench_pct_change,
    (own.pct_change > bench.pct_change)::INT AS won
FROM calendar_weeks own
LEFT JOIN (SELECT * FROM calendar_weeks WHERE {sql.IS_BENCHMARK}) bench USING (week_start)"""


def build_weekly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the labelled, screened weekly table read back from CSV."""
    panel_path = table_path(data_dir, "daily_bars")
    return build_weekly(spark, panel_path, new_scratch_path(spark, "weekly-table"))


BUILD_WEEKLY_TABLE_SQL = f"""
WITH RECURSIVE {sql.BARS_CTE}, {WINDOWED_SQL}, {SMOOTHED_SQL},
fridays AS (
    SELECT {sql.format_each("{}", WEEKLY_FEATURES.names)}
    FROM (SELECT *, 4 AS day_of_week FROM ({WEEKLY_LABELS_SQL}))
    JOIN windowed USING (symbol, trade_date) JOIN smoothed USING (symbol, trade_date)
)
SELECT * FROM fridays WHERE symbol NOT IN (
    SELECT symbol FROM fridays
    WHERE trade_date = (SELECT max(trade_date) FROM fridays) AND outperform_5 <= 3)"""


def weekly_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly table to CSV and read it back. The only change is that NaN becomes null."""
    csv_path = new_scratch_path(spark, "weekly-csv")
    write_csv(load(spark, data_dir, "weekly_features"), csv_path)
    return read_csv(spark, csv_path, WEEKLY_FEATURES)


WEEKLY_CSV_ROUND_TRIP_SQL = f"""
SELECT symbol, trade_date,
    {sql.format_each("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", WEEKLY_FEATURES.names[2:])}
FROM weekly_features"""


def laggard_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each symbol is removed, passes, or is kept because its count is missing."""
    return explain_screen_results(load(spark, data_dir, "weekly_features"))


_COUNTED_SQL = f"""{sql.WEEKS_CTE},
dated AS (
    SELECT *, if(isnan(outperform_5), NULL, outperform_5) AS own_count,
        max(trade_date) OVER () AS latest_date
    FROM weeks
), counted AS (
    SELECT *, max(own_count) FILTER (trade_date = latest_date) OVER (PARTITION BY symbol)
        AS latest_count
    FROM dated
)"""

LAGGARD_SCREEN_SQL = f"""
WITH {_COUNTED_SQL}
SELECT symbol, latest_date, latest_count,
    CASE WHEN latest_count <= 3 THEN 'removed' WHEN latest_count > 3 THEN 'passed'
        WHEN max(trade_date) = latest_date THEN 'no_count' ELSE 'absent' END AS verdict,
    count(*) AS n_weeks, CASE WHEN latest_count <= 3 THEN 0 ELSE count(*) END AS n_weeks_kept
FROM counted GROUP BY symbol, latest_date, latest_count"""


def screened_weekly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weekly table, filter out laggards and nullify NaN for the model jobs."""
    return nullify_nan(
        apply_screen(deduplicate_rows(load(spark, data_dir, "weekly_features")))
    )


SCREENED_WEEKLY_ROWS_SQL = f"""
SELECT DISTINCT * FROM ({WEEKLY_CSV_ROUND_TRIP_SQL})
WHERE symbol IN (SELECT symbol FROM ({LAGGARD_SCREEN_SQL}) WHERE verdict <> 'removed')"""


def screen_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained symbol and row counts and the win rate per screen scope and threshold."""
    return sweep_thresholds(load(spark, data_dir, "weekly_features"))


SCREEN_THRESHOLD_SWEEP_SQL = f"""
WITH {_COUNTED_SQL},
scoped AS (SELECT *, unnest(['latest', 'each_week']) AS screen_scope FROM counted),
tried AS (
    SELECT *,
        coalesce(if(screen_scope = 'latest', latest_count, own_count) > threshold, true) AS stays
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS threshold FROM scoped)
)
SELECT screen_scope, threshold, count(DISTINCT symbol) FILTER (stays) AS n_symbols,
    count(*) FILTER (stays) AS n_rows,
    count(*) FILTER (stays AND {sql.OUTCOME_IS_KNOWN}) AS n_known,
    avg(label) FILTER (stays AND {sql.OUTCOME_IS_KNOWN}) AS win_rate
FROM tried GROUP BY ALL"""
