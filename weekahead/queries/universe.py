"""Queries for current and historical index membership."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekahead.operators import membership
from weekahead.operators.rows import clean_bars
from weekahead.queries import RUN_DATE
from weekahead.queries import sql_parts as sql
from weekahead.queries.indicators import WINDOWED_SQL
from weekahead.sources.tables import load


def members_as_of(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each index's members exactly as listed in the snapshot effective on ``as_of``."""
    snapshots = load(spark, data_dir, "index_snapshots")
    return membership.explode_snapshot_tokens(
        membership.get_snapshots_as_of(snapshots, as_of)
    )


MEMBERS_AS_OF_SQL = f"""
WITH {sql.MEMBERS_CTE}
SELECT index_id, snapshot_date, generate_subscripts(string_split(tickers, ','), 1)::INT AS piece_no,
    unnest(string_split(tickers, ',')) AS symbol
FROM snapshots WHERE {sql.is_effective_on(sql.RUN_DATE_LITERAL)}"""


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end date of every membership interval, per index and symbol."""
    return membership.build_membership_intervals(
        load(spark, data_dir, "index_snapshots")
    )


MEMBERSHIP_SPELLS_SQL = f"""
WITH {sql.MEMBERS_CTE}
SELECT index_id, symbol, min(snapshot_date) AS start_date,
    last(lapses ORDER BY snapshot_date) AS end_date, count(*) AS n_snapshots
FROM (
    SELECT *,
        snapshot_no - row_number() OVER (PARTITION BY index_id, symbol ORDER BY snapshot_no) AS stay
    FROM named)
GROUP BY index_id, symbol, stay"""


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the panel to point-in-time members and the benchmark to avoid survivorship bias."""
    bars = clean_bars(load(spark, data_dir, "daily_bars"))
    return membership.filter_member_bars(bars, load(spark, data_dir, "index_snapshots"))


POINT_IN_TIME_PANEL_SQL = f"""
WITH {sql.BARS_CTE}, {sql.MEMBERS_CTE}
SELECT * FROM (
    SELECT bars.*, count(index_id) AS n_lists
    FROM bars LEFT JOIN named ON named.symbol = bars.symbol AND {sql.is_effective_on("trade_date")}
    GROUP BY ALL)
WHERE n_lists > 0 OR {sql.IS_BENCHMARK}"""


def survivorship_bias_report(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compare the mean returns of current and point-in-time members, per index and year."""
    bars = clean_bars(load(spark, data_dir, "daily_bars"))
    return membership.measure_survivorship_bias(
        bars, load(spark, data_dir, "index_snapshots"), as_of
    )


SURVIVORSHIP_BIAS_REPORT_SQL = f"""
WITH {sql.BARS_CTE}, {WINDOWED_SQL}, {sql.MEMBERS_CTE}
SELECT index_id, year(trade_date)::INT AS trade_year,
    count(*) FILTER (was_member) AS n_then, avg(daily_return) FILTER (was_member) AS mean_then,
    count(*) FILTER (is_member) AS n_now, avg(daily_return) FILTER (is_member) AS mean_now
FROM (
    SELECT *, {sql.is_effective_on("trade_date")} AS was_member,
        {sql.is_effective_on(sql.RUN_DATE_LITERAL)} AS is_member
    FROM windowed JOIN named USING (symbol) WHERE isfinite(daily_return))
WHERE was_member OR is_member GROUP BY ALL"""
