"""Queries for ingesting downloads and the quote feed, and for checking panel data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekahead.defaults import HISTORY_START
from weekahead.operators import feed, quality
from weekahead.operators.membership import get_symbol_universe
from weekahead.operators.sketches import estimate_feed_coverage
from weekahead.plans.downloads import build_panel_from_downloads, load_downloads
from weekahead.plans.panel import build_panel
from weekahead.plans.refresh import adjust_history, merge_feed
from weekahead.queries import RUN_DATE
from weekahead.queries import sql_parts as sql
from weekahead.schemas import BAR_VALUES, PRICES
from weekahead.sources.csv_files import HEADERS
from weekahead.sources.storage import new_scratch_path
from weekahead.sources.tables import load, table_path


def build_daily_panel(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the fetch job for the index members and benchmark, and read its CSV output back."""
    snapshots_path = table_path(data_dir, "index_snapshots")
    feed_path = table_path(data_dir, "bar_feed")
    return build_panel(
        spark,
        snapshots_path,
        feed_path,
        new_scratch_path(spark, "panel"),
        run_date=run_date,
    )


BUILD_DAILY_PANEL_SQL = f"""
WITH {sql.UNIVERSE_CTE}
SELECT symbol, trade_date, {sql.VALUE_COLUMNS} FROM ({sql.FEED_BARS}) JOIN wanted USING (symbol)
WHERE trade_date >= DATE '{HISTORY_START}' AND trade_date < {sql.RUN_DATE_LITERAL}"""


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded files into typed bars and quarantine invalid lines."""
    files_path = table_path(data_dir, "price_files")
    return load_downloads(spark, files_path, new_scratch_path(spark, "downloads"))


_FILES_SQL = r"""
files AS (
    SELECT *, string_split(lines[1], ',') AS header
    FROM (
        SELECT *, [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> ''] AS lines
        FROM price_files)
)"""
_DECIMALS = [name for name in BAR_VALUES if name != "volume"]
_FIELDS_SQL = ", ".join(
    f"nullif(fields[list_position(header, '{HEADERS[name]}')], '') AS {name}_text"
    for name in ("trade_date", *BAR_VALUES)
)
_IS_NUMBER_SQL = (
    "coalesce({}_text, '0') SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'"
)

LOAD_PRICE_FILES_SQL = f"""
WITH {_FILES_SQL},
lines AS (
    SELECT file_id, symbol, header, generate_subscripts(lines, 1)::INT AS line_no,
        string_split(unnest(lines), ',') AS fields
    FROM files WHERE error_text IS NULL
)
SELECT file_id, line_no, symbol, {sql.parse_date("trade_date_text")} AS trade_date,
    {sql.format_each("try_cast({0}_text AS DOUBLE) AS {0}", PRICES)},
    try_cast(split_part(volume_text, '.', 1) AS BIGINT) AS volume,
    try_cast(dividends_text AS DOUBLE) AS dividends,
    try_cast(stock_splits_text AS DOUBLE) AS stock_splits
FROM (SELECT *, {_FIELDS_SQL} FROM lines WHERE line_no > 1 AND len(fields) = len(header))
WHERE trade_date IS NOT NULL AND {sql.format_each(_IS_NUMBER_SQL, _DECIMALS, " AND ")}
    AND coalesce(volume_text, '0') SIMILAR TO '[0-9]{{1,18}}([.]0)?'"""


def panel_from_downloads(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the panel of index members and the benchmark from per-symbol files, not the feed."""
    universe = get_symbol_universe(load(spark, data_dir, "index_snapshots"), run_date)
    return build_panel_from_downloads(
        load(spark, data_dir, "price_files"), universe, run_date
    )


PANEL_FROM_DOWNLOADS_SQL = f"""
WITH {sql.UNIVERSE_CTE}
SELECT symbol, trade_date, {sql.FINITE_VALUE_COLUMNS}
FROM ({LOAD_PRICE_FILES_SQL}) JOIN price_files USING (file_id, symbol) JOIN wanted USING (symbol)
WHERE trade_date >= DATE '{HISTORY_START}' AND trade_date < {sql.RUN_DATE_LITERAL}
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1"""


def ingest_status_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the latest download status (ok, empty or error) for each symbol in the universe."""
    universe = get_symbol_universe(load(spark, data_dir, "index_snapshots"), run_date)
    return quality.get_ingest_status(universe, load(spark, data_dir, "price_files"))


INGEST_STATUS_REPORT_SQL = f"""
WITH {sql.UNIVERSE_CTE}, {_FILES_SQL},
latest AS (
    SELECT * FROM files
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT symbol,
    CASE WHEN error_text IS NOT NULL OR NOT list_contains(header, 'Date')
            OR len([line FOR line IN lines IF len(string_split(line, ',')) <> len(header)]) > 0
        THEN 'error' WHEN len(lines) > 1 THEN 'ok' ELSE 'empty' END AS status,
    file_id, CASE WHEN status = 'ok' THEN len(lines) - 1 ELSE 0 END AS n_rows
FROM wanted LEFT JOIN latest USING (symbol)"""


def merge_feed_into_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected bars into the stored panel and return the result."""
    panel_path = table_path(data_dir, "daily_bars")
    feed_path = table_path(data_dir, "bar_feed")
    return merge_feed(spark, panel_path, feed_path, new_scratch_path(spark, "merge"))


MERGE_FEED_INTO_PANEL_SQL = f"""
WITH {sql.BARS_CTE}
SELECT merged.*,
    CASE WHEN bars.symbol IS NULL THEN 'inserted'
        WHEN {sql.format_each("merged.{0} IS DISTINCT FROM bars.{0}", BAR_VALUES, " OR ")} THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM ({sql.MERGED_BARS}) merged
LEFT JOIN bars ON bars.symbol = merged.symbol AND bars.trade_date = merged.trade_date"""


def adjust_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust the stored panel for later splits and dividends to avoid refetching it."""
    panel_path = table_path(data_dir, "daily_bars")
    feed_path = table_path(data_dir, "bar_feed")
    return adjust_history(
        spark, panel_path, feed_path, new_scratch_path(spark, "adjusted")
    )


ADJUST_STORED_HISTORY_SQL = f"""
WITH {sql.BARS_CTE},
factors AS (
    SELECT stored.symbol, product(if(stock_splits > 0, stock_splits, 1)) AS split_factor,
        split_factor
            * product(if(dividends > 0 AND close_price > 0, 1 + dividends / close_price, 1))
            AS price_factor
    FROM (SELECT symbol, max(trade_date) AS last_stored FROM bars GROUP BY symbol) stored
    LEFT JOIN ({sql.FEED_BARS}) fed ON fed.symbol = stored.symbol AND trade_date > last_stored
    GROUP BY stored.symbol
)
SELECT symbol, trade_date, {sql.format_each("{0} / price_factor AS {0}", PRICES)},
    volume * split_factor AS volume, dividends, stock_splits, split_factor, price_factor
FROM bars JOIN factors USING (symbol)"""


def feed_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose close changed between downloads, which makes their indicators stale."""
    return feed.find_restatements(load(spark, data_dir, "bar_feed"))


FEED_RESTATEMENTS_SQL = f"""
SELECT symbol, trade_date, count(*) AS n_deliveries, count(*) FILTER (changed) AS n_changes,
    first(close_price ORDER BY fetched_at, feed_id) AS first_close,
    last(close_price ORDER BY fetched_at, feed_id) AS last_close,
    max(fetched_at) FILTER (changed) AS last_changed_at
FROM (
    SELECT *, close_price <> lag(close_price) OVER (
        PARTITION BY symbol, trade_date ORDER BY fetched_at, feed_id) AS changed
    FROM ({sql.DELIVERIES}) WHERE trade_date IS NOT NULL AND isfinite(close_price))
GROUP BY symbol, trade_date HAVING n_changes > 0"""


def incremental_fetch_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the fetch start date for each symbol in the universe, skipping stored history."""
    universe = get_symbol_universe(load(spark, data_dir, "index_snapshots"), run_date)
    panel = load(spark, data_dir, "daily_bars")
    quotes = load(spark, data_dir, "bar_feed")
    return feed.build_fetch_plan(universe, panel, quotes)


INCREMENTAL_FETCH_PLAN_SQL = f"""
WITH {sql.UNIVERSE_CTE},
stored AS (
    SELECT symbol, max(trade_date) AS last_stored
    FROM wanted LEFT JOIN daily_bars USING (symbol) GROUP BY symbol
), reasons AS (
    SELECT *, CASE WHEN last_stored IS NULL THEN 'new'
        WHEN EXISTS (
            SELECT 1 FROM ({sql.DELIVERIES}) d
            WHERE d.symbol = stored.symbol AND d.trade_date > last_stored
                AND (isfinite(dividends) AND dividends > 0
                    OR isfinite(stock_splits) AND stock_splits > 0))
        THEN 'restated' ELSE 'top_up' END AS reason
    FROM stored
)
SELECT *, if(reason = 'top_up', last_stored + 1, DATE '{HISTORY_START}') AS fetch_from
FROM reasons"""


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct symbol and bar counts to measure how much is refetched."""
    return estimate_feed_coverage(load(spark, data_dir, "bar_feed"))


def panel_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per symbol that cause missing, infinite or wrong indicators."""
    return quality.summarize_panel_quality(load(spark, data_dir, "daily_bars"))


PANEL_QUALITY_REPORT_SQL = f"""
WITH {sql.BARS_CTE}
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_bars,
    (SELECT count(*) FROM daily_bars d WHERE d.symbol = bars.symbol) - count(*) AS n_repeats,
    count(*) FILTER ({sql.format_each("{} IS NULL", [*PRICES, "volume"], " OR ")}) AS n_missing,
    count(*) FILTER (volume = 0) AS n_zero_volume,
    count(*) FILTER ({sql.format_each("{} <= 0", PRICES, " OR ")}) AS n_bad_price,
    count(*) FILTER (high_price < low_price OR open_price > high_price OR close_price > high_price
        OR open_price < low_price OR close_price < low_price) AS n_bad_range,
    count(*) FILTER (trade_date NOT IN (SELECT trade_date FROM bars WHERE {sql.IS_BENCHMARK}))
        AS n_no_benchmark
FROM bars GROUP BY symbol"""


def missing_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's trading sessions, which row-based windows silently span."""
    return quality.find_session_gaps(load(spark, data_dir, "daily_bars"))


MISSING_SESSION_GAPS_SQL = f"""
WITH {sql.BARS_CTE},
sessions AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS session_no
    FROM bars WHERE {sql.IS_BENCHMARK}
), due AS (
    SELECT symbol, sessions.*
    FROM (SELECT symbol, min(trade_date) AS listed, max(trade_date) AS ended FROM bars GROUP BY ALL)
    JOIN sessions ON trade_date BETWEEN listed AND ended
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_sessions
FROM (
    SELECT *, session_no - row_number() OVER {sql.SYMBOL_WINDOW} AS gap
    FROM due ANTI JOIN bars USING (symbol, trade_date))
GROUP BY symbol, gap"""


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 10 bars for each symbol."""
    return quality.get_panel_tail(load(spark, data_dir, "daily_bars"))


RECENT_BARS_SQL = f"""
WITH {sql.BARS_CTE}
SELECT symbol, trade_date,
    (row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) - 1)::INT AS bars_back,
    {sql.VALUE_COLUMNS}
FROM bars QUALIFY bars_back < 10"""
