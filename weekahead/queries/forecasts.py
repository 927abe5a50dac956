"""Queries that publish, audit and evaluate the live weekly scoring runs."""

from pyspark.sql import DataFrame, SparkSession

from weekahead.defaults import BENCHMARK
from weekahead.operators import picks
from weekahead.operators.rows import clean_bars
from weekahead.plans.publish import publish_rankings
from weekahead.queries import sql_parts as sql
from weekahead.sources.storage import new_scratch_path
from weekahead.sources.tables import load, table_path


def publish_weekly_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ranking from each Friday's latest run and read the output back."""
    forecasts_path = table_path(data_dir, "weekly_forecasts")
    return publish_rankings(spark, forecasts_path, new_scratch_path(spark, "rankings"))


PUBLISH_WEEKLY_RANKINGS_SQL = f"""
WITH {sql.LATEST_RUNS_CTE}
SELECT trade_date, symbol, predicted, scored_at,
    row_number() OVER (PARTITION BY trade_date ORDER BY predicted DESC NULLS LAST, symbol)
        AS rank_no
FROM runs"""


def scoring_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scoring run's symbol count, delay and whether it is the latest for its date."""
    return picks.audit_scoring_runs(load(spark, data_dir, "weekly_forecasts"))


SCORING_RUN_AUDIT_SQL = """
SELECT trade_date, scored_at, count(*) AS n_symbols, count(score) AS n_scored,
    max(score) - avg(score) AS lead_over_mean,
    floor((run_day - ((isodow(run_day) + 2) % 7)::INT - trade_date) / 7)::BIGINT AS weeks_late,
    scored_at = max(scored_at) OVER (PARTITION BY trade_date) AS is_current
FROM (
    SELECT DISTINCT *, if(isfinite(predicted), predicted, NULL) AS score,
        make_timestamp(epoch_us(scored_at))::DATE AS run_day
    FROM weekly_forecasts)
GROUP BY trade_date, scored_at, run_day"""


def settle_forecast_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each week's live pick as won, lost or unknown based on the subsequent bars."""
    top_picks = picks.select_top_picks(
        picks.get_latest_runs(load(spark, data_dir, "weekly_forecasts"))
    )
    bars = clean_bars(load(spark, data_dir, "daily_bars"))
    return picks.with_pick_outcomes(
        top_picks.select("trade_date", "symbol", "predicted"), bars
    )


def _trade_sql(symbol: str) -> str:
    return f"""
SELECT *, {sql.percent_change("next_open", "exit_close")} AS fwd_pct_change
FROM (
    SELECT best.*, first(open_price ORDER BY bars.trade_date) AS next_open,
        min(bars.trade_date) FILTER (isodow(bars.trade_date) = 5) AS exit_date,
        first(close_price ORDER BY bars.trade_date) FILTER (isodow(bars.trade_date) = 5)
            AS exit_close
    FROM best LEFT JOIN bars ON bars.symbol = {symbol} AND bars.trade_date > best.trade_date
    GROUP BY ALL)"""


SETTLE_FORECAST_PICKS_SQL = f"""
WITH {sql.BARS_CTE}, {sql.LATEST_RUNS_CTE},
best AS (
    SELECT trade_date, symbol, predicted FROM runs
    QUALIFY predicted = max(predicted) OVER (PARTITION BY trade_date)
)
SELECT own.* EXCLUDE (exit_close), bench.fwd_pct_change AS bench_fwd_pct_change,
    CASE WHEN own.fwd_pct_change > bench.fwd_pct_change THEN 'won'
        WHEN own.fwd_pct_change <= bench.fwd_pct_change THEN 'lost' ELSE 'unknown' END AS outcome
FROM ({_trade_sql("best.symbol")}) own
JOIN ({_trade_sql(repr(BENCHMARK))}) bench USING (trade_date, symbol)"""


def live_pick_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strategy's win and loss counts per Friday and its cumulative win rate."""
    return picks.compute_cumulative_win_rate(settle_forecast_picks(spark, data_dir))


LIVE_PICK_RECORD_SQL = f"""
SELECT *, avg(n_won / nullif(n_won + n_lost, 0)) OVER (ORDER BY trade_date) AS win_rate_to_date
FROM (
    SELECT trade_date, count(*) FILTER (outcome = 'won') AS n_won,
        count(*) FILTER (outcome = 'lost') AS n_lost,
        count(*) FILTER (outcome = 'unknown') AS n_unknown
    FROM ({SETTLE_FORECAST_PICKS_SQL}) GROUP BY trade_date)"""


def top_pick_per_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring symbol per index and Friday, using point-in-time membership."""
    latest_runs = picks.get_latest_runs(load(spark, data_dir, "weekly_forecasts"))
    return picks.select_top_picks_by_index(
        latest_runs, load(spark, data_dir, "index_snapshots")
    )


TOP_PICK_PER_INDEX_SQL = f"""
WITH {sql.MEMBERS_CTE}, {sql.LATEST_RUNS_CTE}
SELECT index_id, trade_date, symbol, predicted, count(*) OVER contest AS n_candidates
FROM runs JOIN named USING (symbol)
WHERE predicted IS NOT NULL AND {sql.is_effective_on("trade_date")}
WINDOW contest AS (PARTITION BY index_id, trade_date)
QUALIFY predicted = max(predicted) OVER contest"""
