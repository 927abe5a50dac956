"""Shared DuckDB SQL fragments used to build the SQL version of each query."""

from collections.abc import Iterable

from weekahead.defaults import BACKTEST_CUTOFF, BENCHMARK
from weekahead.queries import RUN_DATE
from weekahead.schemas import BAR_VALUES, CANDIDATE_FEATURES, OUTCOMES


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format the template with each name and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division where nonzero/0 is signed infinity and 0/0 is null."""
    return f"""CASE WHEN ({denominator}) <> 0 THEN ({numerator}) / ({denominator})
        WHEN ({denominator}) = 0 AND ({numerator}) <> 0 THEN sign({numerator}) * 'inf'::DOUBLE END"""


def percent_change(start: str, end: str) -> str:
    """Return SQL for the percent change from ``start`` to ``end``."""
    return divide(f"100 * ({end} - {start})", start)


def trailing_window(n_bars: int) -> str:
    """Return a window spec over a symbol's last ``n_bars`` bars, including the current row."""
    return f"(PARTITION BY symbol ORDER BY trade_date ROWS {n_bars - 1} PRECEDING)"


SYMBOL_WINDOW = "(PARTITION BY symbol ORDER BY trade_date)"
IS_BENCHMARK = f"symbol = '{BENCHMARK}'"
VALUE_COLUMNS = format_each("{}", BAR_VALUES)
FINITE_VALUE_COLUMNS = format_each(
    "CASE WHEN isfinite({0}) THEN {0} END AS {0}", BAR_VALUES
)

STORED_BARS = (
    f"SELECT DISTINCT symbol, trade_date, {FINITE_VALUE_COLUMNS} FROM daily_bars"
)
BARS_CTE = f"bars AS ({STORED_BARS})"


def parse_date(expr: str) -> str:
    """Return SQL that parses a string's leading ISO date, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' THEN try_cast(left({expr}, 10) AS DATE) END"""


DELIVERIES = f"SELECT DISTINCT *, {parse_date('bar_time')} AS trade_date FROM bar_feed"
FEED_BARS = f"""
SELECT symbol, trade_date, {FINITE_VALUE_COLUMNS}, feed_id, fetched_at
FROM ({DELIVERIES}) WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, feed_id DESC) = 1"""
MERGED_BARS = f"""
SELECT symbol, trade_date, {VALUE_COLUMNS} FROM ({FEED_BARS})
UNION ALL
SELECT s.* FROM ({STORED_BARS}) s ANTI JOIN ({FEED_BARS}) f USING (symbol, trade_date)"""

# One row per snapshot and member symbol. `lapses` is the snapshot's exclusive end date.
MEMBERS_CTE = """
snapshots AS (
    SELECT *, lead(snapshot_date) OVER later AS lapses, row_number() OVER later AS snapshot_no
    FROM (SELECT DISTINCT * FROM index_snapshots)
    WINDOW later AS (PARTITION BY index_id ORDER BY snapshot_date)
), named AS (
    SELECT DISTINCT * FROM (
        SELECT * EXCLUDE (tickers), unnest(string_split(tickers, ',')) AS symbol FROM snapshots)
    WHERE symbol <> ''
)"""


def is_effective_on(date_expr: str) -> str:
    """Return a predicate for ``snapshots`` or ``named`` rows effective on the given date."""
    return f"snapshot_date <= {date_expr} AND (lapses IS NULL OR lapses > {date_expr})"


RUN_DATE_LITERAL = f"DATE '{RUN_DATE}'"
UNIVERSE_CTE = f"""{MEMBERS_CTE},
wanted AS (SELECT symbol FROM named WHERE {is_effective_on(RUN_DATE_LITERAL)} UNION SELECT '{BENCHMARK}')"""

WEEKS_CTE = "weeks AS (SELECT DISTINCT * FROM weekly_features)"
FEATURES_ARE_FINITE = format_each("isfinite({})", CANDIDATE_FEATURES, " AND ")
OUTCOME_IS_MISSING = format_each("coalesce(isnan({}), true)", OUTCOMES, " OR ")
OUTCOME_IS_KNOWN = (
    "isfinite(fwd_pct_change) AND isfinite(bench_fwd_pct_change) AND label IN (0, 1)"
)
SPLIT_NAME = (
    f"CASE WHEN trade_date < DATE '{BACKTEST_CUTOFF}' THEN 'train' ELSE 'test' END"
)

SCORES_CTE = (
    "scores AS (SELECT DISTINCT * FROM backtest_scores WHERE isfinite(predicted))"
)
LATEST_RUNS_CTE = """
runs AS (
    SELECT DISTINCT symbol, trade_date, scored_at,
        CASE WHEN isfinite(predicted) THEN predicted END AS predicted
    FROM weekly_forecasts QUALIFY scored_at = max(scored_at) OVER (PARTITION BY trade_date)
)"""


def auc_by(group_by: str, score_col: str, source: str) -> str:
    """Return SQL for class counts and rank-sum ROC AUC per group, ignoring null scores."""
    return f"""
SELECT {group_by},
    count(*) FILTER (class = 1) AS n_positive, count(*) FILTER (class = 0) AS n_negative,
    (sum(midrank) FILTER (class = 1) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {group_by}, class IS NULL ORDER BY {score_col})
        + (count(class) OVER (PARTITION BY {group_by}, {score_col}) - 1) / 2 AS midrank
    FROM (SELECT *, CASE WHEN label IN (0, 1) AND {score_col} IS NOT NULL THEN label END AS class
          FROM {source}))
GROUP BY {group_by}"""
