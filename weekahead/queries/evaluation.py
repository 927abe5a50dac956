"""Evaluation queries for the stored backtest scores."""

from pyspark.sql import DataFrame, SparkSession

from weekahead.ml.presets import VOTE_MEMBERS
from weekahead.operators import metrics, picks
from weekahead.operators.isotonic import fit_isotonic, with_calibrated_score
from weekahead.operators.sketches import estimate_weekly_auc
from weekahead.queries import sql_parts as sql
from weekahead.schemas import BAR_KEY
from weekahead.sources.tables import load


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return picks.clean_scores(load(spark, data_dir, "backtest_scores"))


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return metrics.roc_auc(_load_scores(spark, data_dir), ["model"])


ROC_AUC_BY_MODEL_SQL = (
    f"WITH {sql.SCORES_CTE} {sql.auc_by('model', 'predicted', 'scores')}"
)


def approx_weekly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative ROC AUC per model to detect performance degradation."""
    return estimate_weekly_auc(_load_scores(spark, data_dir))


def top_pick_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring symbol for each model and Friday, including ties."""
    top_picks = picks.select_top_picks(_load_scores(spark, data_dir), ["model"])
    columns = ["model", "trade_date", "symbol", "predicted", "label", "n_scored"]
    return picks.with_tie_count(top_picks.select(columns), ["model"])


TOP_PICK_PER_WEEK_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT model, trade_date, symbol, predicted, label, count(*) OVER friday AS n_scored,
    count(*) OVER (PARTITION BY model, trade_date, predicted) AS n_tied
FROM scores WINDOW friday AS (PARTITION BY model, trade_date)
QUALIFY predicted = max(predicted) OVER friday"""


def pick_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate of each model's weekly top 1, 3, 5 and 10 picks."""
    return picks.compute_win_rates(_load_scores(spark, data_dir))


PICK_WIN_RATES_SQL = f"""
WITH {sql.SCORES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model, trade_date ORDER BY predicted DESC) AS place
    FROM scores
)
SELECT model, top_k, count(DISTINCT trade_date) FILTER (label IS NOT NULL) AS n_weeks,
    count(label) AS n_picks, count(*) FILTER (label = 1) AS n_wins,
    count(*) FILTER (label IS NULL) AS n_pending, n_wins / nullif(n_picks, 0) AS win_rate
FROM (SELECT *, unnest([1, 3, 5, 10]) AS top_k FROM ranked)
WHERE place <= top_k GROUP BY model, top_k"""


def pick_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compounded returns of each model's picks and of the benchmark."""
    return picks.compute_equity_curve(_load_scores(spark, data_dir))


PICK_EQUITY_CURVE_SQL = f"""
WITH {sql.SCORES_CTE},
best AS (
    SELECT * FROM scores QUALIFY predicted = max(predicted) OVER (PARTITION BY model, trade_date)
)
SELECT *, product(1 + pick_pct / 100) OVER so_far AS pick_growth,
    product(1 + bench_pct / 100) OVER so_far AS bench_growth
FROM (
    SELECT model, trade_date, count(*) AS n_picks, avg(fwd_pct_change) AS pick_pct,
        avg(bench_fwd_pct_change) AS bench_pct
    FROM best WHERE isfinite(fwd_pct_change) AND isfinite(bench_fwd_pct_change) GROUP BY ALL)
WINDOW so_far AS (PARTITION BY model ORDER BY trade_date)"""


def vote_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each Friday's symbols by soft voting over three models' stored scores."""
    scores = load(spark, data_dir, "backtest_scores")
    return picks.rank_by_score(picks.compute_ensemble_scores(scores, VOTE_MEMBERS))


VOTE_STORED_SCORES_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY predicted DESC, symbol) AS rank_no
FROM (
    SELECT symbol, trade_date, l.predicted AS p_logistic, s.predicted AS p_svm,
        b.predicted AS p_boosting, (l.predicted + s.predicted + b.predicted) / 3 AS predicted
    FROM scores l JOIN scores s USING (symbol, trade_date) JOIN scores b USING (symbol, trade_date)
    WHERE l.model = 'logistic' AND s.model = 'svm' AND b.model = 'boosting')"""


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores with an isotonic regression fitted on its labeled rows."""
    scores = _load_scores(spark, data_dir)
    calibration_maps = fit_isotonic(scores, ["model"])
    return with_calibrated_score(
        scores.select(*BAR_KEY, "model", "predicted"), calibration_maps, ["model"]
    )


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed win rates by model and probability bin."""
    return metrics.calibration_bands(_load_scores(spark, data_dir), ["model"])


CALIBRATION_REPORT_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT model, least(greatest(floor(10 * predicted), 0), 9)::INT AS band, count(*) AS n_rows,
    avg(predicted) AS mean_predicted, avg(label) AS win_rate, avg((predicted - label) ** 2) AS brier
FROM scores WHERE label IN (0, 1) GROUP BY ALL"""
