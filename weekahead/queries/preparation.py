"""Queries that clean, split and scale the weekly feature table for training."""

from pyspark.sql import DataFrame, SparkSession

from weekahead.defaults import BACKTEST_CUTOFF
from weekahead.ml import splits
from weekahead.ml.scaling import standardize
from weekahead.ml.training import feature_array
from weekahead.ml.tuning import N_FOLDS
from weekahead.operators.cleaning import (
    count_dropped_rows,
    select_complete_rows,
    prepare_model_rows,
    select_scorable_rows,
)
from weekahead.queries import sql_parts as sql
from weekahead.schemas import BAR_KEY, CANDIDATE_FEATURES
from weekahead.sources.tables import load


def complete_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with no missing or infinite values, dropping columns that leak future data."""
    return select_complete_rows(load(spark, data_dir, "weekly_features"))


COMPLETE_TRAINING_ROWS_SQL = f"""
WITH {sql.WEEKS_CTE}
SELECT symbol, trade_date, {sql.format_each("{}", CANDIDATE_FEATURES)}, label
FROM weeks WHERE {sql.FEATURES_ARE_FINITE} AND NOT ({sql.OUTCOME_IS_MISSING})"""


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped row counts by reason, and the remaining class balance, for each Friday."""
    return count_dropped_rows(load(spark, data_dir, "weekly_features"))


DROPPED_ROWS_REPORT_SQL = f"""
WITH {sql.WEEKS_CTE}
SELECT trade_date, count(*) AS n_rows, count(*) FILTER (fate = 'infinite') AS n_infinite,
    count(*) FILTER (fate = 'missing') AS n_missing_feature,
    count(*) FILTER (fate = 'unknown') AS n_unknown_outcome,
    count(*) FILTER (fate = 'complete') AS n_complete,
    avg((label = 1)::INT) FILTER (fate = 'complete') AS positive_share
FROM (
    SELECT *, CASE WHEN {sql.format_each("isinf({})", CANDIDATE_FEATURES, " OR ")} THEN 'infinite'
        WHEN NOT coalesce({sql.FEATURES_ARE_FINITE}, false) THEN 'missing'
        WHEN {sql.OUTCOME_IS_MISSING} THEN 'unknown' ELSE 'complete' END AS fate
    FROM weeks)
GROUP BY trade_date"""


def temporal_split_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature vectors and labels with a chronological train/test split."""
    return select_scorable_rows(load(spark, data_dir, "weekly_features")).select(
        *BAR_KEY,
        splits.split_name(splits.in_test_period(BACKTEST_CUTOFF)),
        feature_array(CANDIDATE_FEATURES).alias("features"),
        "label",
    )


TEMPORAL_SPLIT_MATRIX_SQL = f"""
WITH {sql.WEEKS_CTE}
SELECT symbol, trade_date, {sql.SPLIT_NAME} AS split_name,
    [{sql.format_each("{}::DOUBLE", CANDIDATE_FEATURES)}] AS features, coalesce(label, 0) AS label
FROM weeks WHERE {sql.FEATURES_ARE_FINITE}"""


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reproducible 80/20 split of complete rows used for feature and model selection."""
    split_col = splits.split_name(splits.in_random_holdout(splits.SELECTION_SEED))
    return select_complete_rows(load(spark, data_dir, "weekly_features")).select(
        *BAR_KEY, "label", split_col
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to five stratified cross-validation folds without shuffling."""
    rows = prepare_model_rows(load(spark, data_dir, "weekly_features")).select(
        *BAR_KEY, "label"
    )
    return splits.with_stratified_folds(rows, N_FOLDS)


STRATIFIED_FOLDS_SQL = f"""
WITH {sql.WEEKS_CTE}
SELECT *, (ntile(5) OVER (PARTITION BY label ORDER BY symbol, trade_date) - 1)::INT AS fold
FROM (
    SELECT symbol, trade_date, if(label = 1, 1, 0) AS label
    FROM weeks WHERE {sql.FEATURES_ARE_FINITE})"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all features using statistics from the training set only."""
    rows = select_scorable_rows(load(spark, data_dir, "weekly_features"))
    is_test = splits.in_test_period(BACKTEST_CUTOFF)
    scaled = standardize(rows, rows.filter(~is_test), CANDIDATE_FEATURES)
    return scaled.select(*BAR_KEY, splits.split_name(is_test), *CANDIDATE_FEATURES)


_STANDARDIZED_SQL = """
    ({0} - (SELECT avg({0}) FROM train))
        / (SELECT if(min({0}) = max({0}), 1, stddev_pop({0})) FROM train) AS {0}"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {sql.WEEKS_CTE},
used AS (SELECT *, {sql.SPLIT_NAME} AS split_name FROM weeks WHERE {sql.FEATURES_ARE_FINITE}),
train AS MATERIALIZED (SELECT * FROM used WHERE split_name = 'train')
SELECT symbol, trade_date, split_name, {sql.format_each(_STANDARDIZED_SQL, CANDIDATE_FEATURES)}
FROM used"""
