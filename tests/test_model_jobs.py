"""Tests for the linear model queries, and for model job outputs using a fast classifier."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when, year
from pytest import approx

from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    to_sorted_pandas,
    pairwise_auc,
    get_sample_data_dir,
)
from weekahead.defaults import BACKTEST_CUTOFF, BENCHMARK
from weekahead.ml import experiments, presets
from weekahead.ml.splits import SELECTION_SEED, in_random_holdout, in_test_period, split
from weekahead.ml.training import TrainingSet
from weekahead.operators.cleaning import prepare_model_rows
from weekahead.plans.routine import run_week
from weekahead.queries import RUN_DATE, models, preparation
from weekahead.schemas import CANDIDATE_FEATURES, FORWARD_RETURNS
from weekahead.sources.tables import load, table_path

DATA_DIR = get_sample_data_dir("sf0.01")
WEEKLY_FEATURES_PATH = table_path(DATA_DIR, "weekly_features")
FAST_CLASSIFIER = presets.DEPLOYED_CLASSIFIERS["logistic"]
FRIDAY = date(2023, 10, 6)


@pytest.fixture(scope="module")
def weekly(spark):
    return load(spark, DATA_DIR, "weekly_features")


def test_random_split_is_uniform_and_independent_of_partitioning(spark):
    split_df = preparation.random_holdout_split(spark, DATA_DIR)
    result = to_sorted_pandas(split_df.withColumn("year", year("trade_date")), "symbol")
    for column in ("label", "year", "symbol"):
        holdout_stats = (
            (result["split_name"] == "test")
            .groupby(result[column])
            .agg(["mean", "size"])
        )
        assert (
            abs(holdout_stats["mean"] - 0.2) <= 2.5 / np.sqrt(holdout_stats["size"])
        ).all()
    repartitioned_holdout_df = split_df.repartition(3).where(
        in_random_holdout(SELECTION_SEED)
    )
    assert_same_rows(repartitioned_holdout_df, split_df.where("split_name = 'test'"))


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [
        (models.logistic_l2_scores, 0.65),
        (models.kernel_svm_margins, 0.65),
        (models.calibrated_svm_scores, 0.65),
        (models.decision_tree_scores, 0.5),
    ],
)
def test_models_exceed_minimum_out_of_time_auc(spark, weekly, query, least_auc):
    scores = to_sorted_pandas(query(spark, DATA_DIR), "symbol")
    assert (
        len(scores)
        == prepare_model_rows(weekly).where(in_test_period(BACKTEST_CUTOFF)).count()
    )
    assert pairwise_auc(scores["label"], scores.iloc[:, -1]) > least_auc


def test_feature_selection_ranks_best_univariate_feature_in_top_five(spark):
    ranking = to_sorted_pandas(
        models.forest_feature_selection(spark, DATA_DIR), "rank_no"
    )
    assert sorted(ranking["feature"]) == sorted(CANDIDATE_FEATURES)
    assert ranking["importance"].is_monotonic_decreasing
    assert ranking["importance"].sum() == approx(1)
    assert ranking["selected"].tolist() == [True] * 23 + [False] * 4
    training_rows = to_sorted_pandas(
        preparation.complete_training_rows(spark, DATA_DIR), "symbol"
    )
    auc_by_feature = {
        name: pairwise_auc(training_rows["label"], training_rows[name])
        for name in CANDIDATE_FEATURES
    }
    best_feature = max(auc_by_feature, key=lambda name: abs(auc_by_feature[name] - 0.5))
    assert best_feature in ranking["feature"][:5].tolist()


def test_l1_logistic_regression_zeroes_some_coefficients(spark):
    terms = to_sorted_pandas(models.logistic_l1_coefficients(spark, DATA_DIR), "term")
    assert terms["term"].tolist() == sorted([*CANDIDATE_FEATURES, "intercept"])
    assert (
        terms["is_zero"].equals(terms["coefficient"] == 0)
        and 5 < terms["is_zero"].sum() < 25
    )


def test_walk_forward_matches_standalone_fit_without_future_rows(spark, awkward_data):
    weekly_df = load(spark, awkward_data, "weekly_features")
    test_date = date(2023, 8, 4)
    backtest_df = experiments.walk_forward(weekly_df).where(
        col("trade_date") == test_date
    )
    train_df, test_df = split(
        prepare_model_rows(weekly_df).where(col("trade_date") <= test_date),
        in_test_period(test_date),
    )
    expected = to_sorted_pandas(
        FAST_CLASSIFIER.fit(TrainingSet.of(train_df, CANDIDATE_FEATURES)).score(
            test_df
        ),
        "symbol",
    )
    result = to_sorted_pandas(backtest_df, "symbol")
    assert set(result["n_train"]) == {train_df.count()}
    assert result["predicted"].to_numpy() == approx(expected["predicted"].to_numpy())
    assert result["is_pick"].equals(result["predicted"] == result["predicted"].max())


def test_walk_forward_skips_weeks_until_training_data_has_both_classes(weekly):
    first_label_date = date(2023, 9, 22)
    masked_labels_df = weekly.withColumn(
        "label", when(in_test_period(first_label_date), col("label"))
    )
    scored_dates = {
        row.trade_date for row in experiments.walk_forward(masked_labels_df).collect()
    }
    assert scored_dates == {date(2023, 9, 29), FRIDAY}
    assert experiments.walk_forward(weekly.withColumn("label", lit(0))).isEmpty()


def test_screening_before_training_matches_fit_on_screened_rows(spark, weekly):
    results_by_variant = {
        row.variant: row
        for row in models.screen_placement_study(spark, DATA_DIR).collect()
    }
    screened_df = prepare_model_rows(weekly).where("outperform_5 > 3")
    train_df, test_df = split(screened_df, in_test_period(BACKTEST_CUTOFF))
    model = presets.BASELINE_CLASSIFIERS["logistic"].fit(
        TrainingSet.of(train_df, CANDIDATE_FEATURES)
    )
    scored = to_sorted_pandas(model.score(test_df), "symbol")
    scored = scored[np.isfinite(scored[list(FORWARD_RETURNS)]).all(axis=1)]
    picks = scored.loc[scored.groupby("trade_date")["predicted"].idxmax()]
    auc = pairwise_auc(scored["label"], scored["predicted"])
    expected = (train_df.count(), len(scored), auc, len(picks), picks["label"].sum())
    assert tuple(results_by_variant["before"])[1:] == approx(expected)
    assert (
        results_by_variant["after"].n_test
        == results_by_variant["before"].n_test
        < results_by_variant["none"].n_test
    )
    assert (
        results_by_variant["after"].n_train
        == results_by_variant["none"].n_train
        > results_by_variant["before"].n_train
    )


def test_run_week_resumes_from_partially_written_stage(spark, tmp_path):
    paths = [
        table_path(DATA_DIR, "index_snapshots"),
        table_path(DATA_DIR, "bar_feed"),
        str(tmp_path),
    ]
    first_result = run_week(
        spark, *paths, run_date=RUN_DATE, classifier=FAST_CLASSIFIER
    ).toArrow()
    assert len(first_result) > 0 and min(first_result["outperform_5"].to_pylist()) >= 4
    assert BENCHMARK not in first_result["symbol"].to_pylist()

    (run_dir,) = (tmp_path / "runs").iterdir()
    panel_mtimes = get_file_mtimes(run_dir / "daily_bars.parquet")
    for stage in ("weekly_features.parquet", "ranking.parquet"):
        (run_dir / stage / "_SUCCESS").unlink()
        # Simulate a truncated Parquet file.
        min(get_file_mtimes(run_dir / stage)).write_bytes(b"PAR1")
    assert_same_rows(
        run_week(spark, *paths, run_date=RUN_DATE, classifier=FAST_CLASSIFIER),
        first_result,
    )
    assert get_file_mtimes(run_dir / "daily_bars.parquet") == panel_mtimes
