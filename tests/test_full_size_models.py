"""Tests for the random forest and gradient boosting queries, using their production models.

Only the boosting hyperparameter search is scaled down: its 100 fits take many minutes at full
size, so it uses a grid of tiny trees by default and the full grid with ``-m slow``. The deployed
boosting model is tested on a synthetic table by default, and on the sample data with ``-m slow``.
"""

from datetime import date, timedelta

import numpy as np
import pytest
from pytest import approx

from tests.support import to_sorted_pandas, pairwise_auc, get_sample_data_dir, save
from weekahead.defaults import BACKTEST_CUTOFF, BENCHMARK
from weekahead.ml.logistic import Logistic
from weekahead.ml.presets import BASELINE_CLASSIFIERS, BOOSTING_GRID, LOGISTIC_GRID
from weekahead.ml.training import TrainingSet
from weekahead.operators.cleaning import prepare_model_rows, select_scorable_rows
from weekahead.plans.weekly_table import weekly_features
from weekahead.queries import ingest, models, preparation
from weekahead.schemas import BAR_KEY, CANDIDATE_FEATURES, WEEKLY_FEATURES
from weekahead.sources.tables import load

DATA_DIR = get_sample_data_dir("sf0.01")
LAST_WEEK_FILTER = "trade_date = '2023-10-06'"


@pytest.fixture(
    params=["tiny_trees", pytest.param("real_trees", marks=pytest.mark.slow)]
)
def boosting_grid(request, monkeypatch):
    if request.param == "tiny_trees":
        monkeypatch.setitem(BOOSTING_GRID, "n_trees", (1, 2))
        monkeypatch.setitem(BOOSTING_GRID, "max_depth", (1, 2))


@pytest.fixture(scope="module")
def planted_data(tmp_path_factory) -> str:
    """Write a synthetic weekly table labelled 1 where ``roc_10`` > 0 and return its directory."""
    rng = np.random.default_rng(0)
    data_dir = tmp_path_factory.mktemp("planted")
    records = [
        {
            **{name: int(rng.integers(1, 4)) for name in WEEKLY_FEATURES.names},
            "symbol": f"S{symbol_index:02d}",
            "trade_date": date(2023, 10, 6) - timedelta(weeks=weeks_ago),
            "roc_10": (symbol_index + weeks_ago) % 2 - 0.5,
            "label": (symbol_index + weeks_ago) % 2,
        }
        for symbol_index in range(10)
        for weeks_ago in range(40)
    ]
    save(data_dir / "weekly_features.parquet", records, WEEKLY_FEATURES)
    return str(data_dir)


def test_deployed_boosting_and_voting_models_learn_synthetic_signal(
    spark, planted_data
):
    scores = to_sorted_pandas(
        models.gradient_boosting_scores(spark, planted_data), *BAR_KEY
    )
    assert scores["predicted"].between(0, 1, inclusive="neither").all()
    assert len(scores) == 160 and (scores["predicted"].round() == scores["label"]).all()
    ranking = to_sorted_pandas(models.score_latest_week(spark, planted_data), "rank_no")
    assert (
        ranking["label"].tolist()
        == ranking["predicted"].round().tolist()
        == [1] * 5 + [0] * 5
    )


@pytest.mark.parametrize(
    "query",
    [
        models.random_forest_scores,
        pytest.param(models.gradient_boosting_scores, marks=pytest.mark.slow),
    ],
)
def test_tree_ensembles_meet_minimum_out_of_time_auc(spark, query):
    scores = to_sorted_pandas(query(spark, DATA_DIR), *BAR_KEY)
    assert scores["predicted"].between(0, 1, inclusive="neither").all()
    assert pairwise_auc(scores["label"], scores["predicted"]) >= 0.6


def test_soft_vote_averages_distinct_base_model_scores(spark):
    scores = to_sorted_pandas(models.soft_vote_scores(spark, DATA_DIR), *BAR_KEY)
    base_scores = scores[["p_logistic", "p_svm", "p_boosting"]]
    assert scores["predicted"].to_numpy() == approx(base_scores.mean(axis=1).to_numpy())
    assert not base_scores.T.duplicated().any()
    assert all(
        pairwise_auc(scores["label"], scores[name]) >= 0.6
        for name in [*base_scores, "predicted"]
    )


def test_compare_classifiers_uses_one_split_of_all_complete_rows(spark):
    comparison = to_sorted_pandas(
        models.compare_classifiers(spark, DATA_DIR), "roc_auc"
    )
    n_rows = preparation.complete_training_rows(spark, DATA_DIR).count()
    assert set(comparison["model"]) == set(BASELINE_CLASSIFIERS)
    assert set(comparison["n_train"] + comparison["n_test"]) == {n_rows}
    assert comparison["model"][0] == "tree" and (comparison["roc_auc"][1:] >= 0.6).all()


def assert_one_best_trial(trials_df, param_names, n_trials):
    trials = to_sorted_pandas(trials_df, "mean_auc")
    assert len(trials) == len(trials.drop_duplicates(param_names)) == n_trials
    fold_aucs = np.stack(trials["fold_aucs"])
    assert fold_aucs.shape[1] == 5 and trials["mean_auc"].to_numpy() == approx(
        fold_aucs.mean(axis=1)
    )
    (best_auc,) = trials["mean_auc"][trials["is_best"]]
    assert best_auc == trials["mean_auc"].max() >= 0.6


def test_grid_search_flags_one_best_trial(spark):
    assert_one_best_trial(
        models.tune_logistic_grid(spark, DATA_DIR), list(LOGISTIC_GRID), 14
    )


def test_random_search_flags_one_best_trial(spark, boosting_grid):
    assert_one_best_trial(
        models.tune_boosting_random(spark, DATA_DIR), list(BOOSTING_GRID), 20
    )


def test_backtest_win_rate_exceeds_half_for_picks_with_known_outcomes(spark):
    outcomes_df = load(spark, DATA_DIR, "weekly_features").where(
        "NOT isnan(fwd_pct_change)"
    )
    realized_picks_df = models.backtest_weekly_picks(spark, DATA_DIR).join(
        outcomes_df.dropna(subset="fwd_pct_change"), list(BAR_KEY), "left_semi"
    )
    labels = to_sorted_pandas(realized_picks_df, "trade_date")["label"]
    assert len(labels) >= 14 and labels.mean() > 0.5


@pytest.mark.slow
def test_latest_ranking_covers_week_and_correlates_with_logistic_scores(spark):
    ranking = to_sorted_pandas(models.score_latest_week(spark, DATA_DIR), "rank_no")
    logistic_scores = to_sorted_pandas(
        models.walk_forward_backtest(spark, DATA_DIR).where(LAST_WEEK_FILTER), "symbol"
    )
    joined = logistic_scores.merge(ranking, on="symbol")
    assert (
        len(joined) == len(logistic_scores)
        and joined["predicted_x"].corr(joined["predicted_y"]) > 0.5
    )
    assert ranking["predicted"].is_monotonic_decreasing


def test_weekly_run_ranks_every_scorable_symbol_that_passes_screen(spark):
    ranking = to_sorted_pandas(models.weekly_run(spark, DATA_DIR), "rank_no")
    weekly_df = weekly_features(ingest.build_daily_panel(spark, DATA_DIR))
    screened_df = weekly_df.where(f"{LAST_WEEK_FILTER} AND outperform_5 >= 4")
    allowed_symbols, required_symbols = (
        set(to_sorted_pandas(df, "symbol")["symbol"])
        for df in (screened_df, select_scorable_rows(screened_df))
    )
    assert (
        required_symbols
        and required_symbols <= set(ranking["symbol"]) <= allowed_symbols
    )
    assert set(ranking["trade_date"]) == {date(2023, 10, 6)}
    assert ranking["rank_no"].tolist() == list(range(1, len(ranking) + 1))


def test_model_study_selections_generalize_out_of_time(spark, boosting_grid):
    report = to_sorted_pandas(models.model_study(spark, DATA_DIR), "stage")
    selected = report[report["chosen"] & report["metric"].str.endswith("auc")]
    assert selected["stage"].nunique() == 4 and (selected["value"] >= 0.6).all()
    stage_counts = report["stage"].value_counts()
    assert (stage_counts["logistic_tuning"], stage_counts["boosting_tuning"]) == (
        14,
        20,
    )


def test_backtest_from_bars_scores_rows_that_pass_each_screen(spark):
    result = to_sorted_pandas(models.backtest_from_bars(spark, DATA_DIR), *BAR_KEY)
    weekly = to_sorted_pandas(
        weekly_features(load(spark, DATA_DIR, "daily_bars")), *BAR_KEY
    )
    is_laggard = weekly["outperform_5"] <= 3
    latest_laggards = weekly["symbol"][
        is_laggard & (weekly["trade_date"] == weekly["trade_date"].max())
    ]
    for scope, is_excluded in {
        "latest": weekly["symbol"].isin(latest_laggards),
        "each_week": is_laggard,
    }.items():
        screened = weekly[~is_excluded & (weekly["symbol"] != BENCHMARK)].set_index(
            list(BAR_KEY), drop=False
        )
        is_complete = np.isfinite(screened[list(CANDIDATE_FEATURES)]).all(axis=1)
        is_test = screened["trade_date"] >= BACKTEST_CUTOFF
        scored = result[result["screen_scope"] == scope].set_index(list(BAR_KEY))
        assert (
            {*screened.index[is_test & is_complete]}
            <= {*scored.index}
            <= {*screened.index[is_test]}
        )
        assert (
            scored["n_train"]
            .between((~is_test & is_complete).sum(), (~is_test).sum())
            .all()
        )
        assert scored["label"].equals(screened["label"][scored.index])
        max_score = scored.groupby("trade_date")["predicted"].transform("max")
        assert scored["is_pick"].equals(scored["predicted"] == max_score)


def test_tuned_ensemble_is_trained_with_reported_hyperparameters(spark, boosting_grid):
    result = to_sorted_pandas(models.deploy_tuned_settings(spark, DATA_DIR), "symbol")
    reported = result.iloc[0]
    features = list(result["features"][0])
    assert all(
        reported[name] in values
        for name, values in (LOGISTIC_GRID | BOOSTING_GRID).items()
    )
    assert (
        len(features) == 23
        and min(reported["logistic_auc"], reported["boosting_auc"]) >= 0.6
    )
    prepared_df = prepare_model_rows(load(spark, DATA_DIR, "weekly_features"), features)
    training_set = TrainingSet.of(
        prepared_df.where(f"NOT {LAST_WEEK_FILTER}"), features
    )
    expected_df = (
        Logistic(reported["penalty"], reported["c_value"])
        .fit(training_set)
        .score(prepared_df.where(LAST_WEEK_FILTER))
    )
    assert result["p_logistic"].tolist() == approx(
        to_sorted_pandas(expected_df, "symbol")["predicted"].tolist()
    )
    mean_score = result[["p_logistic", "p_svm", "p_boosting"]].mean(axis=1)
    assert result["predicted"].tolist() == approx(mean_score.tolist())
    assert (
        result["rank_no"].tolist() == result["predicted"].rank(ascending=False).tolist()
    )
