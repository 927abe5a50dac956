"""Queries that train, compare and tune models, and run the backtest and scoring jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weekahead.defaults import BACKTEST_CUTOFF
from weekahead.functions.dates import last_friday
from weekahead.ml import experiments, presets, selection, tuning
from weekahead.ml.splits import in_test_period, split
from weekahead.ml.svm import KernelSvm
from weekahead.ml.training import Classifier, Model, TrainingSet
from weekahead.operators.cleaning import prepare_model_rows
from weekahead.operators.screen import SCREEN_SCOPES
from weekahead.plans.backtest import backtest_panel, run_backtest
from weekahead.plans.routine import run_week
from weekahead.plans.scoring import score_week
from weekahead.plans.study import run_study, tune_settings
from weekahead.queries import RUN_DATE
from weekahead.schemas import BAR_KEY, CANDIDATE_FEATURES
from weekahead.session import run_concurrently
from weekahead.sources.storage import new_scratch_path
from weekahead.sources.tables import load, table_path


def _fit_before_cutoff(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier,
    cutoff: date = BACKTEST_CUTOFF,
) -> tuple[Model, DataFrame]:
    """Fit on all candidate features before the cutoff and return the model and the test set."""
    rows = prepare_model_rows(load(spark, data_dir, "weekly_features"))
    train, test = split(rows, in_test_period(cutoff))
    return classifier.fit(TrainingSet.of(train, CANDIDATE_FEATURES)), test


def _score_test_period(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier,
    output: str = "predicted",
) -> DataFrame:
    model, test = _fit_before_cutoff(spark, data_dir, classifier)
    return model.score(test, output).select(*BAR_KEY, "label", output)


def logistic_l2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-period probabilities with the baseline logistic regression."""
    return _score_test_period(spark, data_dir, presets.BASELINE_CLASSIFIERS["logistic"])


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-period probabilities with an unpruned decision tree, the simplest baseline."""
    return _score_test_period(spark, data_dir, presets.BASELINE_CLASSIFIERS["tree"])


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-period probabilities with a 100-tree random forest."""
    return _score_test_period(spark, data_dir, presets.BASELINE_CLASSIFIERS["forest"])


def gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-period probabilities with the deployed gradient-boosted trees."""
    return _score_test_period(spark, data_dir, presets.DEPLOYED_CLASSIFIERS["boosting"])


def kernel_svm_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel SVM's signed margins for the test period."""
    return _score_test_period(spark, data_dir, KernelSvm(), "margin")


def calibrated_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's SVM margin and calibrated probability for the test period."""
    model, test = _fit_before_cutoff(
        spark, data_dir, presets.BASELINE_CLASSIFIERS["svm"]
    )
    scored = model.score_in_detail(test)
    return scored.select(*BAR_KEY, "label", "margins", "probabilities", "predicted")


def soft_vote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test-period probabilities from the backtest ensemble and each of its base models."""
    model, test = _fit_before_cutoff(spark, data_dir, presets.BASELINE_ENSEMBLE)
    scored = model.score_in_detail(test)
    return scored.select(
        *BAR_KEY, "label", "p_logistic", "p_svm", "p_boosting", "predicted"
    )


def logistic_l1_coefficients(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the deployed L1 logistic regression's coefficients, flagging those that are zero."""
    model, _ = _fit_before_cutoff(
        spark, data_dir, presets.DEPLOYED_CLASSIFIERS["logistic"], last_friday(run_date)
    )
    return model.terms(spark).selectExpr(
        "term", "coefficient", "coefficient = 0 AS is_zero"
    )


def forest_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 27 candidate features by random forest importance and flag the 23 selected."""
    train, _ = selection.selection_split(load(spark, data_dir, "weekly_features"))
    return selection.importance_table(spark, selection.feature_importances(train))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ROC AUC of five classifier types on the same random holdout set."""
    train, test = selection.selection_split(load(spark, data_dir, "weekly_features"))
    features = selection.top_features(selection.feature_importances(train))
    return selection.compare_models(train.using(features), test)


def _load_tuning_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    weekly_features = load(spark, data_dir, "weekly_features")
    return tuning.tuning_set(
        weekly_features, selection.select_features(weekly_features)
    )


def tune_logistic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC for each logistic regression penalty and C value."""
    search = tuning.search_logistic(_load_tuning_set(spark, data_dir))
    return search.table(spark, ["penalty", "c_value"])


def tune_boosting_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC for 20 boosting configurations sampled from 1,296."""
    search = tuning.search_boosting(_load_tuning_set(spark, data_dir))
    return search.table(spark, list(presets.BOOSTING_GRID))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate weekly retraining: score each test Friday with a model fitted on earlier weeks."""
    return experiments.walk_forward(load(spark, data_dir, "weekly_features"))


def screen_placement_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare applying the screen before training, after scoring and not at all."""
    return experiments.compare_screen_placements(
        load(spark, data_dir, "weekly_features")
    )


def backtest_weekly_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest job and return the ensemble's pick for each Friday from the cutoff on."""
    features_path = table_path(data_dir, "weekly_features")
    return run_backtest(spark, features_path, new_scratch_path(spark, "backtest"))


def score_latest_week(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the scoring job to rank the latest Friday's symbols with the deployed ensemble."""
    features_path = table_path(data_dir, "weekly_features")
    return score_week(
        spark, features_path, new_scratch_path(spark, "scoring"), run_date=run_date
    )


def backtest_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest from daily bars, applying the screen both in hindsight and point-in-time."""
    panel_path = table_path(data_dir, "daily_bars")
    output_dir = new_scratch_path(spark, "backtest")
    hindsight, point_in_time = run_concurrently(
        spark,
        lambda scope: backtest_panel(spark, panel_path, output_dir, scope=scope),
        SCREEN_SCOPES,
        len(SCREEN_SCOPES),
    )
    return hindsight.union(point_in_time)


def model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature importances, model comparison, both hyperparameter searches and backtest."""
    features_path = table_path(data_dir, "weekly_features")
    return run_study(spark, features_path, new_scratch_path(spark, "study"))


def deploy_tuned_settings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Tune and save hyperparameters, then use them in the ensemble to rank the latest Friday."""
    features_path = table_path(data_dir, "weekly_features")
    output_dir = new_scratch_path(spark, "tuned")
    settings = tune_settings(spark, features_path, output_dir)
    ranking = score_week(
        spark, features_path, output_dir, run_date=run_date, settings_dir=output_dir
    )
    value_field_pairs = zip(settings.first(), settings.schema)
    return ranking.select(
        *BAR_KEY,
        *(
            lit(value).cast(field.dataType).alias(field.name)
            for value, field in value_field_pairs
        ),
        *("p_logistic", "p_svm", "p_boosting", "predicted", "rank_no"),
    )


def weekly_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full pipeline, from index snapshots and raw quotes to next week's ranking."""
    snapshots_path = table_path(data_dir, "index_snapshots")
    feed_path = table_path(data_dir, "bar_feed")
    ranking = run_week(
        spark,
        snapshots_path,
        feed_path,
        new_scratch_path(spark, "run"),
        run_date=run_date,
    )
    return ranking.select(
        *BAR_KEY, "close_price", "outperform_5", "predicted", "rank_no"
    )
