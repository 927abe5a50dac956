"""Out-of-time experiments on the strategy: walk-forward retraining and screen placement."""

import sys
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, greatest, lit, when

from weekahead.defaults import BACKTEST_CUTOFF, SCREEN_THRESHOLD
from weekahead.functions.numeric import all_finite
from weekahead.ml.logistic import Logistic, fit_logistic_models, score_by_key
from weekahead.ml.presets import BASELINE_CLASSIFIERS, DEPLOYED_CLASSIFIERS
from weekahead.ml.scaling import Moments, compute_moments_by_group
from weekahead.ml.splits import in_test_period, split
from weekahead.ml.training import TrainingSet
from weekahead.operators.cleaning import prepare_model_rows
from weekahead.operators.metrics import roc_auc
from weekahead.operators.picks import with_best_score
from weekahead.operators.screen import apply_screen
from weekahead.schemas import BAR_KEY, CANDIDATE_FEATURES, FORWARD_RETURNS
from weekahead.sources.storage import materialize
from weekahead.sources.tables import create_small_df

_WALK_FORWARD_SCHEMA = "symbol string, trade_date date, n_train bigint, label int, predicted double, is_pick boolean"
_PASSING, _LAGGING = 0, 1


def walk_forward(
    weekly_df: DataFrame,
    start_date: date = BACKTEST_CUTOFF,
    classifier: Logistic = DEPLOYED_CLASSIFIERS["logistic"],
    features: Sequence[str] = CANDIDATE_FEATURES,
) -> DataFrame:
    """Score each date from ``start_date`` onward with a model trained only on earlier dates.

    A row's fold is its day offset in the test period. Each date's model holds out that fold and all
    later ones, so all models share the same passes over the data. Dates whose training data does
    not yet contain both classes are skipped.
    """
    day_offset = greatest(datediff("trade_date", lit(start_date)), lit(-1))
    train = TrainingSet.of(
        prepare_model_rows(weekly_df, features), features, fold=day_offset
    )
    moments_by_day = compute_moments_by_group(train.rows, features, col("fold"))
    first_day_by_label = dict(train.rows.groupBy("label").min("fold").collect())
    both_classes_day = max(
        first_day_by_label.get(label, sys.maxsize) for label in (0, 1)
    )
    prior_moments = dict(
        zip(
            list(moments_by_day)[1:], accumulate(moments_by_day.values(), Moments.merge)
        )
    )
    test_days = [day for day in prior_moments if day > both_classes_day]
    if not test_days:
        return create_small_df(train.spark, [], _WALK_FORWARD_SCHEMA)

    fit_specs = [
        (classifier, prior_moments[day], range(day, sys.maxsize)) for day in test_days
    ]
    models = fit_logistic_models(train, fit_specs)
    model_metadata = [
        (start_date + timedelta(days=day), prior_moments[day].n_rows)
        for day in test_days
    ]
    scored_df = score_by_key(
        train.rows, zip(model_metadata, models), "trade_date date, n_train bigint"
    )
    return with_best_score(scored_df).selectExpr(
        *BAR_KEY,
        "n_train",
        "label",
        "predicted",
        "predicted = best_predicted AS is_pick"
    )


def compare_screen_placements(
    weekly_df: DataFrame,
    cutoff: date = BACKTEST_CUTOFF,
    threshold: int = SCREEN_THRESHOLD,
    classifier: Logistic = BASELINE_CLASSIFIERS["logistic"],
) -> DataFrame:
    """Backtest three screen placements: ``none``, ``after`` scoring and ``before`` training.

    Each week is screened on its own outperformance count, and only weeks with a known outcome are
    evaluated.
    """
    train_df, holdout_df = split(prepare_model_rows(weekly_df), in_test_period(cutoff))
    screen_group = when(col("outperform_5") > threshold, _PASSING).otherwise(_LAGGING)
    train = TrainingSet.of(train_df, CANDIDATE_FEATURES, fold=screen_group)
    moments_by_group = compute_moments_by_group(train.rows, train.features, col("fold"))
    all_moments = reduce(Moments.merge, moments_by_group.values())
    passing_moments = moments_by_group.get(_PASSING)
    lagging_folds = range(_LAGGING, _LAGGING + 1)
    full_model, screened_model = fit_logistic_models(
        train,
        [
            (classifier, all_moments, range(0)),
            (classifier, passing_moments or all_moments, lagging_folds),
        ],
    )

    test_df = materialize(holdout_df.filter(all_finite(FORWARD_RETURNS)))
    screened_df = apply_screen(test_df, threshold, "each_week")
    variants = {
        "none": (full_model.score(test_df), all_moments.n_rows),
        "after": (full_model.score(screened_df), all_moments.n_rows),
        "before": (
            screened_model.score(screened_df),
            passing_moments.n_rows if passing_moments else 0,
        ),
    }
    scored_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("variant", lit(name)) for name, (df, _) in variants.items()),
    )
    train_sizes_df = create_small_df(
        train.spark,
        [(name, n_train) for name, (_, n_train) in variants.items()],
        "variant string, n_train bigint",
    )
    return (
        train_sizes_df.join(roc_auc(scored_df, ["variant"]), "variant", "left")
        .join(_summarize_top_pick_wins(scored_df), "variant", "left")
        .fillna(0, ["n_test", "n_weeks", "n_wins"])
        .select("variant", "n_train", "n_test", "roc_auc", "n_weeks", "n_wins")
    )


def _summarize_top_pick_wins(scored_df: DataFrame) -> DataFrame:
    """Count wins per variant for each week's top-scoring pick, breaking ties by smallest symbol."""
    weekly_picks_df = scored_df.groupBy("variant", "trade_date").agg(
        count("*").alias("n_test"),
        expr("min_by(label, struct(-predicted, symbol)) AS won"),
    )
    return weekly_picks_df.groupBy("variant").agg(
        F.sum("n_test").alias("n_test"),
        count("*").alias("n_weeks"),
        F.sum("won").alias("n_wins"),
    )
