"""Tests for AUC, isotonic calibration and sketches against brute-force implementations."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import to_sorted_pandas, pairwise_auc, get_sample_data_dir
from weekahead.operators.feed import parse_delivery_dates
from weekahead.operators.isotonic import fit_isotonic, with_calibrated_score
from weekahead.operators.sketches import estimate_feature_quantiles, estimate_weekly_auc
from weekahead.queries import evaluation, ingest, signals
from weekahead.sources.tables import load, create_small_df

SCORE_KEY = ["model", "symbol", "trade_date"]


def load_backtest_scores(spark, data_dir):
    scores = to_sorted_pandas(
        load(spark, data_dir, "backtest_scores").distinct(), *SCORE_KEY
    )
    return scores[np.isfinite(scores["predicted"])].reset_index(drop=True)


def test_isotonic_calibration_interpolates_linearly_and_clips_out_of_range(spark):
    schema = "model string, predicted double, label int"
    train_df = create_small_df(
        spark, zip("mmmm", [1.0, 2.0, 3.0, 4.0], [0, 1, 0, 1]), schema
    )
    test_df = create_small_df(
        spark, zip("mmmm", [0.0, 1.5, 2.5, 9.0], [None] * 4), schema
    )
    calibrated_df = with_calibrated_score(
        test_df, fit_isotonic(train_df, ["model"]), ["model"]
    )
    assert to_sorted_pandas(calibrated_df, "predicted")["calibrated"].tolist() == [
        0,
        0.25,
        0.5,
        1,
    ]


def reference_isotonic_fit(scores: pd.DataFrame) -> pd.Series:
    """Fit isotonic regression by brute force with the max-min formula.

    Each fitted value is the maximum over start points of the minimum over end points of the mean
    label, taken across the intervals that contain the score.
    """
    label_stats = scores.groupby("predicted")["label"].agg(["sum", "count"])
    cum_positives, cum_counts = (
        np.append(0, label_stats[name].cumsum()) for name in ("sum", "count")
    )
    fitted = [
        (
            (cum_positives[i:] - cum_positives[:i, None])
            / (cum_counts[i:] - cum_counts[:i, None])
        )
        .min(axis=1)
        .max()
        for i in range(1, len(cum_positives))
    ]
    return pd.Series(fitted, label_stats.index)


def test_isotonic_calibration_across_partitions_matches_reference_fit(
    spark, awkward_data, as_if_large
):
    result = to_sorted_pandas(
        evaluation.isotonic_calibration(spark, awkward_data), *SCORE_KEY
    )
    scores = load_backtest_scores(spark, awkward_data)
    assert result[SCORE_KEY].equals(scores[SCORE_KEY])
    for _, model_scores in scores.groupby("model"):
        labelled = model_scores[model_scores["label"].isin([0, 1])]
        calibrated = result.loc[model_scores.index, "calibrated"]
        if labelled.empty:
            assert calibrated.isna().all()
        else:
            fit = reference_isotonic_fit(labelled)
            assert calibrated.to_numpy() == approx(
                np.interp(model_scores["predicted"], fit.index, fit)
            )


def assert_weekly_auc_is_close(auc_rows, scores):
    valid_scores = scores[
        scores["predicted"].between(0, 1) & scores["label"].isin([0, 1])
    ]
    assert len(auc_rows) == valid_scores.groupby(["model", "trade_date"]).ngroups
    for row in auc_rows:
        scores_to_date = valid_scores[
            (valid_scores["model"] == row.model)
            & (valid_scores["trade_date"] <= row.trade_date)
        ]
        week_scores = scores_to_date[scores_to_date["trade_date"] == row.trade_date]
        assert (row.n_positive, row.n_negative) == (
            week_scores["label"].sum(),
            (1 - week_scores["label"]).sum(),
        )
        for estimate, subset in (
            (row.auc_week, week_scores),
            (row.auc_to_date, scores_to_date),
        ):
            assert estimate == approx(
                pairwise_auc(subset["label"], subset["predicted"]), abs=0.005
            )


def test_weekly_auc_on_edge_case_data(spark, awkward_data, as_if_large):
    auc_rows = evaluation.approx_weekly_auc(spark, awkward_data).collect()
    assert_weekly_auc_is_close(auc_rows, load_backtest_scores(spark, awkward_data))


def test_weekly_auc_is_accurate_for_clustered_scores_exceeding_sketch_capacity(spark):
    scores_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "'m' AS model",
        "date_add(DATE '2023-01-06', int(7 * (id % 2))) AS trade_date",
        "0.5 + (sin(id) + sin(id * id)) / 1e8 AS predicted",
        "int(sin(id) > 0.7) AS label",
    )
    assert_weekly_auc_is_close(
        estimate_weekly_auc(scores_df).collect(),
        to_sorted_pandas(scores_df, "predicted"),
    )


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark):
    data_dir = get_sample_data_dir("sf0.1")
    weekly = to_sorted_pandas(
        load(spark, data_dir, "weekly_features").distinct(), "symbol"
    )
    result = to_sorted_pandas(
        signals.approx_feature_quantiles(spark, data_dir), "feature", "percent_level"
    )
    assert len(result) == 27 * 7
    for feature, quantiles in result.groupby("feature"):
        values = weekly[feature][np.isfinite(weekly[feature])].to_numpy()
        assert quantiles["estimate"].is_monotonic_increasing and set(
            quantiles["n_values"]
        ) == {len(values)}
        for level, estimate in zip(
            quantiles["percent_level"] / 100, quantiles["estimate"]
        ):
            assert estimate in values
            assert (values < estimate).mean() <= level + 0.002
            assert (values <= estimate).mean() >= level - 0.002


def test_quantile_estimate_is_null_for_feature_without_finite_values(spark):
    df = create_small_df(
        spark, [(np.inf, 1.0), (None, 2.0), (np.nan, 3.0)], "a double, b double"
    )
    result = sorted(
        map(tuple, estimate_feature_quantiles(df, ["a", "b"], [50]).collect())
    )
    assert result == [("a", 50, 0, None), ("b", 50, 3, 2.0)]


@pytest.mark.parametrize("large", [False, True])
def test_feed_coverage_is_within_five_percent(spark, awkward_data, large):
    data_dir = get_sample_data_dir("sf0.1") if large else awkward_data
    feed_df = parse_delivery_dates(load(spark, data_dir, "bar_feed"))
    bars = to_sorted_pandas(
        feed_df.selectExpr("symbol", "string(trade_date) AS day"), "day"
    )
    bars_by_period = {"all": bars, **dict(list(bars.groupby(bars["day"].str[:7])))}
    coverage_rows = ingest.approx_feed_coverage(spark, data_dir).collect()
    assert sorted(row.trade_month for row in coverage_rows) == sorted(bars_by_period)
    for row in coverage_rows:
        period_bars = bars_by_period[row.trade_month]
        assert row.n_rows == len(period_bars)
        assert row.approx_symbols == approx(
            period_bars["symbol"].nunique(), rel=0.05, abs=2
        )
        assert row.approx_bars == approx(
            len(period_bars.drop_duplicates()), rel=0.05, abs=2
        )
