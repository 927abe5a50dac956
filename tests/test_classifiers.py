"""Test classifiers on synthetic data, and linear fits against optimality conditions and MLlib."""

import tracemalloc
import weakref

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.linalg import Vectors
from pytest import approx

from tests.support import assert_same_rows, to_sorted_pandas, pairwise_auc
from weekahead.errors import ConvergenceError, MissingDataError
from weekahead.ml import shared_passes, training, trees
from weekahead.ml.ensembles import CalibratedClassifier, SoftVotingClassifier
from weekahead.ml.logistic import Logistic, LogisticModel
from weekahead.ml.scaling import standardize
from weekahead.ml.splits import with_stratified_folds
from weekahead.ml.svm import FourierFeatureMap, KernelSvm
from weekahead.ml.training import TrainingSet, feature_vector
from weekahead.ml.trees import Boosting, DecisionTree, RandomForest

FEATURES = ["x", "y", "noise", "twin", "constant", "huge"]


def make_synthetic_data(label_fn, n_rows=900, seed=0) -> pd.DataFrame:
    """Generate two informative features plus noise, collinear, constant and badly scaled ones."""
    x, y, noise, huge, luck = np.random.default_rng(seed).standard_normal((5, n_rows))
    return pd.DataFrame(
        {
            "symbol": [f"S{i:04d}" for i in range(n_rows)],
            "trade_date": pd.Timestamp("2023-01-06").date(),
            **dict(zip(FEATURES, (x, y, noise, 2 * noise, 0.1, 1e9 + 1e7 * huge))),
            "label": label_fn(x, y, luck).astype("int32"),
        }
    )


def slope(x, y, luck):
    return x + y + 0.5 * luck > 0.3


def ring(x, y, luck):
    return x**2 + y**2 > 1.386


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


@pytest.fixture(scope="module")
def sloped(spark) -> TrainingSet:
    return TrainingSet.of(to_spark_df(spark, make_synthetic_data(slope)), FEATURES)


def held_out(spark, score_fn, label_fn) -> pd.DataFrame:
    return to_sorted_pandas(
        score_fn(to_spark_df(spark, make_synthetic_data(label_fn, seed=1))), "symbol"
    )


def compute_holdout_auc(spark, model, label_fn) -> float:
    scored = held_out(spark, model.score, label_fn)
    return pairwise_auc(scored["label"], scored["predicted"])


@pytest.mark.parametrize(
    ("classifier", "least_auc"),
    [
        (Logistic(), 0.95),
        (KernelSvm(), 0.93),
        (DecisionTree(), 0.8),
        (RandomForest(n_trees=20, max_depth=5), 0.92),
        (Boosting(n_trees=8), 0.92),
    ],
    ids=lambda value: type(value).__name__,
)
def test_classifier_learns_linear_signal(spark, sloped, classifier, least_auc):
    assert compute_holdout_auc(spark, classifier.fit(sloped), slope) >= least_auc


def test_forest_ranks_informative_features_highest(sloped):
    importances = RandomForest(n_trees=20, max_depth=5).fit(sloped).importances()
    assert set(sorted(importances, key=importances.get)[-2:]) == {"x", "y"}
    assert importances["constant"] == 0 and sum(importances.values()) == approx(1)


def test_only_scaled_kernel_svm_learns_circular_boundary(spark):
    train = TrainingSet.of(to_spark_df(spark, make_synthetic_data(ring)), FEATURES)
    assert compute_holdout_auc(spark, KernelSvm().fit(train), ring) > 0.95
    assert compute_holdout_auc(spark, Logistic().fit(train), ring) < 0.6
    assert compute_holdout_auc(spark, KernelSvm(scale=False).fit(train), ring) < 0.6


@pytest.mark.parametrize(
    "settings",
    [Logistic("l2", 1.0), Logistic("l1", 0.02), Logistic("l1", 1000.0)],
    ids=str,
)
def test_logistic_weights_are_optimal(sloped, settings):
    model = settings.fit(sloped)
    pdf = make_synthetic_data(slope)
    assert model.scales == approx(
        [*pdf[FEATURES[:4]].std(ddof=0), 1, pdf["huge"].std(ddof=0)]
    )
    inputs = (pdf[FEATURES].to_numpy() - model.centers) / model.scales
    weights = np.array(model.coefficients)
    residuals = pdf["label"].to_numpy() - 1 / (
        1 + np.exp(-inputs @ weights - model.intercept)
    )
    log_likelihood_grad = settings.c_value * residuals @ inputs
    assert (
        residuals.mean() == approx(0, abs=1e-6)
        and weights[FEATURES.index("constant")] == 0
    )
    if settings.penalty == "l2":
        assert log_likelihood_grad == approx(weights, abs=1e-3)
    else:
        assert log_likelihood_grad[weights != 0] == approx(
            np.sign(weights[weights != 0]), abs=1e-2
        )
        assert abs(log_likelihood_grad).max() < 1.01


def test_unscaled_logistic_regression_matches_mllib(sloped):
    features = FEATURES[:4]
    train_df = sloped.rows.select("label", feature_vector(features).alias("features"))
    mllib_estimator = LogisticRegression(
        regParam=1 / (0.05 * 900), standardization=False, tol=1e-10
    )
    expected = mllib_estimator.fit(train_df)
    actual = Logistic("l2", 0.05, scale=False).fit(sloped.using(features)).raw_weights()
    assert actual == approx([*expected.coefficients, expected.intercept], abs=1e-4)


def test_svm_reaches_mllib_hinge_objective(spark, sloped):
    model = KernelSvm(n_frequencies=8).fit(sloped)
    pdf = make_synthetic_data(slope)
    fourier_features = model.waves(pdf[FEATURES].to_numpy())
    features_pdf = pd.DataFrame(fourier_features).add_prefix("wave_")
    train_df = to_spark_df(spark, features_pdf.assign(label=pdf["label"])).coalesce(1)
    mllib_model = LinearSVC(regParam=1 / 900, standardization=False, maxIter=60).fit(
        train_df.select("label", feature_vector(list(features_pdf)).alias("features"))
    )

    def objective(weights, intercept):
        slack = 1 - (2 * pdf["label"] - 1) * (fourier_features @ weights + intercept)
        return slack.clip(lower=0).sum() + weights @ weights / 2

    mllib_objective = objective(
        mllib_model.coefficients.toArray(), mllib_model.intercept
    )
    assert objective(model.weights, model.intercept) <= 1.002 * mllib_objective


def test_fourier_features_approximate_rbf_kernel(sloped):
    features = ["x", "y", "huge"]
    values = make_synthetic_data(slope)[features]
    scaled = ((values - values.mean()) / values.std(ddof=0)).to_numpy()
    fourier_features = KernelSvm().fit(sloped.using(features)).waves(values.to_numpy())
    exact_kernel = np.exp(-((scaled[:, None] - scaled) ** 2).sum(axis=2) / 3)
    assert abs(fourier_features @ fourier_features.T - exact_kernel).mean() < 0.06


def reference_gradient_boosting(values, labels, params):
    """Fit boosted trees sequentially with an exhaustive split search and return probabilities."""

    def squared_error(targets):
        return ((targets - targets.mean()) ** 2).sum()

    def split_into_leaves(indices, targets, depth):
        splits = [
            (
                indices[column[indices] <= threshold],
                indices[column[indices] > threshold],
            )
            for column in values.T
            for threshold in np.unique(column)
        ]
        splits = [
            split for split in splits if min(map(len, split)) >= params.min_split / 2
        ]
        if depth == params.max_depth or not splits:
            return [indices]
        best_split = min(
            splits,
            key=lambda split: sum(squared_error(targets[child]) for child in split),
        )
        return [
            leaf
            for child in best_split
            for leaf in split_into_leaves(child, targets, depth + 1)
        ]

    signs = 2.0 * labels - 1
    margins = np.zeros(len(labels))
    targets, learning_rate = signs, 1.0
    for _ in range(params.n_trees):
        for leaf in split_into_leaves(np.arange(len(labels)), targets, 0):
            margins[leaf] += learning_rate * targets[leaf].mean()
        targets, learning_rate = (
            4 * signs / (1 + np.exp(2 * signs * margins)),
            params.learning_rate,
        )
    return 1 / (1 + np.exp(-2 * margins))


def test_boosting_matches_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr(training, "MAX_PARTITION_ROWS", 300)
    pdf = make_synthetic_data(lambda x, y, luck: x * y + luck > 0)
    features = FEATURES[:3]
    # Round to low cardinality so that every distinct value is a candidate threshold.
    pdf[features] = (3 * pdf[features]).round() + 20
    classifier = Boosting(5, 0.5, max_depth=3, min_split=80, min_leaf=4)
    train = TrainingSet.of(to_spark_df(spark, pdf), features)
    actual = to_sorted_pandas(classifier.fit(train).score(train.rows), "symbol")[
        "predicted"
    ].to_numpy()
    values = pdf[features].to_numpy()
    labels = pdf["label"].to_numpy()
    assert actual == approx(reference_gradient_boosting(values, labels, classifier))


def test_boosting_subsamples_rows_independently_per_tree(spark):
    pdf = make_synthetic_data(lambda x, y, luck: luck > 0)
    train = TrainingSet.of(to_spark_df(spark, pdf), ["x", "y"])

    def count_distinct_root_splits(subsample):
        fitted_trees = (
            Boosting(9, 1e-9, max_depth=1, subsample=subsample).fit(train).fitted.trees
        )
        return len({tree.toDebugString.splitlines()[1] for tree in fitted_trees[1:]})

    assert count_distinct_root_splits(1.0) == 1 and count_distinct_root_splits(0.5) > 2


def test_decision_tree_has_no_min_leaf_size(sloped):
    estimator = DecisionTree().estimator()
    assert (
        estimator.getMinWeightFractionPerNode(),
        estimator.getMinInstancesPerNode(),
    ) == (0, 1)
    assert (
        DecisionTree()
        .fit(sloped)
        .score(sloped.rows)
        .where("predicted != label")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "classifier", [Logistic(max_passes=2), KernelSvm(max_passes=2)], ids=repr
)
def test_fit_raises_when_not_converged(sloped, classifier):
    with pytest.raises(ConvergenceError, match="after 2 passes"):
        classifier.fit(sloped)


def test_training_data_is_materialized_once_across_passes(spark):
    df = to_spark_df(spark, make_synthetic_data(slope))
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    train = TrainingSet.of(df.mapInArrow(count_rows, df.schema), FEATURES)
    train_with_folds = train.in_folds(7)
    Logistic().fit(train_with_folds)
    assert row_counter.value == 900
    assert_same_rows(train_with_folds.rows, with_stratified_folds(train.rows, 7))


def test_boosting_excludes_holdout_fold_from_training(spark):
    noise_df = to_spark_df(spark, make_synthetic_data(lambda x, y, luck: luck > 0))
    train_with_folds = TrainingSet.of(noise_df, FEATURES).in_folds(2)
    models = Boosting(n_trees=6, learning_rate=1.0, max_depth=10).fit_folds(
        train_with_folds, 2
    )
    for fold, model in enumerate(models):
        scored_by_fold = to_sorted_pandas(
            model.score(train_with_folds.rows), "symbol"
        ).groupby("fold")
        aucs = [
            pairwise_auc(group["label"], group["predicted"])
            for _, group in scored_by_fold
        ]
        assert aucs[fold] < 0.6 and aucs[1 - fold] > 0.8


def test_fit_is_independent_of_partitioning(spark, sloped, as_if_large, monkeypatch):
    expected = Logistic().fit(sloped)
    monkeypatch.setattr(training, "MAX_PARTITION_ROWS", 200)
    monkeypatch.setattr(shared_passes, "FAN_IN", 2)
    repartitioned = TrainingSet.of(
        to_spark_df(spark, make_synthetic_data(slope)[::-1]), FEATURES
    )
    assert repartitioned.n_partitions == 5
    assert Logistic().fit(repartitioned).coefficients == approx(expected.coefficients)


def test_separable_and_single_class_data_produce_finite_models(spark):
    for label_fn in (lambda x, y, luck: x > 0, lambda x, y, luck: x > 99):
        train = TrainingSet.of(
            to_spark_df(spark, make_synthetic_data(label_fn, 40)), FEATURES
        )
        for classifier in (Logistic("l1", 1000.0), DecisionTree()):
            scored = to_sorted_pandas(classifier.fit(train).score(train.rows), "symbol")
            assert scored["predicted"].to_numpy() == approx(
                scored["label"].to_numpy(), abs=0.05
            )


def test_empty_training_data_raises_and_standardizes_to_null(sloped):
    empty_df = sloped.rows.where("x > 99")
    with pytest.raises(MissingDataError):
        TrainingSet.of(empty_df, FEATURES)
    assert (
        standardize(sloped.rows, empty_df, FEATURES)
        .dropna("all", subset=FEATURES)
        .isEmpty()
    )


def test_model_save_load_round_trip(spark, sloped, tmp_path):
    model = Logistic("l1", 0.1).fit(sloped)
    model.save(spark, str(tmp_path / "model"))
    assert LogisticModel.load(spark, str(tmp_path / "model")) == model


@pytest.mark.parametrize(
    "base", [KernelSvm(), Boosting(n_trees=3)], ids=lambda c: type(c).__name__
)
def test_calibration_is_monotonic_and_matches_observed_rates(spark, sloped, base):
    scored = held_out(
        spark, CalibratedClassifier(base).fit(sloped).score_in_detail, slope
    )
    margins = np.stack(scored["margins"])
    probabilities = np.stack(scored["probabilities"])
    assert (
        margins.shape[1] == 3 and 0 <= probabilities.min() and probabilities.max() <= 1
    )
    assert (
        np.diff(np.take_along_axis(probabilities, margins.argsort(axis=0), 0), axis=0)
        >= 0
    ).all()
    assert scored["predicted"].to_numpy() == approx(probabilities.mean(axis=1))
    for _, group in scored.groupby(scored["predicted"] > 0.5):
        assert group["predicted"].mean() == approx(group["label"].mean(), abs=0.08)


def test_soft_voting_averages_members_and_scores_duplicates_identically(spark, sloped):
    members = {
        "line": Logistic(),
        "svm": CalibratedClassifier(KernelSvm()),
        "trees": Boosting(n_trees=3),
    }
    pdf = make_synthetic_data(slope, 101, seed=2)
    duplicated_pdf = pd.concat([pdf, pdf[::-1].assign(symbol="T" + pdf["symbol"])])
    ensemble = SoftVotingClassifier(members).fit(sloped)
    scored = to_sorted_pandas(
        ensemble.score_in_detail(to_spark_df(spark, duplicated_pdf)), "symbol"
    )
    predicted = scored["predicted"].to_numpy()
    assert predicted == approx(
        scored[["p_line", "p_svm", "p_trees"]].mean(axis=1).to_numpy()
    )
    assert (predicted[:101] == predicted[101:]).all()


def test_node_id_caching_does_not_change_forest(spark, monkeypatch):
    train = TrainingSet.of(to_spark_df(spark, make_synthetic_data(slope)), FEATURES)
    forest = RandomForest(n_trees=5, max_depth=6)
    cached_model = forest.fit(train).fitted
    uncached_estimator = forest.estimator().setCacheNodeIds(False)
    monkeypatch.setattr(RandomForest, "estimator", lambda _: uncached_estimator)
    uncached_model = forest.fit(train).fitted
    assert cached_model.getCacheNodeIds() and not uncached_model.getCacheNodeIds()
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )


def test_fourier_features_are_computed_in_place():
    rng = np.random.default_rng(0)
    values = rng.standard_normal((1024, 5))
    frequencies = rng.standard_normal((5, 128))
    tracemalloc.start()
    fourier_features = FourierFeatureMap(np.zeros(5), frequencies)(values)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    angles = np.einsum("ij,jk->ik", values, frequencies)
    assert (
        fourier_features == np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(128)
    ).all()
    assert peak_bytes < 2 * fourier_features.nbytes


def test_forest_trains_all_trees_in_batches_on_large_table(spark, sloped, monkeypatch):
    monkeypatch.setattr(trees, "FOREST_ROWS_PER_CORE", 1)
    monkeypatch.setattr(trees, "TREES_PER_BATCH", 3)
    forest = RandomForest(n_trees=7, max_depth=4).fit(sloped)
    assert [batch.fitted.getNumTrees for batch in forest.batches] == [3, 3, 1]
    fitted_trees = [tree for batch in forest.batches for tree in batch.fitted.trees]
    assert len({tree.toDebugString.partition("\n")[2] for tree in fitted_trees}) == 7
    mean_importances = np.mean(
        [tree.featureImportances.toArray() for tree in fitted_trees], axis=0
    )
    assert forest.importances() == approx(dict(zip(FEATURES, mean_importances)))
    pdf = make_synthetic_data(slope, 10, seed=1)
    scored = to_sorted_pandas(forest.score(to_spark_df(spark, pdf)), "symbol")
    vectors = [Vectors.dense(values) for values in pdf[FEATURES].to_numpy()]
    tree_probabilities = [
        [tree.predictProbability(vector)[1] for tree in fitted_trees]
        for vector in vectors
    ]
    assert scored["predicted"].to_numpy() == approx(np.mean(tree_probabilities, axis=1))
    assert list(scored) == [*pdf, "predicted"]


def test_decision_tree_trains_on_all_rows_with_one_partition_per_core(
    spark, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    fit_calls = []
    original_fit = DecisionTreeClassifier.fit
    monkeypatch.setattr(training, "MAX_PARTITION_ROWS", 900 // (2 * n_cores))
    train = TrainingSet.of(to_spark_df(spark, make_synthetic_data(slope)), FEATURES)

    def spy_fit(self, df):
        fit_calls.append((df.rdd.getNumPartitions(), df.count()))
        return original_fit(self, df)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", spy_fit)
    DecisionTree(max_depth=2).fit(train)
    assert train.n_partitions > n_cores and fit_calls == [(n_cores, 900)]


def test_large_table_partition_count_is_multiple_of_core_count(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(training, "MIN_PARTITION_ROWS", 10)
    monkeypatch.setattr(training, "MAX_PARTITION_ROWS", 100)
    for n_rows, partitions_per_core in ((100 * n_cores, 1), (100 * n_cores + 1, 2)):
        train = TrainingSet.of(
            to_spark_df(spark, make_synthetic_data(slope, n_rows)), FEATURES
        )
        assert (
            train.n_partitions
            == train.rows.rdd.getNumPartitions()
            == partitions_per_core * n_cores
        )
        assert train.rows.count() == n_rows


def test_shallow_trees_on_large_partitions_checkpoint_less_often_with_same_scores(
    sloped, monkeypatch
):
    shallow = Boosting(n_trees=7, subsample=0.8)
    deep = Boosting(n_trees=1, max_depth=10)
    short_interval_model = shallow.fit(sloped)
    monkeypatch.setattr(trees, "LARGE_PARTITION_ROWS", 899)
    long_interval_model = shallow.fit(sloped)
    models = (short_interval_model, long_interval_model, deep.fit(sloped))
    assert [model.fitted.getCheckpointInterval() for model in models] == [5, 25, 5]
    assert_same_rows(
        long_interval_model.score(sloped.rows), short_interval_model.score(sloped.rows)
    )
