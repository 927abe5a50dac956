"""Regularized logistic regression, scored with a native column expression."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from weekahead.functions.numeric import double_sql
from weekahead.ml.scaling import Moments, compute_moments
from weekahead.ml.shared_passes import LOG_LOSS, MAX_PASSES, OptimizationProblem, solve
from weekahead.ml.training import Classifier, Model, TrainingSet
from weekahead.sources.tables import create_small_df, write_table

PENALTIES = ("l1", "l2")
INTERCEPT = "intercept"

_MODEL_SCHEMA = (
    "position int, term string, center double, scale double, coefficient double"
)


@dataclass(frozen=True)
class LogisticModel(Model):
    """Fitted coefficients for standardized features, along with the scaling parameters."""

    features: tuple[str, ...]
    centers: tuple[float, ...]
    scales: tuple[float, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def raw_weights(self) -> list[float]:
        """Return the equivalent weights for unscaled features, with the intercept last."""
        weights = np.divide(self.coefficients, self.scales)
        return [*weights.tolist(), float(self.intercept - weights @ self.centers)]

    def score(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        weight_exprs = [double_sql(weight) for weight in self.raw_weights()]
        return df.withColumn(output_col, _probability(self.features, weight_exprs))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, in order, followed by a row for the intercept."""
        terms = [
            *zip(self.features, self.centers, self.scales, self.coefficients),
            (INTERCEPT, 0.0, 1.0, self.intercept),
        ]
        return create_small_df(
            spark, [(i, *term) for i, term in enumerate(terms)], _MODEL_SCHEMA
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a Parquet table of its terms."""
        write_table(self.terms(spark).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        *feature_rows, intercept_row = sorted(
            spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
        )
        _, *columns = zip(*feature_rows)
        return cls(*columns, intercept_row.coefficient)


@dataclass(frozen=True)
class Logistic(Classifier):
    """Minimizes ``c_value`` times the summed log loss, plus a penalty that excludes the intercept.

    ``l1`` is the sum of the absolute weights and ``l2`` is half the sum of their squares. If
    ``scale`` is False, the penalty applies to the weights of the unscaled features.
    """

    penalty: str = "l2"
    c_value: float = 1.0
    scale: bool = True
    max_passes: int = MAX_PASSES

    def __post_init__(self):
        if self.penalty not in PENALTIES:
            raise ValueError(
                f"The penalty must be one of {PENALTIES}, not {self.penalty!r}."
            )

    def fit(self, train: TrainingSet) -> LogisticModel:
        return fit_logistic_models(
            train, [(self, compute_moments(train.rows, train.features), range(0))]
        )[0]


def fit_logistic_models(
    train: TrainingSet, fit_specs: Sequence[tuple[Logistic, Moments, range]]
) -> list[LogisticModel]:
    """Fit one model per (classifier, moments, held-out folds) spec, sharing passes over the data."""
    solutions = solve(train, [_build_problem(*spec) for spec in fit_specs])
    return [
        LogisticModel(
            train.features,
            tuple(moments.center.tolist()),
            tuple(moments.scale.tolist()),
            tuple(weights[:-1].tolist()),
            float(weights[-1]),
        )
        for (_, moments, _), weights in zip(fit_specs, solutions)
    ]


def score_by_key(
    df: DataFrame,
    keyed_models: Iterable[tuple[tuple, LogisticModel]],
    metadata_schema: str,
) -> DataFrame:
    """Add ``predicted`` by scoring each row with every model that matches its key, in one pass.

    Each model is paired with values matching ``metadata_schema``. The first column is the join key,
    and the others are added to the output. The broadcast table has one row per model.
    """
    model_metadata, models = zip(*keyed_models)
    weights_df = create_small_df(
        df.sparkSession,
        [
            (*metadata, model.raw_weights())
            for metadata, model in zip(model_metadata, models)
        ],
        f"{metadata_schema}, weights array<double>",
    )
    features = models[0].features
    weight_exprs = [f"weights[{i}]" for i in range(len(features) + 1)]
    joined_df = df.join(broadcast(weights_df), weights_df.columns[0])
    return joined_df.withColumn("predicted", _probability(features, weight_exprs)).drop(
        "weights"
    )


def _build_problem(
    classifier: Logistic, moments: Moments, held_out_folds: range
) -> OptimizationProblem:
    penalty_factors = (
        np.ones(len(moments.features)) if classifier.scale else 1 / moments.scale
    )
    l1, l2 = (
        (penalty_factors, 0 * penalty_factors)
        if classifier.penalty == "l1"
        else (0 * penalty_factors, penalty_factors**2)
    )
    return OptimizationProblem(
        moments.standardize,
        LOG_LOSS,
        classifier.c_value,
        l1,
        l2,
        held_out_folds,
        classifier.max_passes,
    )


def _probability(features: Sequence[str], weight_exprs: Sequence[str]) -> Column:
    terms = [f"{weight} * `{name}`" for weight, name in zip(weight_exprs, features)]
    return expr(f"1 / (1 + exp(-({' + '.join([*terms, weight_exprs[-1]])})))")
