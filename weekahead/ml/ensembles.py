"""Ensemble classifiers: cross-validated probability calibration and soft voting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count

from weekahead.errors import MissingDataError
from weekahead.ml.training import Classifier, Model, TrainingSet


def _mean(columns: Sequence[Column]) -> Column:
    return sum(columns[1:], columns[0]) / len(columns)


@dataclass(frozen=True)
class CalibratedModel(Model):
    """For each fold, a model trained on the other folds and an isotonic calibrator fitted on it."""

    folds: Sequence[tuple[Model, IsotonicRegressionModel]]

    def score_in_detail(
        self, df: DataFrame, output_col: str = "predicted"
    ) -> DataFrame:
        """Like :meth:`score`, but also add per-fold ``margins`` and ``probabilities`` arrays."""
        margin_cols = [f"_margin_{fold}" for fold in range(len(self.folds))]
        probability_cols = [f"_mapped_{fold}" for fold in range(len(self.folds))]
        for (model, _), margin_col in zip(self.folds, margin_cols):
            df = model.score(df, margin_col)
        for (_, calibrator), margin_col, probability_col in zip(
            self.folds, margin_cols, probability_cols
        ):
            df = calibrator.transform(
                df,
                {
                    calibrator.featuresCol: margin_col,
                    calibrator.predictionCol: probability_col,
                },
            )
        return df.withColumns(
            {
                "margins": array(margin_cols),
                "probabilities": array(probability_cols),
                output_col: _mean([col(name) for name in probability_cols]),
            }
        ).drop(*margin_cols, *probability_cols)

    def score(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        return self.score_in_detail(df, output_col).drop("margins", "probabilities")


@dataclass(frozen=True)
class CalibratedClassifier(Classifier):
    """Calibrates any classifier's scores into probabilities using out-of-fold predictions."""

    base: Classifier
    n_folds: int = 3

    def fit(self, train: TrainingSet) -> CalibratedModel:
        cv_train = train.in_folds(self.n_folds)
        if cv_train.fold(self.n_folds - 1).isEmpty():
            raise MissingDataError(
                f"There are too few training rows for {self.n_folds} folds."
            )
        models = self.base.fit_folds(cv_train, self.n_folds)

        def fit_calibrator(fold: int) -> IsotonicRegressionModel:
            # MLlib puts equal scores in the same partition, so pre-aggregate ties to avoid skew.
            margin_stats_df = (
                models[fold]
                .score(cv_train.fold(fold), "margin")
                .groupBy("margin")
                .agg(
                    avg("label").alias("label"),
                    count("*").cast("double").alias("n_rows"),
                )
            )
            return IsotonicRegression(featuresCol="margin", weightCol="n_rows").fit(
                margin_stats_df
            )

        calibrators = train.side_by_side(fit_calibrator, range(self.n_folds))
        return CalibratedModel(tuple(zip(models, calibrators)))


@dataclass(frozen=True)
class SoftVotingModel(Model):
    """A fitted soft-voting ensemble, with member models keyed by name."""

    members: Mapping[str, Model]

    def score_in_detail(
        self, df: DataFrame, output_col: str = "predicted"
    ) -> DataFrame:
        """Like :meth:`score`, but also add each member's probability as ``p_<name>``."""
        for name, model in self.members.items():
            df = model.score(df, f"p_{name}")
        return df.withColumn(
            output_col, _mean([col(f"p_{name}") for name in self.members])
        )

    def score(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        return self.score_in_detail(df, output_col).drop(
            *(f"p_{name}" for name in self.members)
        )


@dataclass(frozen=True)
class SoftVotingClassifier(Classifier):
    """Averages the members' probabilities with equal weights. Members are fitted in parallel."""

    members: Mapping[str, Classifier]

    def fit(self, train: TrainingSet) -> SoftVotingModel:
        models = train.side_by_side(
            lambda member: member.fit(train), self.members.values()
        )
        return SoftVotingModel(dict(zip(self.members, models)))
