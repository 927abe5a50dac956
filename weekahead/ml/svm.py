"""A support vector classifier with the RBF kernel ``exp(-gamma * squared distance)``.

The exact method compares all pairs of rows. Random Fourier features (Rahimi and Recht, "Random
Features for Large-Scale Kernel Machines", 2007) approximate the kernel with a fixed-length dot
product, so training uses every row at linear cost. They are recomputed in each pass, never stored.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from weekahead.ml.scaling import Moments, compute_moments
from weekahead.ml.shared_passes import (
    HINGE_LOSS,
    MAX_PASSES,
    OptimizationProblem,
    solve,
)
from weekahead.ml.training import Classifier, Model, TrainingSet


@dataclass(frozen=True, eq=False)
class FourierFeatureMap:
    """Maps rows to random Fourier features whose dot products approximate the kernel."""

    center: np.ndarray
    frequencies: np.ndarray

    def __call__(self, values: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum gives identical rows identical results at any batch position.
        angles = np.einsum("ij,jk->ik", values - self.center, self.frequencies)
        n_frequencies = angles.shape[1]
        fourier_features = np.empty((len(angles), 2 * n_frequencies))
        np.cos(angles, out=fourier_features[:, :n_frequencies])
        np.sin(angles, out=fourier_features[:, n_frequencies:])
        fourier_features /= np.sqrt(n_frequencies)
        return fourier_features


@dataclass(frozen=True, eq=False)
class KernelSvmModel(Model):
    """Scores rows with a signed margin, not a probability; positive favours label 1."""

    features: tuple[str, ...]
    waves: FourierFeatureMap
    weights: np.ndarray
    intercept: float

    def score(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        feature_map = self.waves
        weights = self.weights
        intercept = self.intercept

        @pandas_udf("double")
        def margin(*columns: pd.Series) -> pd.Series:
            return pd.Series(
                (feature_map(np.column_stack(columns)) * weights).sum(axis=1)
                + intercept
            )

        return rows.withColumn(output, margin(*self.features))


@dataclass(frozen=True)
class KernelSvm(Classifier):
    """Minimizes ``c_value`` times the summed hinge loss plus half the squared L2 weight norm.

    ``gamma`` defaults to ``1 / (n_features * variance)``, using the variance of all training
    values. Without ``scale``, volume dominates the distances because of its magnitude.
    """

    c_value: float = 1.0
    gamma: float | None = None
    scale: bool = True
    n_frequencies: int = 128
    max_passes: int = MAX_PASSES
    seed: int = 1

    def fit(self, train: TrainingSet) -> KernelSvmModel:
        return self._fit_together(train, [range(0)])[0]

    def fit_folds(self, train: TrainingSet, n_folds: int) -> list[KernelSvmModel]:
        """Fit one model per fold, sharing a scaling and feature map computed from all folds."""
        return self._fit_together(
            train, [range(fold, fold + 1) for fold in range(n_folds)]
        )

    def _fit_together(
        self, train: TrainingSet, held_out: Sequence[range]
    ) -> list[KernelSvmModel]:
        feature_map = self._waves(compute_moments(train.rows, train.features))
        ones = np.ones(2 * self.n_frequencies)
        problems = [
            OptimizationProblem(
                feature_map,
                HINGE_LOSS,
                self.c_value,
                0 * ones,
                ones,
                folds,
                self.max_passes,
            )
            for folds in held_out
        ]
        return [
            KernelSvmModel(
                train.features, feature_map, weights[:-1], float(weights[-1])
            )
            for weights in solve(train, problems)
        ]

    def _waves(self, moments: Moments) -> FourierFeatureMap:
        n_features = len(moments.features)
        if self.scale:
            feature_scale = moments.scale
            variance = np.mean(~moments.is_constant)
        else:
            feature_scale = np.ones(n_features)
            variance = moments.variance.mean() + moments.mean.var()
        gamma = self.gamma or 1 / (n_features * variance or 1)
        samples = _sample_orthogonal_gaussian(
            np.random.default_rng(self.seed), n_features, self.n_frequencies
        )
        return FourierFeatureMap(
            moments.center, np.sqrt(2 * gamma) * samples / feature_scale[:, None]
        )


def _sample_orthogonal_gaussian(
    rng: np.random.Generator, n_features: int, n_samples: int
) -> np.ndarray:
    """Sample block-orthogonal standard normal columns with norms at evenly spaced quantiles.

    They approximate the kernel better than the same number of independent samples (Yu et al.,
    "Orthogonal Random Features", 2016).
    """
    blocks = rng.standard_normal(
        (math.ceil(n_samples / n_features), n_features, n_features)
    )
    directions = np.hstack(np.linalg.qr(blocks)[0])[:, :n_samples]
    squared_norms = np.quantile(
        rng.chisquare(n_features, 100 * n_samples),
        (np.arange(n_samples) + 0.5) / n_samples,
    )
    return directions * np.sqrt(squared_norms)
