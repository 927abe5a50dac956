"""Feature standardization using the training mean and population standard deviation.

MLlib's StandardScaler uses the sample standard deviation and cannot compute statistics for many
overlapping training sets in one pass, which cross-validation and walk-forward tests require.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from weekahead.functions.numeric import double_sql
from weekahead.ml.training import feature_vector


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count and per-feature mean, population variance, min and max of a dataset."""

    features: tuple[str, ...]
    n_rows: int
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def is_constant(self) -> np.ndarray:
        """Whether each feature's min equals its max; rounding can give a constant a tiny variance."""
        return self.low == self.high

    @property
    def center(self) -> np.ndarray:
        return np.where(self.is_constant, self.low, self.mean)

    @property
    def scale(self) -> np.ndarray:
        return np.where(
            self.is_constant | (self.variance == 0), 1.0, np.sqrt(self.variance)
        )

    def merge(self, other: Self) -> Self:
        """Return the combined moments of both datasets."""
        n_rows = self.n_rows + other.n_rows
        other_weight = other.n_rows / n_rows
        delta = other.mean - self.mean
        return Moments(
            self.features,
            n_rows,
            self.mean + other_weight * delta,
            (1 - other_weight) * (self.variance + other_weight * delta**2)
            + other_weight * other.variance,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def standardize(self, values: np.ndarray) -> np.ndarray:
        """Standardize a matrix with one column per feature."""
        return (values - self.center) / self.scale

    def standardized_columns(self) -> dict[str, Column]:
        """Return the standardized column expression for each feature, keyed by name."""
        scaling_params = zip(
            self.features, map(double_sql, self.center), map(double_sql, self.scale)
        )
        return {
            name: expr(f"(`{name}` - {mean}) / {scale}")
            for name, mean, scale in scaling_params
        }


def compute_moments_by_group(
    df: DataFrame, features: Sequence[str], group_col: Column
) -> dict[int, Moments]:
    """Compute moments per low-cardinality group, such as a fold or test week, sorted by group key."""
    summarizer = Summarizer.metrics("count", "mean", "variance", "min", "max")
    summary_df = df.groupBy(group_col.alias("part")).agg(
        summarizer.summary(feature_vector(features))
    )
    moments_by_group = {}
    for group_key, (n_rows, *vectors) in summary_df.collect():
        mean, sample_variance, min_values, max_values = (
            vector.toArray() for vector in vectors
        )
        variance = sample_variance * (n_rows - 1) / n_rows
        moments_by_group[group_key] = Moments(
            tuple(features), n_rows, mean, variance, min_values, max_values
        )
    return dict(sorted(moments_by_group.items()))


def compute_moments(df: DataFrame, features: Sequence[str]) -> Moments | None:
    """Compute the moments over all rows, or return None if ``df`` is empty."""
    return compute_moments_by_group(df, features, lit(0)).get(0)


def standardize(
    df: DataFrame, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Standardize the features of ``df`` using statistics from ``train_df``.

    If ``train_df`` is empty, the features are set to null.
    """
    moments = compute_moments(train_df, features)
    if moments is None:
        return df.withColumns(dict.fromkeys(features, lit(None).cast("double")))
    return df.withColumns(moments.standardized_columns())
