"""Training set preparation and the base classes shared by all classifiers and models."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from weekahead.errors import MissingDataError
from weekahead.ml.splits import stratified_fold
from weekahead.schemas import BAR_KEY
from weekahead.session import Item, Result, run_concurrently
from weekahead.sources.storage import materialize

# Training makes many passes. Smaller partitions cost more in task overhead than they save, and
# larger ones put pressure on executor memory.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 500_000

# Beyond this limit, concurrent fits only queue behind Spark's own scheduling and cleanup.
MAX_CONCURRENT_FITS = 12


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles, in the given order."""
    return expr(f"array({', '.join(f'double(`{name}`)' for name in features)})")


def feature_vector(features: Sequence[str]) -> Column:
    """Combine the feature columns into a dense MLlib vector."""
    return array_to_vector(feature_array(features))


def _repartition_and_checkpoint(rows: DataFrame, n_partitions: int) -> DataFrame:
    return materialize(
        rows.repartition(n_partitions, *BAR_KEY).sortWithinPartitions(*BAR_KEY)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Keys, finite ``features``, a 0/1 ``label`` and a ``fold``, partitioned for iterative fits.

    The rows are checkpointed, so losing an executor causes a re-read instead of recomputing the
    lineage. They are partitioned and sorted by key, so seeded fits do not depend on input order.
    ``n_rows`` is the row count across all folds.
    """

    rows: DataFrame
    features: tuple[str, ...]
    n_rows: int
    n_partitions: int

    @classmethod
    def of(
        cls, rows: DataFrame, features: Sequence[str], fold: Column | None = None
    ) -> Self:
        """Build a training set from rows unique by symbol and date, evaluating them only once."""
        with_fold_df = rows.withColumn("fold", lit(0) if fold is None else fold)
        prepared_df = with_fold_df.selectExpr(
            *BAR_KEY, "label", "fold", *features
        ).persist()
        try:
            n_rows = prepared_df.count()
            if n_rows == 0:
                raise MissingDataError("There are no usable rows to train on.")
            cores = rows.sparkSession.sparkContext.defaultParallelism
            min_partitions = math.ceil(n_rows / MAX_PARTITION_ROWS)
            # Every pass waits for its last wave of tasks, so round up to a multiple of the cores.
            aligned_partitions = cores * math.ceil(min_partitions / cores)
            n_partitions = max(
                min_partitions,
                min(math.ceil(n_rows / MIN_PARTITION_ROWS), aligned_partitions),
            )
            return cls(
                _repartition_and_checkpoint(prepared_df, n_partitions),
                tuple(features),
                n_rows,
                n_partitions,
            )
        finally:
            prepared_df.unpersist()

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def using(self, features: Sequence[str]) -> Self:
        """Return a copy that uses only the given features."""
        return replace(self, features=tuple(features))

    def in_folds(self, n_folds: int) -> Self:
        """Return a copy with stratified folds assigned, preserving the partitioning."""
        return replace(
            self, rows=self.rows.withColumn("fold", stratified_fold(self.rows, n_folds))
        )

    def for_many_fits(self) -> Self:
        """Repartition to the fewest partitions that keep all cores busy during concurrent fits.

        Each partition adds two tasks and a set of histograms to shuffle per level of each tree.
        """
        cores = self.spark.sparkContext.defaultParallelism
        n_partitions = max(
            math.ceil(self.n_rows / MAX_PARTITION_ROWS),
            min(math.ceil(2 * cores / MAX_CONCURRENT_FITS), self.n_partitions),
        )
        return replace(
            self,
            rows=_repartition_and_checkpoint(self.rows, n_partitions),
            n_partitions=n_partitions,
        )

    def in_one_wave(self) -> Self:
        """Coalesce to at most one partition per core, without a shuffle."""
        cores = self.spark.sparkContext.defaultParallelism
        if self.n_partitions <= cores:
            return self
        return replace(self, rows=self.rows.coalesce(cores), n_partitions=cores)

    def fold(self, fold_index: int) -> DataFrame:
        """Return the rows in the given fold."""
        return self.rows.filter(col("fold") == fold_index)

    def without_fold(self, fold_index: int) -> Self:
        """Return a copy that excludes the given fold."""
        return replace(self, rows=self.rows.filter(col("fold") != fold_index))

    def side_by_side(
        self, fit: Callable[[Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Run ``fit`` for every item, with enough concurrency to keep all cores busy.

        A fit is a long sequence of short jobs with idle time between them. Small datasets run many
        fits at once; those that saturate the cluster run only two, as each fit caches its own copy.
        """
        cores = self.spark.sparkContext.defaultParallelism
        concurrency = min(max(4 * cores // self.n_partitions, 2), MAX_CONCURRENT_FITS)
        return run_concurrently(self.spark, fit, items, concurrency)


class Model(ABC):
    """A fitted classifier."""

    @abstractmethod
    def score(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        """Add the score for label 1, which is a probability unless documented otherwise."""


class Classifier(ABC):
    """An unfitted classifier and its hyperparameters."""

    @abstractmethod
    def fit(self, train: TrainingSet) -> Model:
        """Fit a model on all rows of ``train``."""

    def fit_folds(self, train: TrainingSet, n_folds: int) -> list[Model]:
        """Fit one model per fold, each trained with that fold held out."""
        return train.side_by_side(
            lambda fold: self.fit(train.without_fold(fold)), range(n_folds)
        )
