"""Decision tree, random forest and boosted trees, trained by MLlib on unscaled features."""

import math
import random
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, col, exp, lit

from weekahead.ml.training import Classifier, Model, TrainingSet, feature_vector

# Declaring both classes saves MLlib a pass, and gives two probabilities even if only one occurs.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Every task in a boosting pass is serialized with all trees added since the last checkpoint.
_TREES_PER_CHECKPOINT = 5

# A checkpoint writes every row's score. On large partitions that costs more than serializing
# shallow trees, so checkpoint less often.
LARGE_PARTITION_ROWS = 100_000
_SMALL_TREE_DEPTH = 5
_SMALL_TREES_PER_CHECKPOINT = 25

# A forest checkpoints its node ID cache to truncate lineage only if it takes more passes than this.
_PASSES_PER_CHECKPOINT = 25

# Training a forest caches about 16 bytes per row per tree. Above this many rows per core, the
# cache exceeds typical executor memory, so the trees are trained in batches.
FOREST_ROWS_PER_CORE = 500_000
TREES_PER_BATCH = 20


@dataclass(frozen=True)
class TreeModel(Model):
    """A fitted MLlib tree model and its input features."""

    features: tuple[str, ...]
    fitted: Transformer

    def importances(self) -> dict[str, float]:
        """Return the normalized impurity-based importance of each feature."""
        return dict(
            zip(self.features, self.fitted.featureImportances.toArray().tolist())
        )

    def score(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        scored_df = self.fitted.transform(
            rows.withColumn("_inputs", feature_vector(self.features))
        )
        return scored_df.withColumn(output, vector_to_array(col("_odds"))[1]).drop(
            "_inputs", "_votes", "_odds", "_class"
        )


@dataclass(frozen=True)
class TruncatedBoostingModel(Model):
    """A boosted model truncated to its first ``n_trees``, as if training had stopped there."""

    booster: TreeModel
    n_trees: int

    def score(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        gbt_model = self.booster.fitted
        if self.n_trees == gbt_model.getNumTrees:
            return self.booster.score(rows, output)
        tree_cols = [f"_step_{i}" for i in range(self.n_trees)]
        rows = rows.withColumn("_inputs", feature_vector(self.booster.features))
        for tree, tree_col in zip(gbt_model.trees, tree_cols):
            rows = (
                tree.setFeaturesCol("_inputs")
                .setPredictionCol(tree_col)
                .transform(rows)
            )
        weighted_scores = array(
            [
                col(name) * weight
                for name, weight in zip(tree_cols, gbt_model.treeWeights)
            ]
        )
        margin = aggregate(weighted_scores, lit(0.0), lambda acc, x: acc + x)
        return rows.withColumn(output, 1 / (1 + exp(-2 * margin))).drop(
            "_inputs", *tree_cols
        )


@dataclass(frozen=True)
class BatchedForestModel(Model):
    """A random forest trained in batches, with all trees weighted equally."""

    batches: Sequence[TreeModel]
    sizes: Sequence[int]

    def importances(self) -> dict[str, float]:
        """Return the normalized impurity-based importance of each feature."""
        batch_importances = [batch.importances() for batch in self.batches]
        weighted_sums = {
            name: sum(
                size * importances[name]
                for size, importances in zip(self.sizes, batch_importances)
            )
            for name in batch_importances[0]
        }
        total = sum(weighted_sums.values()) or 1.0
        return {name: value / total for name, value in weighted_sums.items()}

    def score(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        score_cols = [f"_batch_{i}" for i in range(len(self.batches))]
        for batch, name in zip(self.batches, score_cols):
            rows = batch.score(rows, name)
        weighted_sum = sum(
            size * col(name) for size, name in zip(self.sizes, score_cols)
        )
        return rows.withColumn(output, weighted_sum / sum(self.sizes)).drop(*score_cols)


class _TreeClassifier(Classifier):
    @abstractmethod
    def estimator(self) -> Estimator:
        """Return an MLlib estimator configured with these hyperparameters."""

    def _estimator_for(self, train: TrainingSet) -> Estimator:
        return self.estimator()

    def fit(self, train: TrainingSet) -> TreeModel:
        train_df = train.rows.select(
            feature_vector(train.features).alias("_inputs"),
            col("label").cast("double").alias("label", metadata=_TWO_CLASSES),
        )
        estimator = (
            self._estimator_for(train)
            .setFeaturesCol("_inputs")
            .setProbabilityCol("_odds")
        )
        estimator.setRawPredictionCol("_votes").setPredictionCol("_class")
        return TreeModel(train.features, estimator.fit(train_df))


@dataclass(frozen=True)
class DecisionTree(_TreeClassifier):
    """A single Gini tree, split until its leaves are pure or it reaches MLlib's depth limit."""

    max_depth: int = 30
    seed: int = 1

    def estimator(self) -> Estimator:
        return DecisionTreeClassifier(
            maxDepth=self.max_depth, cacheNodeIds=True, seed=self.seed
        )

    def fit(self, train: TrainingSet) -> TreeModel:
        """Fit the tree after coalescing to at most one partition per core.

        Every partition shuffles a histogram per node, and an unpruned tree's node count grows with
        the row count. If the partition count grew too, the cost would be quadratic in table size.
        """
        return super().fit(train.in_one_wave())


@dataclass(frozen=True)
class RandomForest(_TreeClassifier):
    """Gini trees on bootstrap samples, considering ``sqrt(n_features)`` features at each split.

    Each row's node ID in every tree is cached, so no pass has to traverse the trees from the root.
    On a large table the trees are trained in batches, each on all rows and with its own seed.
    """

    n_trees: int = 100
    max_depth: int = 10
    seed: int = 1

    def estimator(self) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            checkpointInterval=_PASSES_PER_CHECKPOINT,
            seed=self.seed,
        )

    def fit(self, train: TrainingSet) -> TreeModel | BatchedForestModel:
        cores = train.spark.sparkContext.defaultParallelism
        if (
            train.n_rows <= FOREST_ROWS_PER_CORE * cores
            or self.n_trees <= TREES_PER_BATCH
        ):
            return super().fit(train)
        rng = random.Random(self.seed)
        sizes = [
            min(remaining, TREES_PER_BATCH)
            for remaining in range(self.n_trees, 0, -TREES_PER_BATCH)
        ]
        batches = [
            replace(self, n_trees=size, seed=rng.getrandbits(31)) for size in sizes
        ]
        return BatchedForestModel([batch.fit(train) for batch in batches], sizes)


@dataclass(frozen=True)
class Boosting(_TreeClassifier):
    """Gradient boosting with log loss, fitting each tree on a random ``subsample`` of the rows.

    The first tree gives the initial score, and later trees are scaled by ``learning_rate``. MLlib
    has no minimum split size, so ``min_split`` is approximated by a minimum leaf size of half that.
    """

    n_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    min_split: int = 2
    min_leaf: int = 1
    subsample: float = 1.0
    seed: int = 1

    def estimator(self) -> Estimator:
        return GBTClassifier(
            maxIter=self.n_trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minInstancesPerNode=max(self.min_leaf, math.ceil(self.min_split / 2)),
            subsamplingRate=self.subsample,
            checkpointInterval=_TREES_PER_CHECKPOINT,
            seed=self.seed,
        )

    def _estimator_for(self, train: TrainingSet) -> Estimator:
        has_large_partitions = train.n_rows > LARGE_PARTITION_ROWS * train.n_partitions
        if has_large_partitions and self.max_depth <= _SMALL_TREE_DEPTH:
            return self.estimator().setCheckpointInterval(_SMALL_TREES_PER_CHECKPOINT)
        return self.estimator()
