"""Classifier presets for the weekly strategy: untuned baselines and tuned production models."""

from weekahead.ml.ensembles import CalibratedClassifier, SoftVotingClassifier
from weekahead.ml.logistic import Logistic
from weekahead.ml.svm import KernelSvm
from weekahead.ml.trees import Boosting, DecisionTree, RandomForest

VOTE_MEMBERS = ("logistic", "svm", "boosting")

# Deeper trees mostly add noise to the feature importances, and each extra level doubles the cost.
SELECTION_FOREST = RandomForest(n_trees=100, max_depth=8, seed=42)

BASELINE_CLASSIFIERS = {
    "logistic": Logistic(penalty="l2", c_value=1.0),
    "forest": RandomForest(n_trees=100),
    "boosting": Boosting(n_trees=100, learning_rate=0.1, max_depth=3),
    "svm": CalibratedClassifier(KernelSvm(c_value=1.0), n_folds=3),
    "tree": DecisionTree(),
}
BASELINE_ENSEMBLE = SoftVotingClassifier(
    {name: BASELINE_CLASSIFIERS[name] for name in VOTE_MEMBERS}
)

DEPLOYED_CLASSIFIERS = {
    "logistic": Logistic(penalty="l1", c_value=0.1),
    "svm": BASELINE_CLASSIFIERS["svm"],
    "boosting": Boosting(
        n_trees=200, learning_rate=0.01, max_depth=10, min_leaf=4, subsample=0.9
    ),
}
DEPLOYED_ENSEMBLE = SoftVotingClassifier(DEPLOYED_CLASSIFIERS)

# Classifiers that training jobs can select by name on the command line.
NAMED_CLASSIFIERS = {
    "baseline-vote": BASELINE_ENSEMBLE,
    "deployed-vote": DEPLOYED_ENSEMBLE,
    "calibrated-vote": SoftVotingClassifier(
        {
            **DEPLOYED_CLASSIFIERS,
            "boosting": CalibratedClassifier(DEPLOYED_CLASSIFIERS["boosting"]),
        }
    ),
    "sparse-logistic": DEPLOYED_CLASSIFIERS["logistic"],
    **BASELINE_CLASSIFIERS,
}

# Hyperparameter search grids.
LOGISTIC_GRID = {
    "c_value": (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0),
    "penalty": ("l1", "l2"),
}
BOOSTING_GRID = {
    "n_trees": (50, 100, 200),
    "learning_rate": (0.001, 0.01, 0.1, 1.0),
    "max_depth": (3, 5, 7, 10),
    "min_split": (2, 5, 10),
    "min_leaf": (1, 2, 4),
    "subsample": (0.8, 0.9, 1.0),
}
