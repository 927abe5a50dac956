"""Batched Newton solver that fits many linear models in shared passes over the data.

MLlib fits one linear model at a time, and on these nearly collinear features each takes about a
hundred passes; a grid search of 70 fits would scan the data thousands of times. Here a single pass
aggregates the loss, gradient and Hessian of every unconverged model, and each model then takes a
Newton step from those small aggregates, so the whole search finishes in a few passes.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from weekahead.errors import ConvergenceError
from weekahead.ml.training import TrainingSet

log = logging.getLogger(__name__)

MAX_PASSES = 10_000

# Maximum number of partial aggregates that one task, or the driver, merges in treeReduce.
FAN_IN = 64

# Rows are cached in blocks small enough for the intermediate matrices to fit in the CPU cache.
ROWS_PER_BLOCK = 1024


@dataclass(frozen=True)
class SmoothedLoss:
    """Softplus loss ``width * log(1 + exp((corner - y * margin) / width))``, ``y`` in {-1, 1}.

    The loss is minimized for each smoothing width in ``widths`` in turn, until the expected
    decrease from a step is less than ``tolerance`` times the objective.
    """

    corner: float
    widths: tuple[float, ...]
    tolerance: float


LOG_LOSS = SmoothedLoss(corner=0.0, widths=(1.0,), tolerance=1e-7)

# Hinge loss has no curvature for Newton's method, so approximate it with decreasing smoothing.
HINGE_LOSS = SmoothedLoss(corner=1.0, widths=(0.5, 0.2, 0.08, 0.03), tolerance=5e-4)


@dataclass(frozen=True, eq=False)
class OptimizationProblem:
    """Minimize ``c_value * sum(loss) + sum(l1 * |w|) + sum(l2 * w**2) / 2``.

    The intercept is not regularized. ``inputs`` transforms a raw feature matrix into the model's
    inputs; ``l1`` and ``l2`` hold one penalty per input. Rows whose fold is in ``held_out`` are
    excluded.
    """

    inputs: Callable[[np.ndarray], np.ndarray]
    loss: SmoothedLoss
    c_value: float
    l1: np.ndarray
    l2: np.ndarray
    held_out: range = range(0)
    max_passes: int = MAX_PASSES


def solve(
    train: TrainingSet, problems: Sequence[OptimizationProblem]
) -> list[np.ndarray]:
    """Return the optimal weights for each problem, with the intercept last.

    Raises ``ConvergenceError`` if any problem does not converge within its ``max_passes``.
    """
    states, n_passes = [_SolverState(problem) for problem in problems], 0
    depth = max(math.ceil(math.log(train.n_partitions, FAN_IN)), 1)
    with _cached_blocks(train) as blocks:
        while active_states := [state for state in states if not state.finished]:
            if any(n_passes >= state.problem.max_passes for state in active_states):
                raise ConvergenceError(
                    f"A linear model has not converged after {n_passes} passes."
                )
            probes = [
                (state.problem, state.trial, state.widths[0]) for state in active_states
            ]
            totals = blocks.map(partial(_evaluate_block, probes)).treeReduce(
                np.add, depth
            )
            end_offsets = np.cumsum([state.n_totals for state in active_states])
            for state, state_totals in zip(
                active_states, np.split(totals, end_offsets[:-1])
            ):
                state.advance(state_totals)
            n_passes += 1
    log.info("Fitted %d linear models in %d passes", len(problems), n_passes)
    return [state.weights for state in states]


@contextmanager
def _cached_blocks(train: TrainingSet) -> Iterator[RDD]:
    """Yield an RDD of (fold, label, features) matrices, persisted for reuse across passes."""
    columns = ("fold", "label", *train.features)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack(batch.columns)
            for start in range(0, len(matrix), ROWS_PER_BLOCK):
                yield pa.record_batch(
                    {"block": [matrix[start : start + ROWS_PER_BLOCK].tobytes()]}
                )

    numeric_df = train.rows.selectExpr(*(f"double(`{name}`)" for name in columns))
    serialized_rdd = numeric_df.mapInArrow(serialize_blocks, "block binary").rdd
    blocks = serialized_rdd.map(
        lambda row: np.frombuffer(row.block).reshape(-1, len(columns))
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def _evaluate_block(
    probes: Sequence[tuple[OptimizationProblem, np.ndarray, float]], block: np.ndarray
) -> np.ndarray:
    """Return each probe's loss, gradient and Hessian on one block, concatenated in a flat array."""
    fold = block[:, 0]
    label = block[:, 1]
    features = block[:, 2:]
    totals, last_transform, held_out = [], None, None
    for problem, weights, width in probes:
        if last_transform != problem.inputs:
            last_transform, held_out = problem.inputs, None
            all_inputs = np.column_stack(
                [problem.inputs(features), np.ones(len(block))]
            )
        if held_out != problem.held_out:
            held_out = problem.held_out
            is_train = (fold < held_out.start) | (fold >= held_out.stop)
            y = 2 * label[is_train] - 1
            inputs = all_inputs if is_train.all() else all_inputs[is_train]
        margin_violation = (problem.loss.corner - y * (inputs @ weights)) / width
        loss = np.logaddexp(0, margin_violation)
        sigmoid = np.exp(margin_violation - loss)
        weighted_inputs = inputs * np.sqrt(sigmoid * (1 - sigmoid) / width)[:, None]
        totals += [
            [width * loss.sum()],
            -(y * sigmoid) @ inputs,
            (weighted_inputs.T @ weighted_inputs).ravel(),
        ]
    return np.concatenate(totals)


class _SolverState:
    """Solver state for one problem: the best weights so far and the next trial weights."""

    def __init__(self, problem: OptimizationProblem):
        self.problem = problem
        self.l1 = np.append(problem.l1, 0.0)
        self.l2 = np.append(problem.l2, 0.0)
        self.widths = list(problem.loss.widths)
        self.weights = self.trial = np.zeros(len(self.l1))
        self.objective = math.inf
        self.n_totals = 1 + len(self.l1) + len(self.l1) ** 2

    @property
    def finished(self) -> bool:
        return not self.widths

    def advance(self, totals: np.ndarray) -> None:
        """Take a proximal Newton step, or backtrack, given the totals evaluated at ``trial``."""
        trial, n_weights = self.trial, len(self.trial)
        (loss,), gradient, hessian = np.split(
            self.problem.c_value * totals, [1, 1 + n_weights]
        )
        objective = loss + self.l1 @ abs(trial) + self.l2 @ trial**2 / 2
        if objective > self.objective:
            self.trial = self.weights + (trial - self.weights) / 3
            return
        gradient = gradient + self.l2 * trial
        hessian = hessian.reshape(n_weights, n_weights)
        # Damping keeps the step defined for collinear or constant inputs; the optimum is the same.
        hessian = hessian + np.diag(
            self.l2 + 1e-10 * (hessian.trace() / n_weights + 1e-6)
        )
        next_weights = _solve_l1_quadratic(
            hessian, hessian @ trial - gradient, self.l1, trial
        )
        expected_decrease = gradient @ (trial - next_weights) + self.l1 @ (
            abs(trial) - abs(next_weights)
        )
        self.weights, self.objective, self.trial = trial, objective, next_weights
        if expected_decrease <= self.problem.loss.tolerance * max(
            objective, self.problem.c_value
        ):
            self.weights, self.objective = next_weights, math.inf
            self.widths.pop(0)


def _solve_l1_quadratic(
    hessian: np.ndarray, linear_term: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimize ``w'Hw / 2 - linear_term'w + l1'|w|`` exactly, using feature-sign search.

    See Lee, Battle, Raina and Ng, "Efficient sparse coding algorithms" (2006).
    """
    weights = start.copy()
    signs = np.sign(start) * (l1 > 0)
    for _ in range(20 * len(start)):
        active = (signs != 0) | (l1 == 0)
        candidate = np.zeros(len(start))
        candidate[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (linear_term - l1 * signs)[active]
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if len(sign_flips):
            step_sizes = weights[sign_flips] / (weights - candidate)[sign_flips]
            weights += step_sizes.min() * (candidate - weights)
            first_flip = sign_flips[step_sizes.argmin()]
            weights[first_flip] = signs[first_flip] = 0
            continue
        weights = candidate
        neg_gradient = linear_term - hessian @ candidate
        kkt_violation = np.where(active, 0, abs(neg_gradient) - l1 * (1 + 1e-9))
        if kkt_violation.max() <= 0:
            break
        signs[kkt_violation.argmax()] = np.sign(neg_gradient[kkt_violation.argmax()])
    return weights
