"""BagMinHash signatures for estimating the weighted Jaccard similarity of weighted sets (bags).

Each element has one Poisson process per integer unit of weight, and each point of a process is
assigned to one signature component. A bag's value for a component comes from the earliest such
point among the units in the bag. Two bags match on a component exactly when the earliest point of
their union lies in their intersection, which makes the estimate unbiased. The processes are the
leaves of a binary tree that is expanded lazily, only where a point can still affect the signature.

See Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018).
"""

import math
from collections.abc import Iterator

import numpy as np

from weekahead.llm.batches import GOLDEN_GAMMA, mix64

MAX_WEIGHT = 1 << 32
_UNSET = np.iinfo(np.uint64).max


def compute_signatures(
    bag_ids: np.ndarray,
    element_hashes: np.ndarray,
    weights: np.ndarray,
    n_components: int,
) -> np.ndarray:
    """Return one row of 32-bit signature components for each bag in ``0 .. max(bag_ids)``.

    The input arrays have one entry per bag and distinct element: the bag ID, the element's 64-bit
    hash and its positive integer weight. Every bag must be non-empty.
    """
    total_weights = np.bincount(bag_ids, weights)
    min_points = np.full((len(total_weights), n_components), _UNSET)
    # Most bags fill every component within this time horizon. The rest retry with it doubled.
    horizons = n_components * (math.log(n_components) + 3) / total_weights
    while len(bag_ids):
        leaves = _find_leaf_processes(element_hashes, weights, horizons[bag_ids])
        for entry_idx, time, random_bits in _generate_points(
            *leaves, horizons[bag_ids]
        ):
            point_hash = mix64(random_bits)
            component = ((point_hash >> 32) * np.uint64(n_components) >> 32).astype(
                np.int64
            )
            # Pack the time into the high bits; positive floats sort the same as their bit patterns.
            packed_points = (
                time.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            ) | (point_hash & 0xFFFFFFFF)
            np.minimum.at(
                min_points.ravel(),
                bag_ids[entry_idx] * n_components + component,
                packed_points,
            )
        is_incomplete = (min_points == _UNSET).any(axis=1)[bag_ids]
        bag_ids = bag_ids[is_incomplete]
        element_hashes = element_hashes[is_incomplete]
        weights = weights[is_incomplete]
        horizons = 2 * horizons
    return min_points.astype(np.uint32)


def _to_uniform(random_bits: np.ndarray) -> np.ndarray:
    return ((random_bits >> 11).view(np.int64) + 1) * 2.0**-53


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(_to_uniform(random_bits))


def _find_leaf_processes(
    element_hashes: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the entry index, first arrival time and seed of each leaf process within the horizon.

    Only leaves within the entry's weight are included. A process over the weight interval
    ``(low, high]`` has rate ``high - low``. When it is split, one child inherits its first point
    with probability proportional to its rate, and the other restarts from that time. The tree is
    skewed to the left because most weights are 1.
    """
    entry_idx = np.arange(len(element_hashes))
    seed = mix64(element_hashes + GOLDEN_GAMMA)
    low = np.zeros(len(entry_idx), np.int64)
    high = np.full(len(entry_idx), MAX_WEIGHT)
    time = _to_exponential(seed) / MAX_WEIGHT
    leaves = []
    while len(entry_idx):
        split = np.minimum(np.maximum(2 * low, 1), (low + high) >> 1)
        inherit_bits = mix64(seed + GOLDEN_GAMMA)
        gap_bits = mix64(seed - GOLDEN_GAMMA)
        left_inherits = _to_uniform(inherit_bits) * (high - low) <= split - low
        gap = _to_exponential(gap_bits)
        children = []
        for start, stop, inherits, random_bits in (
            (low, split, left_inherits, inherit_bits),
            (split, high, ~left_inherits, gap_bits),
        ):
            child_time = np.where(inherits, time, time + gap / (stop - start))
            active = np.flatnonzero(
                (start < weights[entry_idx]) & (child_time <= horizons[entry_idx])
            )
            children.append(
                (
                    entry_idx[active],
                    child_time[active],
                    mix64(random_bits[active]),
                    start[active],
                    stop[active],
                )
            )
        nodes = [np.concatenate(pair) for pair in zip(*children)]
        is_leaf = nodes[4] - nodes[3] == 1
        leaves.append([field[is_leaf] for field in nodes[:3]])
        entry_idx, time, seed, low, high = (field[~is_leaf] for field in nodes)
    return [np.concatenate(field) for field in zip(*leaves)]


def _generate_points(
    entry_idx: np.ndarray, time: np.ndarray, seed: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the entry index, time and random bits of points within the horizon, in growing batches."""
    yield entry_idx, time, seed
    n_drawn = 1
    while len(entry_idx):
        batch_size = max(n_drawn // 4, 1)
        seed_offsets = GOLDEN_GAMMA * np.arange(
            n_drawn, n_drawn + batch_size, dtype=np.uint64
        )
        random_bits = mix64(seed_offsets[:, None] + seed)
        times = time + np.cumsum(_to_exponential(random_bits), axis=0)
        in_horizon = times <= horizons[entry_idx]
        yield np.broadcast_to(entry_idx, in_horizon.shape)[in_horizon], times[
            in_horizon
        ], random_bits[in_horizon]
        active = np.flatnonzero(in_horizon[-1])
        entry_idx = entry_idx[active]
        time = times[-1][active]
        seed = seed[active]
        n_drawn = n_drawn + batch_size
