"""Multi-probe LSH with Gaussian (2-stable) projections and query-directed probing (Lv et al., 2007)."""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.texts import concat_ranges

# Maximum number of projections that a probe shifts across their nearest slot boundary.
_MAX_PERTURBATIONS = 3
_TRIALS = 1000
_HASH_BATCH_SIZE = 1024
_MAX_SLOT = 2.0**62


class LshConfig(NamedTuple):
    """LSH parameters: the number of ``tables``, ``projections`` per key, and ``probes`` per query across all tables."""

    tables: int = 48
    projections: int = 14
    probes: int = 2048
    seed: int = 42


class LshHasher:
    """LSH hash functions for a given configuration, vector dimension and slot ``width``."""

    def __init__(self, config: LshConfig, dimension: int, width: float):
        rng = np.random.default_rng([config.seed, dimension])
        shape = (config.tables, config.projections)
        self.layout = config
        self.directions = rng.standard_normal((dimension, *shape)) / width
        self.offsets = rng.random(shape)
        # A key is a randomly weighted sum of slot indices, so moving to an adjacent slot changes it by one weight.
        # A per-table salt distinguishes keys from different tables.
        self.weights = rng.integers(-(2**63), 2**63, shape)
        self.salts = rng.integers(-(2**63), 2**63, config.tables)
        perturbations = [
            axes
            for n in range(_MAX_PERTURBATIONS + 1)
            for axes in combinations(range(config.projections), n)
        ]
        self.steps = np.array(
            [
                [axis in axes for axis in range(config.projections)]
                for axes in perturbations
            ]
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys_at(self._positions(vectors))

    def probe_keys(self, query: np.ndarray) -> np.ndarray:
        """Return bucket keys to probe, most likely first, by total squared distance to the boundaries crossed."""
        positions = self._positions(query)
        fractions = positions - np.floor(positions)
        scores = (np.minimum(fractions, 1 - fractions) ** 2 @ self.steps.T).ravel()
        top_probes = np.argpartition(scores, min(self.layout.probes, len(scores)) - 1)[
            : self.layout.probes
        ]
        table_ids, perturbation_ids = np.divmod(
            top_probes[np.argsort(scores[top_probes])], len(self.steps)
        )
        key_deltas = np.where(fractions < 0.5, -self.weights, self.weights)
        return self._keys_at(positions)[table_ids] + (
            key_deltas[table_ids] * self.steps[perturbation_ids]
        ).sum(axis=1)

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip(
            np.tensordot(vectors, self.directions, 1) + self.offsets,
            -_MAX_SLOT,
            _MAX_SLOT,
        )

    def _keys_at(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.weights).sum(
            axis=-1
        ) + self.salts


class LshIndex:
    """An LSH index over one shard of vectors."""

    def __init__(self, hasher: LshHasher, vectors: np.ndarray):
        batches = np.array_split(vectors, len(vectors) // _HASH_BATCH_SIZE + 1)
        keys = np.concatenate([hasher.keys(batch) for batch in batches]).ravel()
        order = np.argsort(keys)
        self.hasher = hasher
        self.keys = keys[order]
        self.rows = order // hasher.layout.tables

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the buckets probed for ``query`` across all tables."""
        probes = self.hasher.probe_keys(query)
        starts, ends = (
            np.searchsorted(self.keys, probes, side) for side in ("left", "right")
        )
        return np.flatnonzero(
            np.bincount(self.rows[concat_ranges(starts, ends - starts)])
        )


def calibrate_slot_width(
    config: LshConfig, dimension: int, distance: float, target_recall: float
) -> float:
    """Return the smallest slot width that finds a neighbour at ``distance`` with probability ``target_recall``.

    Recall depends only on the ratio of distance to width, so it is estimated by simulation on random pairs.
    """
    hasher = LshHasher(config, dimension, 1.0)
    rng = np.random.default_rng(config.seed)
    queries, directions = rng.standard_normal((2, _TRIALS, dimension))
    queries, directions = queries * 1000, directions / np.linalg.norm(
        directions, axis=1, keepdims=True
    )
    probe_keys = [np.sort(hasher.probe_keys(query)) for query in queries]

    def estimate_recall(ratio: float) -> float:
        pairs = zip(probe_keys, hasher.keys(queries + ratio * directions))
        return np.mean(
            [
                (probes.take(probes.searchsorted(keys), mode="clip") == keys).any()
                for probes, keys in pairs
            ]
        )

    low, high = 1e-3, 10.0
    while high > 1.01 * low:
        middle = (low * high) ** 0.5
        low, high = (
            (middle, high)
            if estimate_recall(middle) >= target_recall
            else (low, middle)
        )
    return distance / low
