"""Multi-probe LSH for unit vectors: p-stable hash tables and query-directed probe sequences.

Each vector is projected onto random Gaussian directions, and each projection is quantized into slots. A bucket is one
combination of slots across a table's projections (Datar et al., 2004). A near neighbour outside the query's bucket is
most likely just across the slot boundaries closest to the query, so buckets are probed in ascending order of the sum
of squared distances to the boundaries crossed (Lv et al., 2007).

Given a vector's cosine similarity to the query, its projections are normally distributed. This gives the probability
that it falls in the buckets probed so far, which serves as the stopping criterion (Joly and Buisson, 2008).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Slot indices wrap modulo this value so that buckets can be enumerated. Slots this far apart are rarely both occupied.
_SLOTS = 4
_STEPS = np.arange(-_SLOTS, _SLOTS + 1)
_MAX_PROJECTIONS = 26
# Lookup table for the standard normal CDF, which NumPy does not provide.
_DEVIATIONS = np.linspace(-6, 6, 1201)
_NORMAL_CDF = np.array(
    [math.erfc(-z_score / math.sqrt(2)) / 2 for z_score in _DEVIATIONS]
)


@dataclass(frozen=True)
class MultiprobeConfig:
    """Hashing and probing parameters for multi-probe LSH.

    Attributes:
        tables: Number of hash tables. Each vector is stored and shuffled once per table.
        bucket_rows: Target bucket size for uniformly random vectors. Determines the number of projections, which
            grows with the number of vectors.
        width: Quantization width of a slot.
        recall: Target recall. Probing stops once a vector as close as the query's k-th nearest neighbour would have
            been found with this probability.
    """

    tables: int = 3
    bucket_rows: int = 256
    width: float = 2.0
    recall: float = 0.96
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            1 <= self.tables <= 1024
            and self.bucket_rows >= 1
            and self.width > 0
            and 0 < self.recall <= 1
        ):
            raise ValueError(
                "tables, bucket rows and width must be positive, and the recall above 0 and at most 1"
            )

    def projections(self, rows: int) -> int:
        """Return the number of projections per table for an index of ``rows`` vectors."""
        # Compute the probability that two orthogonal unit vectors hash to the same slot.
        ratio = self.width / math.sqrt(2)
        collision_prob = math.erf(ratio / math.sqrt(2)) + math.sqrt(
            2 / math.pi
        ) / ratio * math.expm1(-(ratio**2) / 2)
        return min(
            max(math.ceil(math.log(self.bucket_rows / rows, collision_prob)), 1),
            _MAX_PROJECTIONS,
        )


class HashTables:
    """LSH tables sized for ``rows`` vectors of the same dimension. Bucket keys are unique across tables."""

    def __init__(self, config: MultiprobeConfig, dimensions: int, rows: int):
        rng = np.random.default_rng(config.seed)
        shape = (config.tables, config.projections(rows))
        self._hashing = config
        self.buckets_per_table = _SLOTS ** shape[1]
        self._directions = rng.standard_normal((*shape, dimensions)) / config.width
        self._shifts = rng.random(shape)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in every table."""
        slots = (
            np.floor(np.inner(unit_vectors, self._directions) + self._shifts).astype(
                np.int64
            )
            % _SLOTS
        )
        strides = _SLOTS ** np.arange(slots.shape[2])[::-1]
        return slots @ strides + self.buckets_per_table * np.arange(slots.shape[1])

    def probe_sequence(
        self, query: np.ndarray, num_probes: int, cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first ``num_probes`` bucket keys per table for a unit query vector, with their hit probabilities.

        A hit probability is the probability that a vector with similarity ``cosine`` to the query is in that bucket.
        The best buckets always extend the best prefixes, so the beam search keeps at most ``num_probes`` candidates.
        """
        positions = self._directions @ query + self._shifts
        query_slots = np.floor(positions)
        step_distances = (
            np.maximum(
                np.abs((query_slots - positions)[..., None] + _STEPS[:-1] + 0.5) - 0.5,
                0,
            )
            ** 2
        )
        means = cosine * (positions - self._shifts) + self._shifts
        std = math.sqrt(max(1 - cosine**2, 1e-18)) / self._hashing.width
        step_probs = np.diff(
            np.interp(
                ((query_slots - means)[..., None] + _STEPS) / std,
                _DEVIATIONS,
                _NORMAL_CDF,
            )
        )
        # Slot indices wrap around, so each is reachable by stepping either up or down.
        slot_distances = np.minimum(
            step_distances[..., :_SLOTS], step_distances[..., _SLOTS:]
        )
        slot_probs = step_probs[..., :_SLOTS] + step_probs[..., _SLOTS:]
        slots = (query_slots.astype(np.int64)[..., None] + np.arange(_SLOTS)) % _SLOTS
        tables = np.arange(len(query_slots))[:, None]

        keys = tables
        distances = np.zeros(tables.shape)
        probs = np.ones(tables.shape)
        for projection in range(query_slots.shape[1]):
            candidate_distances = (
                distances[..., None] + slot_distances[:, projection, None]
            ).reshape(len(query_slots), -1)
            top_k = np.argsort(candidate_distances, axis=1, kind="stable")[
                :, :num_probes
            ]
            parent, step = np.divmod(top_k, _SLOTS)
            keys = keys[tables, parent] * _SLOTS + slots[tables, projection, step]
            distances = candidate_distances[tables, top_k]
            probs = probs[tables, parent] * slot_probs[tables, projection, step]
        return keys, probs

    def further_probes(
        self, query: np.ndarray, num_probed: int, max_probes: int, cosine: float | None
    ) -> np.ndarray:
        """Return each table's bucket keys after the first ``num_probed``, up to ``max_probes`` or the target recall.

        ``cosine`` is the similarity of the query's current k-th nearest neighbour, or None if fewer than k neighbours
        have been found.
        """
        num_probes = max(num_probed, 1) if cosine is not None else max_probes
        while True:
            keys, probs = self.probe_sequence(query, num_probes, cosine or 0.0)
            miss_probs = np.prod(1 - np.cumsum(probs, axis=1), axis=0)
            meets_recall = (miss_probs < 1 - self._hashing.recall) & (
                cosine is not None and self._hashing.recall < 1
            )
            if meets_recall.any() or num_probes >= min(
                max_probes, self.buckets_per_table
            ):
                return keys[
                    :,
                    num_probed : (
                        meets_recall.argmax() + 1 if meets_recall.any() else max_probes
                    ),
                ]
            num_probes = min(4 * num_probes, max_probes)
