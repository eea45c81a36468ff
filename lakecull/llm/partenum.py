"""PartEnum signatures (Arasu et al., 2006): sufficiently similar sets are guaranteed to share a signature.

Given the sizes of two sets, a Jaccard similarity threshold bounds their Hamming distance. The feature space is
partitioned into groups of three cells, and each signature hashes a set's features in two cells of one group. A single
differing feature changes two of its group's signatures, so at least two differences are needed to change all three.

Using more groups than the minimum enables prefix filtering. All sets use the same signature ordering, with the most
rare features first, and each set keeps the shortest prefix that cannot be entirely changed within the distance bound.
The first signature shared by two similar sets is then in both prefixes. Empty and boilerplate signatures, which would
generate false-positive candidate pairs, sort last and are rarely emitted.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import lru_cache

import numpy as np

from lakecull.llm.arrays import isin_sorted, mix

_CELLS_PER_GROUP = 3
# Groups per allowed differing feature; must be at least 0.5 for correctness.
_GROUPS_PER_DIFFERENCE = 0.75
_RARE_WEIGHT = 1024


def compute_signatures(
    features: np.ndarray, threshold: Fraction, common_features: np.ndarray
) -> np.ndarray:
    """Compute the signatures of a set of 64-bit feature hashes in ascending order. An empty set has no signatures.

    Sets are bucketed into power-of-two size bands, each with its own partitioning of the feature space. A pair is
    matched in the larger set's band. ``common_features`` lists, in ascending order, the features not treated as rare;
    the choice does not affect correctness.
    """
    size = len(features)
    if not size:
        return features
    hash_sums = np.zeros(size + 1, np.uint64)
    weight_sums = np.zeros(size + 1, np.int64)
    features.cumsum(out=hash_sums[1:])
    np.where(isin_sorted(features, common_features), 1, _RARE_WEIGHT).cumsum(
        out=weight_sums[1:]
    )

    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = size * denominator // numerator
    signatures = []
    for band in range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1):
        bounds, salts = _compute_band_cells(band, numerator, denominator)
        cell_offsets = features.searchsorted(bounds)
        cell_offsets[-1] = size
        order = (-_leave_one_out_sums(weight_sums[cell_offsets])).argsort(kind="stable")
        ranks = np.sort(order.argsort().reshape(-1, _CELLS_PER_GROUP))
        # Changing a group's signatures in the prefix takes one difference once its first is included, two with its last.
        prefix_cutoffs = np.sort(ranks[:, :: _CELLS_PER_GROUP - 1], axis=None)
        cutoff = prefix_cutoffs[
            _max_hamming_distance(
                size + min(max_match_size, 2**band), numerator, denominator
            )
        ]
        signatures.append(
            (_leave_one_out_sums(hash_sums[cell_offsets]) + salts)[order[: cutoff + 1]]
        )
    return np.concatenate(signatures)


def _max_hamming_distance(combined_size: int, shared: int, whole: int) -> int:
    return combined_size * (whole - shared) // (whole + shared)


@lru_cache(maxsize=64)
def _compute_band_cells(
    band: int, shared: int, whole: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a band's cell boundaries and per-cell salts that distinguish signatures across cells and bands."""
    num_cells = _CELLS_PER_GROUP * math.ceil(
        _GROUPS_PER_DIFFERENCE * (_max_hamming_distance(2 * 2**band, shared, whole) + 1)
    )
    return np.arange(num_cells + 1, dtype=np.uint64) * (2**64 // num_cells), mix(
        np.arange(num_cells) + (band << 48)
    )


def _leave_one_out_sums(prefix_sums: np.ndarray) -> np.ndarray:
    """For each cell, return the sum of the other cells in its group, given prefix sums at the cell boundaries."""
    group_sums = (
        prefix_sums[_CELLS_PER_GROUP::_CELLS_PER_GROUP]
        - prefix_sums[:-1:_CELLS_PER_GROUP]
    )
    return group_sums.repeat(_CELLS_PER_GROUP) - (prefix_sums[1:] - prefix_sums[:-1])
