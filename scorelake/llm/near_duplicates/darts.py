"""Weighted MinHash signatures computed with DartMinHash.

This follows Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element has a
(weight, rank) plane of pseudorandom points ("darts"), generated by hashing so that they are the
same for all sets. A dart hits a set if it falls below its element's weight, and each signature
coordinate stores the minimum rank of its hits. Two sets then agree in a coordinate with a
probability equal to their weighted Jaccard similarity.
"""

import math

import numpy as np

from scorelake.llm.arrays import repeat_indices, splitmix64

# The CDF of Poisson(1), used to sample the number of darts in a cell of area 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])


def compute_signature(
    elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the minimum dart rank for each of the ``num_hashes`` signature coordinates.

    ``elements`` must be a non-empty array of distinct hashes, and ``weights`` must be positive.
    Darts are generated only up to a rank that is likely to fill all coordinates, so the running
    time is of the order of ``num_hashes * log(num_hashes)`` plus the number of elements, rather
    than their product.
    """
    # Split each element's weight axis into regions of width 1, 2, 4 and so on.
    element_idx, levels = repeat_indices(np.ceil(np.log2(weights + 1)).astype(np.int64))
    region_hashes = splitmix64(elements[element_idx], levels)
    widths = np.ldexp(1.0, levels)
    coverage = (weights[element_idx] + 1) / widths - 1

    max_rank = num_hashes * (math.log(num_hashes) + 2) / weights.sum()
    while True:
        # Split each region's rank axis into rows, so that every cell has area 1.
        region_idx, row_idx = repeat_indices(
            np.ceil(max_rank * widths).astype(np.int64)
        )
        cell_hashes = splitmix64(region_hashes[region_idx], row_idx)
        cell_idx, dart_idx = repeat_indices(
            np.searchsorted(_POISSON_CDF, _to_uniform(cell_hashes))
        )
        dart_hashes = splitmix64(cell_hashes[cell_idx], dart_idx)
        region_idx = region_idx[cell_idx]
        ranks = (row_idx[cell_idx] + _to_uniform(dart_hashes)) / widths[region_idx]
        draws = splitmix64(dart_hashes)
        hits = np.flatnonzero(
            (ranks < max_rank) & (_to_uniform(draws) < coverage[region_idx])
        )

        min_ranks = np.full(num_hashes, np.inf)
        np.minimum.at(
            min_ranks,
            (draws[hits] % np.uint64(num_hashes)).astype(np.int64),
            ranks[hits],
        )
        if min_ranks.max() < np.inf:
            return min_ranks
        max_rank *= 2


def _to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
