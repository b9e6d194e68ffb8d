"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element has a (weight, rank) quadrant in which hashing generates random points ("darts") at unit density.
A dart hits a set if it lies within the set's weight for that element. Each dart is assigned to one
signature coordinate, which keeps its minimum-rank hit. The probability that two sets agree in a coordinate
then equals their weighted Jaccard similarity.

The weight axis is split into regions of doubling width, and each region into unit-area cells. Only
cells below a rank limit are visited, so a set of n elements costs O(n + k log k) for k coordinates.
"""

import math

import numpy as np

from cardlake.llm.support.arrays import (
    splitmix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
)

_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_CELLS_PER_BATCH = 1 << 15
# With k * (ln k + _SPARE_DARTS) darts, about 5% of sets leave a coordinate empty and need a higher rank limit.
_SPARE_DARTS = 3
# Lookup table from 16 random bits to a cell's dart count: the inverse CDF of the Poisson distribution with mean 1.
_DARTS_IN_CELL = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, counts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return each set's minimum dart rank in each of `n_hashes` coordinates. A rank identifies its dart.

    The sets are concatenated: each has `counts` distinct 64-bit `elements` (at least one) with positive `weights`.
    """
    offsets = counts_to_offsets(counts)
    expected_darts = n_hashes * (math.log(n_hashes) + _SPARE_DARTS)
    rank_limits = expected_darts / np.bincount(
        parent_indices(counts), weights, len(counts)
    )
    signatures = np.empty((len(counts), n_hashes))
    pending = np.arange(len(counts))
    while len(pending):
        for batch in (
            pending[batch_slice]
            for batch_slice in slice_by_size(
                counts[pending] + int(expected_darts), _CELLS_PER_BATCH
            )
        ):
            element_idx = concat_ranges(offsets[batch], counts[batch])
            signatures[batch] = _earliest_darts(
                elements[element_idx],
                weights[element_idx],
                counts[batch],
                rank_limits[batch],
                n_hashes,
            )
        pending = pending[signatures[pending].max(axis=1) > rank_limits[pending]]
        rank_limits *= 2
    return signatures


def _earliest_darts(
    elements: np.ndarray,
    weights: np.ndarray,
    counts: np.ndarray,
    rank_limits: np.ndarray,
    n_hashes: int,
) -> np.ndarray:
    n_regions = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_idx = parent_indices(n_regions)
    level = concat_ranges(0, n_regions)
    set_idx = parent_indices(counts)[element_idx]
    width = 2.0**level
    fill_ratio = (weights[element_idx] - (width - 1)) / width
    region_seeds = splitmix64(elements[element_idx] + level.view(np.uint64) * _STRIDE)

    n_cells = np.ceil(rank_limits[set_idx] * width).astype(np.int64)
    region_idx = parent_indices(n_cells)
    cell_offset = concat_ranges(0, n_cells)
    cell_seeds = splitmix64(
        region_seeds[region_idx] + cell_offset.view(np.uint64) * _STRIDE
    )

    n_darts = _DARTS_IN_CELL.take((cell_seeds >> 48).view(np.int64))
    cell_idx = parent_indices(n_darts)
    darts = splitmix64(
        cell_seeds[cell_idx] + concat_ranges(1, n_darts).view(np.uint64) * _STRIDE
    )
    region_idx = region_idx[cell_idx]
    # Dart bit layout: 16 bits for its weight offset in the region, 16 for its coordinate, 32 for its rank in the cell.
    is_hit = (darts & 0xFFFF) < fill_ratio[region_idx] * (1 << 16)
    coordinate = (darts >> 16 & 0xFFFF).view(np.int64) * n_hashes >> 16
    rank = (cell_offset[cell_idx] + (darts >> 32) * 2.0**-32) / width[region_idx]

    min_ranks = np.full(len(counts) * n_hashes, np.inf)
    np.minimum.at(
        min_ranks,
        set_idx[region_idx] * n_hashes + coordinate,
        np.where(is_hit, rank, np.inf),
    )
    return min_ranks.reshape(-1, n_hashes)
