"""Exact set similarity search within a single size-bounded block."""

import numpy as np
import pyarrow as pa

from cardlake.llm.support.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)

_WORD_BITS = 64


def min_required_overlap(combined_size, threshold: float):
    """Return the intersection size two sets of this combined size need to reach the Jaccard similarity threshold."""
    return combined_size * threshold / (1 + threshold) - 1e-6


class SetIndex:
    """Inverted index with posting lists for rare elements and bitmaps for frequent ones (large clusters, boilerplate)."""

    def __init__(self, elements: np.ndarray, weights: np.ndarray):
        self._offsets = counts_to_offsets(weights)
        set_idx = parent_indices(weights)
        order = np.argsort(elements)
        is_first = run_starts(elements[order])
        self._holders = set_idx[order]
        self._first_holder = np.flatnonzero(is_first)
        self._number = np.empty(len(order), np.int64)
        self._number[order] = is_first.cumsum() - 1

        counts = np.diff(self._first_holder, append=len(order))
        is_frequent = counts > max(len(weights) // _WORD_BITS, 1)
        self._listed = np.where(is_frequent, 0, counts)
        self._bits = np.zeros(
            (is_frequent.sum() // _WORD_BITS + 1, len(weights)), np.uint64
        )
        frequent_idx = np.flatnonzero(is_frequent[self._number])
        word_idx, bit_idx = np.divmod(
            is_frequent.cumsum()[self._number[frequent_idx]], _WORD_BITS
        )
        np.add.at(
            self._bits.ravel(),
            word_idx * len(weights) + set_idx[frequent_idx],
            1 << bit_idx.view(np.uint64),
        )

    def overlaps(self, row: int) -> np.ndarray:
        """Return the intersection size of every set with the set at `row`."""
        element_ids = self._number[self._offsets[row] : self._offsets[row + 1]]
        postings = self._holders[
            concat_ranges(self._first_holder[element_ids], self._listed[element_ids])
        ]
        bitmap_overlaps = np.bitwise_count(self._bits & self._bits[:, [row]]).sum(
            axis=0, dtype=np.int64
        )
        return bitmap_overlaps + np.bincount(postings, minlength=len(bitmap_overlaps))


def find_spanning_links(block: pa.Table, threshold: float) -> pa.Table:
    """Return edges (a, b) between the clusters of rows flagged `searches` and similar rows; fewer edges than rows."""
    sets = block["elements"].combine_chunks()
    weights = sets.value_lengths().to_numpy().astype(np.int64)
    index = SetIndex(sets.flatten().to_numpy(), weights)
    cluster_ids = block["class"].to_numpy().copy()
    edges = []
    for row in np.flatnonzero(block["searches"].to_numpy()):
        is_similar = index.overlaps(row) >= min_required_overlap(
            weights + weights[row], threshold
        )
        ids_to_merge = np.unique(
            cluster_ids[is_similar & (cluster_ids != cluster_ids[row])]
        )
        edges += [(cluster_ids[row], other_id) for other_id in ids_to_merge]
        cluster_ids[np.isin(cluster_ids, ids_to_merge)] = cluster_ids[row]
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T.copy())))
