"""Word-level suffix array over a shard of documents, with vectorized binary search for phrases."""

import numpy as np

from cardlake.llm.support.arrays import run_starts

END_OF_DOCUMENT = 0


class SuffixArray:
    """`tokens` holds positive word IDs with `END_OF_DOCUMENT` after each document; `order` lists the sorted suffixes."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = sorted_suffixes(tokens)

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Narrow each range of suffixes sharing a `depth`-word prefix to those whose next word equals its target."""
        low = self._first_at_least(low, high, depth, targets)
        return low, self._first_at_least(low, high, depth, targets + 1)

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low


def sorted_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied (Larsson and Sadakane, 2007).

    Each `END_OF_DOCUMENT` is treated as a unique sentinel, so comparisons never cross a document boundary.
    """
    size = len(tokens)
    is_end = tokens == END_OF_DOCUMENT
    keys = np.where(is_end, np.cumsum(is_end) - 1, tokens + is_end.sum()).astype(
        np.int64
    )
    # Pack as many tokens as fit into one integer key for the initial sort.
    bits_per_token = int(keys.max(initial=1)).bit_length()
    prefix_length = 63 // bits_per_token
    padded = np.append(keys, np.zeros(prefix_length, np.int64))
    for offset in range(1, prefix_length):
        keys = keys << bits_per_token | padded[offset : offset + size]

    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_first = run_starts(keys[key_order])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_first, tied, 0))
        tied = tied[~(is_first & np.roll(is_first, -1))]
        keys = rank[order[tied]] * size + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order
