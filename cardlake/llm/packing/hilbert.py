"""Hilbert curve indexing: points with nearby indices are also close in space (Skilling, 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates below 2**bits. Requires dimensions * bits <= 63."""
    axes = cells.T.astype(np.int64)
    # From the coarsest level down, rotate and reflect the lower bits into the frame of their enclosing sub-cube.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # Decode the interleaved bits, which are the Gray code of the Hilbert index.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
