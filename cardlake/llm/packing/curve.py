"""Map documents onto a space-filling curve based on their token frequencies."""

from dataclasses import dataclass

import numpy as np

from cardlake.llm.packing.hilbert import hilbert_keys
from cardlake.llm.support.arrays import splitmix64

# With this slope, the logistic function approximates the standard normal CDF to within 0.01.
_NORMAL_SLOPE = 1.702


@dataclass(frozen=True)
class Curve:
    """Hashes tokens into `features` buckets and projects the counts to `dimensions` coordinates of `bits` bits."""

    features: int = 512
    dimensions: int = 6
    bits: int = 10
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.dimensions * self.bits <= 63:
            raise ValueError("dimensions times bits must lie between 1 and 63")

    def keys(self, ids: np.ndarray, counts: np.ndarray, vocab_size: int) -> np.ndarray:
        """Compute each document's Hilbert key from the concatenated token ids. Documents must be non-empty."""
        token_to_feature = (
            splitmix64(np.arange(vocab_size, dtype=np.uint64) + self.seed)
            % self.features
        ).astype(np.int64)
        flat_indices = token_to_feature.take(ids)
        flat_indices += np.repeat(np.arange(len(counts)) * self.features, counts)
        feature_counts = np.bincount(
            flat_indices, minlength=len(counts) * self.features
        ).reshape(-1, self.features)
        # Square roots of relative frequencies downweight common tokens and give unit vectors, whose Gaussian projections
        # are standard normal. The grid therefore needs no corpus statistics, and a key never depends on other documents.
        vectors = np.sqrt(feature_counts / counts[:, None])
        projection = np.random.default_rng(self.seed).standard_normal(
            (self.dimensions, self.features)
        )
        points = np.einsum("df,af->da", vectors, projection)
        cells = (1 << self.bits) / (1 + np.exp(-_NORMAL_SLOPE * points))
        return hilbert_keys(
            np.minimum(cells, (1 << self.bits) - 1).astype(np.int64), self.bits
        )
