"""Weighted word shingles and locality-sensitive hashing (LSH) buckets for finding similar texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cardlake.llm.dedup.dart_minhash import compute_signatures
from cardlake.llm.support.arrays import (
    to_list_array,
    splitmix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from cardlake.llm.support.words import CASELESS, Words, rolling_hashes


@dataclass(frozen=True)
class Similarity:
    """Weighted Jaccard similarity over shingles of `words` words, each weighted by its occurrence count.

    Words are split on ASCII whitespace, and A-Z is lowercased. A shorter text, even one without words,
    is a single shingle. A pair shares no bucket with probability (1 - similarity**rows)**bands: by
    default 5 in a million at the threshold, and 6 in a billion at 0.85.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 40
    rows: int = 6

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket keys, one hash per band of its signature."""
        signatures = compute_signatures(
            *self._weighted_shingles(texts), self.bands * self.rows
        ).view(np.uint64)
        keys = (
            splitmix64(
                signatures + splitmix64(np.arange(signatures.shape[1], dtype=np.uint64))
            )
            .reshape(-1, self.rows)
            .sum(axis=1)
        )
        return to_list_array(keys.view(np.int64), np.full(len(texts), self.bands))

    def elements(self, texts: pa.Array) -> pa.Array:
        """Return one hash per shingle occurrence in each text, so that set Jaccard equals weighted Jaccard."""
        shingles, weights, counts = self._weighted_shingles(texts)
        occurrence_hashes = np.repeat(shingles, weights).view(np.int64) + concat_ranges(
            0, weights
        )
        return to_list_array(
            occurrence_hashes, np.add.reduceat(weights, counts_to_offsets(counts)[:-1])
        )

    def _weighted_shingles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words.of(texts, CASELESS)
        padded_counts = np.maximum(words.counts, self.words)
        hashes = np.insert(
            words.hashes(),
            np.repeat(words.offsets[1:], padded_counts - words.counts),
            0,
        )
        shingle_counts = padded_counts - self.words + 1
        shingles = rolling_hashes(hashes, self.words)[
            concat_ranges(counts_to_offsets(padded_counts)[:-1], shingle_counts)
        ]
        for start, end in pairwise(counts_to_offsets(shingle_counts).tolist()):
            shingles[start:end].sort()
        text_idx = parent_indices(shingle_counts)
        unique_idx = np.flatnonzero(run_starts(shingles, text_idx))
        return (
            shingles[unique_idx],
            np.diff(unique_idx, append=len(shingles)),
            np.bincount(text_idx[unique_idx]),
        )
