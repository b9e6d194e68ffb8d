"""Vectorized word splitting and hashing of words and word n-grams."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from cardlake.llm.support.arrays import (
    splitmix64,
    counts_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    unpack,
)

SPACE = ord(" ")


def _make_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Byte translation tables that map every word separator to a space. Lowercasing applies only to A-Z.
VERBATIM = _make_separator_table(b" \t\n\v\f\r")
CASELESS = VERBATIM.lower()
ALPHANUMERIC = _make_separator_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass
class Words:
    """The words in a batch of texts, indexed across the batch. `starts` and `ends` are byte offsets into `data`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        raw, sizes = unpack(texts)
        text_offsets = counts_to_offsets(sizes)
        data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        is_word_byte = data != SPACE
        continues_word = is_word_byte & np.roll(is_word_byte, 1)
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte ^ continues_word)
        ends = np.flatnonzero(is_word_byte[:-1] ^ continues_word[1:]) + 1
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, text_offsets)))

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word."""
        return counts_to_offsets(self.counts)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's vocabulary index and the vocabulary."""
        encoded = pack(
            self.data[self.data != SPACE], self.ends - self.starts
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.view(pa.string())

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte lanes."""
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        salt = splitmix64(np.array([seed + 1], np.uint64)) | 1

        def hash_lanes(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64(
                (lanes[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * salt
            )

        lengths = self.ends - self.starts
        hashes = hash_lanes(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        n_extra_lanes = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_lanes)
        lane_offsets = 8 * concat_ranges(1, n_extra_lanes)
        np.add.at(
            hashes,
            word_indices,
            hash_lanes(
                self.starts[word_indices] + lane_offsets,
                lengths[word_indices] - lane_offsets,
            ),
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `length`-word sliding window within a text, and the window count per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of `length` values by repeatedly doubling the window size."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = splitmix64(hashes[:-step] + np.uint64(window_size)) + hashes[step:]
        window_size += step
    return hashes
