"""Executor-side functions for detecting repeated passages. See `passages` for the algorithm.

Fingerprints are deduplicated within each chunk of documents before the shuffle. This limits skew: even a
passage that makes up a third of the corpus adds only one entry per chunk to its bucket.
"""

import numpy as np
import pyarrow as pa

from cardlake.llm.support.arrays import (
    splitmix64,
    parent_indices,
    pack,
    concat_ranges,
    run_starts,
    unpack,
)
from cardlake.llm.support.parcels import ShufflePayloads, to_structured_array
from cardlake.llm.support.steps import KEY_BYTES
from cardlake.llm.support.words import VERBATIM, Words, rolling_hashes

_KEY = np.dtype(f"V{KEY_BYTES}")
_POSITION = np.dtype([("key", _KEY), ("word", "<i4")])
_PROBE = np.dtype("<u4")
_BLOCK = np.dtype([("print", _PROBE), ("place", _POSITION)])
_WINDOW = np.dtype([("long", "<u8"), ("short", "<u4")])
_POSITIONED_WINDOW = np.dtype([("print", _WINDOW), ("place", _POSITION)])

PROBE_DTYPES = {"probes": _PROBE, "blocks": _BLOCK, "known_hits": _POSITION}
EXTENSION_DTYPES = {"singles": _POSITIONED_WINDOW, "repeats": _WINDOW}
POSITION_SCHEMA = "key binary, word int"


def block_length(window: int) -> int:
    """Return the largest block length for which every window contains a full block, regardless of alignment."""
    return (window + 1) // 2


def blocks_and_probes(chunk: pa.RecordBatch, window: int) -> ShufflePayloads:
    """Emit each document's blocks with their positions, and each block-length rolling hash as a hash-only probe."""
    block_size = block_length(window)
    words = Words.of(chunk["text"], VERBATIM)
    hashes = rolling_hashes(words.hashes(), block_size)
    probes = np.sort(hashes[words.windows(block_size)[0]])

    n_blocks = np.where(words.counts >= window, words.counts // block_size, 0)
    doc_idx = parent_indices(n_blocks)
    word_idx = concat_ranges(0, n_blocks) * block_size
    block_hashes = hashes[words.offsets[doc_idx] + word_idx]
    positions = _build_positions(chunk, doc_idx, word_idx)
    is_hit = _is_repeated(block_hashes, probes)
    probes = probes[run_starts(probes)]
    return {
        "probes": (probes, probes.astype(_PROBE)),
        "blocks": (
            block_hashes[~is_hit],
            to_structured_array(_BLOCK, block_hashes[~is_hit], positions[~is_hit]),
        ),
        "known_hits": (
            splitmix64(block_hashes[is_hit] + np.arange(is_hit.sum(), dtype=np.uint64)),
            positions[is_hit],
        ),
    }


def hit_blocks(
    probes: np.ndarray, blocks: np.ndarray, known_hits: np.ndarray
) -> pa.Table:
    """Locate a bucket's blocks that match a probe from another position. A hash collision only costs an extension."""
    is_hit = _is_repeated(blocks["print"], np.sort(probes))
    return _positions_to_table(np.concatenate([blocks["place"][is_hit], known_hits]))


def extended_hits(chunk: pa.RecordBatch, window: int) -> ShufflePayloads:
    """Extend each matched block to its enclosing windows. Windows unique within the chunk include their positions."""
    words = Words.of(chunk["text"], VERBATIM)
    starts = candidate_window_starts(words, chunk["hits"], window)
    long_hashes, routing_hashes = (
        rolling_hashes(words.hashes(seed), window)[starts] for seed in (1, 2)
    )
    order, is_first, is_unique = _sort_and_group_pairs(long_hashes, routing_hashes)
    unique_idx = np.sort(order[is_unique])
    duplicate_idx = order[is_first & ~is_unique]
    fingerprints = to_structured_array(_WINDOW, long_hashes, routing_hashes)
    doc_idx = words.texts[starts[unique_idx]]
    positions = _build_positions(
        chunk, doc_idx, starts[unique_idx] - words.offsets[doc_idx]
    )
    return {
        "singles": (
            routing_hashes[unique_idx],
            to_structured_array(
                _POSITIONED_WINDOW, fingerprints[unique_idx], positions
            ),
        ),
        "repeats": (routing_hashes[duplicate_idx], fingerprints[duplicate_idx]),
    }


def unmatched_windows(singles: np.ndarray, repeats: np.ndarray) -> pa.Table:
    """Return the positions of a bucket's globally unique windows, where match extension stops."""
    order, _, is_unique = _sort_and_group_pairs(
        *[
            np.concatenate([singles["print"][field], repeats[field]])
            for field in _WINDOW.names
        ]
    )
    unmatched_idx = order[is_unique]
    return _positions_to_table(
        singles["place"][unmatched_idx[unmatched_idx < len(singles)]]
    )


def candidate_window_starts(words: Words, hits: pa.Array, window: int) -> np.ndarray:
    """Return the sorted start offsets of windows whose first full block is in the per-document `hits` lists."""
    doc_idx, word_idx = flatten_word_positions(hits)
    min_start = np.maximum(word_idx - block_length(window) + 1, 0)
    max_start = np.minimum(word_idx, words.counts[doc_idx] - window)
    return np.sort(
        concat_ranges(
            words.offsets[doc_idx] + min_start, np.maximum(max_start - min_start + 1, 0)
        )
    )


def flatten_word_positions(position_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an array column into the row index and value of each element."""
    return parent_indices(
        position_lists.value_lengths().fill_null(0).to_numpy()
    ), position_lists.flatten().to_numpy().astype(np.int64)


def _is_repeated(targets: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        np.searchsorted(sorted_values, targets, "right")
        - np.searchsorted(sorted_values, targets)
        > 1
    )


def _sort_and_group_pairs(
    primary: np.ndarray, secondary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs' sort order, plus masks in that order for first occurrences and pairs that occur only once."""
    order = np.lexsort((secondary, primary))
    is_first = run_starts(primary[order], secondary[order])
    return order, is_first, is_first & np.roll(is_first, -1)


def _build_positions(
    chunk: pa.RecordBatch, doc_idx: np.ndarray, word_idx: np.ndarray
) -> np.ndarray:
    return to_structured_array(
        _POSITION, unpack(chunk["key"], _KEY)[0][doc_idx], word_idx
    )


def _positions_to_table(positions: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "key": pack(positions["key"], np.ones(len(positions), int)),
            "word": positions["word"].copy(),
        }
    )
