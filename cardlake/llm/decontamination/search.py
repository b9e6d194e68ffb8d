"""Search one shard of training documents for every suffix of every benchmark item."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardlake.llm.decontamination.suffix_array import (
    END_OF_DOCUMENT,
    SuffixArray,
    sorted_suffixes,
)
from cardlake.llm.support.arrays import (
    to_list_array,
    parent_indices,
    concat_ranges,
    run_starts,
    slice_by_size,
    to_struct_array,
)
from cardlake.llm.support.words import ALPHANUMERIC, Words

OVERLAP_SCHEMA = """struct<n_words: bigint, hit_words: array<bigint>,
    matches: array<struct<item_id: string, item_start: bigint, start: bigint, length: bigint>>>"""

_ABSENT = -1
_OCCURRENCES_PER_BATCH = 1 << 19


@dataclass
class Items:
    """Tokenized benchmark items with their own vocabulary and sorted suffixes. Each ends with `END_OF_DOCUMENT`."""

    ids: pa.Array
    vocabulary: pa.Array
    tokens: np.ndarray
    counts: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> "Items":
        words = Words.of(texts, ALPHANUMERIC)
        word_ids, vocabulary = words.numbered()
        tokens = np.insert(word_ids + 1, words.offsets[1:], END_OF_DOCUMENT)
        return cls(ids, vocabulary, tokens, words.counts, sorted_suffixes(tokens))


def search_shard(texts: pa.Array, items: Items, window: int) -> pa.Array:
    """Return each text's word count, word positions in matched windows, and longest match with each matched item."""
    words = Words.of(texts, ALPHANUMERIC)
    word_ids, vocabulary = words.numbered()
    shard = SuffixArray(np.insert(word_ids + 1, words.offsets[1:], END_OF_DOCUMENT))
    shard_token_ids = (
        pc.add(pc.index_in(items.vocabulary, value_set=vocabulary), 1)
        .fill_null(_ABSENT)
        .to_numpy()
    )
    query_tokens = np.insert(shard_token_ids, END_OF_DOCUMENT, _ABSENT)[items.tokens]
    text_indices = parent_indices(words.counts + 1)
    word_positions = concat_ranges(0, words.counts + 1)
    item_indices = parent_indices(items.counts + 1)
    item_word_positions = concat_ranges(0, items.counts + 1)

    match_ends = np.zeros(len(text_indices), np.int64)
    match_batches = [np.zeros((5, 0), np.int64)]
    for length, suffixes, positions in _iter_matches(
        shard, items, query_tokens, window
    ):
        match_ends[positions] = positions + length
        columns = (
            text_indices[positions],
            item_indices[suffixes],
            np.full(len(positions), length),
            word_positions[positions],
            item_word_positions[suffixes],
        )
        match_batches.append(_longest_matches(np.stack(columns)))
    text_idx, item_idx, length, start, item_start = _longest_matches(
        np.concatenate(match_batches, axis=1)
    )
    hit_positions = np.flatnonzero(
        np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    )

    matches = to_struct_array(
        item_id=items.ids.take(item_idx),
        item_start=item_start,
        start=start,
        length=length,
    )
    return to_struct_array(
        n_words=words.counts,
        hit_words=to_list_array(
            word_positions[hit_positions],
            np.bincount(text_indices[hit_positions], minlength=len(texts)),
        ),
        matches=to_list_array(matches, np.bincount(text_idx, minlength=len(texts))),
    )


def _iter_matches(
    shard: SuffixArray, items: Items, query_tokens: np.ndarray, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, item suffixes, shard positions) for matches of at least one window, by ascending length.

    Each suffix's search range is narrowed one word at a time, and its occurrences are emitted just before it shrinks.
    """
    item_indices = parent_indices(items.counts + 1)
    min_lengths = np.minimum(items.counts, window)
    suffixes = items.suffixes
    suffixes = suffixes[query_tokens[suffixes] != _ABSENT]
    low, high = np.zeros(len(suffixes), np.int64), np.full(
        len(suffixes), len(shard.order)
    )
    depth = 0
    while len(suffixes):
        # The suffixes are sorted, so those with a common prefix are adjacent and share one binary search.
        next_tokens = query_tokens[suffixes + depth]
        is_first = run_starts(low, next_tokens)
        next_low, next_high = np.stack(
            shard.narrow(low[is_first], high[is_first], depth, next_tokens[is_first])
        )[:, is_first.cumsum() - 1]
        emit_idx = np.flatnonzero(
            (next_high - next_low < high - low)
            & (depth >= min_lengths[item_indices[suffixes]])
        )
        # Repeated text within an item produces several suffixes with the same range; only the earliest is needed.
        emit_idx = emit_idx[np.argsort(suffixes[emit_idx])]
        emit_idx = emit_idx[
            np.unique(
                item_indices[suffixes[emit_idx]] * len(shard.order) + low[emit_idx],
                return_index=True,
            )[1]
        ]
        for batch in (
            emit_idx[batch_slice]
            for batch_slice in slice_by_size(
                high[emit_idx] - low[emit_idx], _OCCURRENCES_PER_BATCH
            )
        ):
            sizes = high[batch] - low[batch]
            yield depth, np.repeat(suffixes[batch], sizes), shard.order[
                concat_ranges(low[batch], sizes)
            ]
        is_active = next_low < next_high
        suffixes, low, high, depth = (
            suffixes[is_active],
            next_low[is_active],
            next_high[is_active],
            depth + 1,
        )


def _longest_matches(matches: np.ndarray) -> np.ndarray:
    text_idx, item_idx, length, start, item_start = matches
    matches = matches[:, np.lexsort((item_start, start, -length, item_idx, text_idx))]
    return np.ascontiguousarray(matches[:, run_starts(matches[0], matches[1])])
