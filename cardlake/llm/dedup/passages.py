"""Find and remove passages that occur more than once in a corpus, using fixed-block anchors.

1. Each document is split into non-overlapping blocks of half a window, so every window contains a full block.
2. The blocks are probed with a rolling hash at every word. A repeated window's block is hit by every other
   occurrence of that window, so probes need no positions and cost four bytes per word.
3. Each hit is extended in both directions, one window per step, and only these windows are compared, using
   fingerprints of more than 96 bits. An extension stops at the first unmatched window.
4. The remaining windows are merged into maximal repeated spans.

Occurrences are counted rather than paired, so the work is linear however often a passage is repeated.
Words are split on ASCII whitespace and compared without normalisation.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, when

from cardlake.llm.dedup import anchors
from cardlake.llm.support.arrays import (
    to_list_array,
    counts_to_offsets,
    pack,
    to_struct_array,
    unpack,
)
from cardlake.llm.support.parcels import exchange
from cardlake.llm.support.steps import (
    row_key,
    stored,
    sanitize_text,
    total_bytes,
    unique_column_name,
)
from cardlake.llm.support.tasks import apply_text_udf
from cardlake.llm.support.words import VERBATIM, Words
from cardlake.operators.joins import join_dimension

WINDOW = 35
# Bytes of input text per fingerprint bucket. This bounds the memory of the task that compares a bucket.
BUCKET_TEXT_BYTES = 8 << 20

_REMOVAL_SCHEMA = "struct<n_words: bigint, n_removed: bigint, spans: array<struct<start: bigint, length: bigint>>, text: string>"


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return each document's doc_id, n_words, n_removed, spans (start and length in words) and deduplicated text.

    A word is removed if it is part of `window` consecutive words that also occur at any other position, in the
    same document or another; all occurrences are removed. Each row counts as a document, so duplicate rows count
    as repeats, and null ids get no special treatment. A null text has no words and yields an empty string. Other
    columns are ignored, and empty input yields empty output.
    """
    result_df, result_col = _with_removal_result(
        docs.select("doc_id", "text"), window, count_all=True
    )
    return result_df.select("doc_id", f"{result_col}.*")


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW, length_column: str = "n_chars"
) -> DataFrame:
    """Remove `repeated_passages` from `text`, and drop the rows that lose all their words as a result.

    Whitespace in the remaining text is preserved, and `length_column` is recomputed if present. Rows without
    repeats (including null texts) and all other columns are unchanged.
    """
    result_df, result_col = _with_removal_result(docs, window, count_all=False)
    result = col(result_col)
    is_unchanged = result["n_removed"] == 0
    filtered_df = result_df.filter(
        is_unchanged | (result["n_removed"] < result["n_words"])
    )
    if length_column in docs.columns:
        length = F.length(result["text"]).cast(docs.schema[length_column].dataType)
        filtered_df = filtered_df.withColumn(
            length_column, when(is_unchanged, col(length_column)).otherwise(length)
        )
    return filtered_df.withColumn(
        "text", when(is_unchanged, col("text")).otherwise(result["text"])
    ).drop(result_col)


def _with_removal_result(
    docs: DataFrame, window: int, count_all: bool
) -> tuple[DataFrame, str]:
    """Add a `_REMOVAL_SCHEMA` column and also return its name. Texts without hits are only read if `count_all`."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    key_col, positions_col, result_col = (
        unique_column_name(docs, name) for name in ("_key", "_marks", "_cut")
    )
    positions_df = _find_hits_and_stops(docs, window).select(
        col("key").alias(key_col), struct("hits", "stops").alias(positions_col)
    )
    joined_df = docs.withColumn(key_col, row_key()).join(positions_df, key_col, "left")
    hits = col(positions_col)["hits"]
    stops = col(positions_col)["stops"]
    text = (
        sanitize_text()
        if count_all
        else when(hits.isNull(), "").otherwise(sanitize_text())
    )
    result = apply_text_udf(
        docs.sparkSession,
        text,
        _remove_passages,
        _REMOVAL_SCHEMA,
        hits,
        stops,
        window=window,
    )
    return (
        joined_df.withColumn(result_col, result).drop(key_col, positions_col),
        result_col,
    )


def _find_hits_and_stops(docs: DataFrame, window: int) -> DataFrame:
    """Return the start positions of hit blocks and of windows that stop an extension, per document with a hit."""
    n_buckets = total_bytes(docs) // BUCKET_TEXT_BYTES + 1

    def find_positions(
        df: DataFrame, emit: Callable, dtypes: dict, compare: Callable, output_col: str
    ) -> DataFrame:
        positions_df = exchange(
            df,
            partial(emit, window=window),
            dtypes,
            compare,
            anchors.POSITION_SCHEMA,
            n_buckets,
        )
        return stored(
            positions_df.groupBy("key").agg(collect_set("word").alias(output_col))
        )

    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    hits = find_positions(
        texts,
        anchors.blocks_and_probes,
        anchors.PROBE_DTYPES,
        anchors.hit_blocks,
        "hits",
    )
    # Force a sort-merge join: hits grow with the corpus but compress well, so Spark might otherwise broadcast them.
    hit_texts = join_dimension(texts, hits.hint("merge"), ["key"], "inner")
    stops = find_positions(
        hit_texts,
        anchors.extended_hits,
        anchors.EXTENSION_DTYPES,
        anchors.unmatched_windows,
        "stops",
    )
    return stored(hits.join(stops, "key", "left")).hint("merge")


def _remove_passages(
    texts: pa.Array, hits: pa.Array, stops: pa.Array, window: int
) -> pa.Array:
    words = Words.of(texts, VERBATIM)
    doc_idx, word_idx = anchors.flatten_word_positions(stops)
    starts = np.setdiff1d(
        anchors.candidate_window_starts(words, hits, window),
        words.offsets[doc_idx] + word_idx,
        assume_unique=True,
    )

    doc_idx = words.texts[starts]
    is_new_span = (np.diff(starts, prepend=0) > window) | (
        np.diff(doc_idx, prepend=-1) != 0
    )
    doc_idx = doc_idx[is_new_span]
    span_starts = starts[is_new_span]
    span_ends = starts[np.roll(is_new_span, -1)] + window
    spans = to_struct_array(
        start=span_starts - words.offsets[doc_idx], length=span_ends - span_starts
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=np.bincount(doc_idx, span_ends - span_starts, len(texts)).astype(
            np.int64
        ),
        spans=to_list_array(spans, np.bincount(doc_idx, minlength=len(texts))),
        text=_remove_spans(texts, words, doc_idx, span_starts, span_ends),
    )


def _remove_spans(
    texts: pa.Array,
    words: Words,
    doc_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Remove word spans and their trailing whitespace, or the preceding whitespace for a span that ends the text."""
    data, sizes = unpack(texts)
    at_text_start = starts == words.offsets[doc_idx]
    at_text_end = ends == words.offsets[doc_idx + 1]
    byte_starts = np.where(
        at_text_end & ~at_text_start, words.ends[starts - 1], words.starts[starts]
    )
    byte_ends = np.where(
        at_text_end,
        counts_to_offsets(sizes)[doc_idx + 1],
        words.starts.take(ends, mode="clip"),
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return pack(
        data[keep_mask],
        sizes
        - np.bincount(doc_idx, byte_ends - byte_starts, len(texts)).astype(np.int64),
    ).view(pa.string())
