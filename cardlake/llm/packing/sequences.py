"""Pack documents into fixed-length sequences so that adjacent documents are similar.

Documents are concatenated in Hilbert key order, and the token stream is split every `length` tokens.
Only keys and sizes are range-sorted; token ids are shuffled once, in the join with their stream offsets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from cardlake.llm.packing.curve import Curve
from cardlake.llm.support.arrays import (
    rechunk_batches,
    parent_indices,
    pack,
    concat_ranges,
    unpack,
)
from cardlake.llm.support.steps import stored, sanitize_text, with_offsets
from cardlake.llm.support.tasks import map_batches
from cardlake.llm.support.tokenizing import SharedTokenizer

_ID_BYTES = 4
_DOCUMENT_SCHEMA = (
    "doc_id bigint, content bigint, curve_key bigint, doc_tokens bigint, ids binary"
)
_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint,
    offset bigint, curve_key bigint"""


def pack_along_curve(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    curve: Curve = Curve(),
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Every sequence but the last is full.

    Columns: doc_id, start (token offset in the document), length, ids (little-endian uint32), doc_tokens,
    sequence_id, offset (in the sequence) and curve_key. `end_id` is appended to each document's token ids, so
    null or empty text produces one token. All rows are packed, including those with null or duplicate ids.
    Ties on the curve key are broken by `doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path, end_id)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("content"),
        sanitize_text().alias("text"),
    )
    tokenized = map_batches(
        texts,
        _tokenize_with_curve_keys,
        _DOCUMENT_SCHEMA,
        tokenizer=tokenizer,
        curve=curve,
    )
    documents = stored(tokenized.withColumn("row", monotonically_increasing_id()))

    offsets = with_offsets(
        documents.drop("ids"),
        ["curve_key", "doc_id", "content", "row"],
        "doc_tokens",
        "place",
    )
    docs_with_offsets = documents.drop("content").join(
        offsets.select("row", "place"), "row", "left"
    )
    return map_batches(
        docs_with_offsets,
        _split_at_sequence_boundaries,
        _PIECE_SCHEMA,
        length=length,
        dtype=tokenizer.dtype,
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, ids padded to `length`, and per-piece doc_ids and offsets."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        rpad(
            token_ids, _ID_BYTES * length, lit(pad_id.to_bytes(_ID_BYTES, "little"))
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _tokenize_with_curve_keys(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, curve: Curve
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text"):
        ids, counts = tokenizer.encode(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "content": chunk["content"],
                "curve_key": curve.keys(ids, counts, tokenizer.size),
                "doc_tokens": counts,
                "ids": pack(ids, counts),
            }
        )


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], length: int, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "ids"):
        ids, sizes = unpack(chunk["ids"], dtype)
        doc_starts = chunk["place"].to_numpy()
        piece_counts = (doc_starts + sizes - 1) // length - doc_starts // length + 1
        doc_indices = parent_indices(piece_counts)
        sequence_ids = concat_ranges(doc_starts // length, piece_counts)
        piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
        lengths = (
            np.minimum((doc_starts + sizes)[doc_indices], (sequence_ids + 1) * length)
            - piece_starts
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": lengths,
                "ids": pack(ids.astype("<u4"), lengths),
                "doc_tokens": sizes[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts - sequence_ids * length,
                "curve_key": chunk["curve_key"].take(doc_indices),
            }
        )
