"""Detect and remove benchmark-contaminated documents using suffix arrays over the training text.

Each task builds a suffix array over its documents, one shard of a few megabytes at a time, and binary-searches
it for every suffix of every benchmark item. Words are compared exactly rather than by hash. The benchmark is
broadcast in size-bounded blocks, with one pass per block; a single block requires no shuffle of the documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window`
consecutive words of an item, or the entire item if it is shorter and has at least one word.
"""

from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardlake.llm.decontamination.search import OVERLAP_SCHEMA, Items, search_shard
from cardlake.llm.support.steps import (
    row_key,
    stored,
    sanitize_text,
    total_bytes,
    unique_column_name,
)
from cardlake.llm.support.tasks import apply_text_udf

WINDOW = 10
BLOCK_BYTES = 16 << 20


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_hit (words in a matched window), item_ids (sorted strings) and matches per document.

    `matches` holds the longest verbatim match with each matched item, with ties broken by earliest position:
    item_id, item_start, start and length, measured in words. `benchmark` must have item_id and text columns.
    Null text is treated as empty in both inputs. Duplicate item IDs appear once in `item_ids`; items with a null
    ID count toward `n_hit` but are omitted from `item_ids`. Returns one row per input row, ignoring other columns.
    """
    overlap_df, overlap_col = _with_overlap(
        docs.select("doc_id", "text"), benchmark, window, block_bytes
    )
    overlap = col(overlap_col)
    return overlap_df.select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        size(overlap["hit_words"]).cast("bigint").alias("n_hit"),
        sort_array(array_distinct(array_compact(overlap["matches"]["item_id"]))).alias(
            "item_ids"
        ),
        sort_array(overlap["matches"]).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` for which `benchmark_overlap` finds no matching window, preserving all columns."""
    overlap_df, overlap_col = _with_overlap(docs, benchmark, window, block_bytes)
    return overlap_df.filter(size(col(overlap_col)["hit_words"]) == 0).drop(overlap_col)


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, str]:
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    n_blocks = (
        total_bytes(items.select(concat_ws(" ", "item_id", "text").alias("text")))
        // block_bytes
        + 1
    )
    item_block = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    overlap_col = unique_column_name(docs, "_found")
    overlap_df = docs.withColumn(
        overlap_col, _block_overlap(items.filter(item_block == 0), window)
    )
    if n_blocks == 1:
        return overlap_df, overlap_col

    # Each additional block needs a separate pass. Only results for matching documents are materialized.
    key_col = unique_column_name(docs, "_key")
    extra_col = unique_column_name(docs, "_more")
    block_dfs = []
    for block_id in range(1, n_blocks):
        block_df = docs.select(
            row_key().alias(key_col),
            _block_overlap(items.filter(item_block == block_id), window).alias(
                extra_col
            ),
        )
        block_dfs.append(
            stored(
                block_df.filter(size(col(extra_col)["hit_words"]) > 0).dropDuplicates(
                    [key_col]
                )
            )
        )
    agg_exprs = [
        flatten(collect_list(col(extra_col)[field])).alias(field)
        for field in ("hit_words", "matches")
    ]
    extra_df = (
        reduce(DataFrame.union, block_dfs)
        .groupBy(key_col)
        .agg(struct(*agg_exprs).alias(extra_col))
    )

    first_overlap = col(overlap_col)
    extra_overlap = col(extra_col)
    merged = first_overlap.withField(
        "hit_words", array_union(first_overlap["hit_words"], extra_overlap["hit_words"])
    )
    merged = merged.withField(
        "matches", concat(first_overlap["matches"], extra_overlap["matches"])
    )
    joined_df = overlap_df.withColumn(key_col, row_key()).join(
        stored(extra_df), key_col, "left"
    )
    return (
        joined_df.withColumn(
            overlap_col, when(extra_overlap.isNull(), first_overlap).otherwise(merged)
        ).drop(key_col, extra_col),
        overlap_col,
    )


def _block_overlap(items: DataFrame, window: int) -> Column:
    """Broadcast one block of items and return each text's overlap with it. The caller must bound the block size."""
    spark = items.sparkSession
    items_table = items.toArrow()
    broadcast_items = spark.sparkContext.broadcast(
        Items.of(
            items_table["item_id"].combine_chunks(),
            items_table["text"].combine_chunks(),
        )
    )
    return apply_text_udf(
        spark,
        sanitize_text(),
        _search_block,
        OVERLAP_SCHEMA,
        items=broadcast_items,
        window=window,
    )


def _search_block(texts: pa.Array, items: Broadcast[Items], window: int) -> pa.Array:
    return search_shard(texts, items.value, window)
