"""Prefilter rows by key without shuffling them, so that only candidate matches reach an exact operation.

The keys are broadcast as a Bloom filter of bounded size. There are no false negatives, but the false positive
rate rises once there are tens of millions of keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

_FILTER_WORDS = 1 << 20


def mark_candidates(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag all rows whose keys are in `keys_df`, plus a few false positives. Matching is null-safe."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    dtypes = dict(df.dtypes)
    # Use a bit mask because modulo is nullable: its null check would be pushed into `keys_df`, preventing shuffle reuse.
    word_expr = f"shiftright({hash_expr}, 18) & {_FILTER_WORDS - 1} AS _word"
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    # Equal values produce the same hash only if they have the same type.
    cast_keys = keys_df.selectExpr(
        *[f"try_cast({key} AS {dtypes[key]}) AS {key}" for key in keys]
    )
    bloom_filter = (
        cast_keys.selectExpr(word_expr, f"{bits_expr} AS _bits")
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_bits"))
    )
    joined = df.selectExpr("*", word_expr).join(
        bloom_filter.hint("broadcast"), "_word", "left"
    )
    return joined.withColumn(
        flag_col, expr(f"(({bits_expr}) & ~coalesce(_bits, 0L)) = 0")
    ).drop("_word", "_bits")


def filter_candidates(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose keys are in `keys_df`, plus a few false positives."""
    return (
        mark_candidates(df, keys_df, keys, "_candidate")
        .filter("_candidate")
        .drop("_candidate")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], threshold: int = 1
) -> DataFrame:
    """Return the keys that occur more than `threshold` times. Non-key columns are not shuffled."""
    return df.groupBy(*keys).count().filter(col("count") > threshold).select(*keys)
