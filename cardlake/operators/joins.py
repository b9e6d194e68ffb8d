"""Join helpers for skewed data, where a single key may account for a large share of the rows.

A side is broadcast only after its rows were counted, or after Spark compared its size with
`spark.sql.autoBroadcastJoinThreshold`; otherwise both sides are shuffled. Left joins are preferred even
when every key matches, because they prevent Spark from broadcasting a fact table whose size it underestimates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from cardlake.functions.measures import ratio
from cardlake.operators.sieve import filter_candidates
from cardlake.workspace import materialise

BROADCAST_KEYS = 200_000


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if `row_count` is small, and a sort-merge join otherwise.

    Stored ids compress too well for Spark's own size check to be reliable.
    """
    return keys_df.hint("broadcast" if row_count <= BROADCAST_KEYS else "merge")


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to `dimension` so that adaptive query execution (AQE) can split a skewed key.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle and
    no downstream step relies on that partitioning. A dimension that was just grouped by the key breaks
    the first condition; a downstream window or aggregate on the key and a time slice breaks the second,
    and inherits the skewed partition. Adding the key's hash to the join condition makes the partitioning
    specific to this join, so both conditions always hold.
    """
    dim_keys = [f"_key_{index}" for index in range(len(keys))]
    # Storing the hash as a column would add eight incompressible bytes to every shuffled row.
    conditions = [
        xxhash64(*keys) == xxhash64(*dim_keys),
        *[col(key) == col(dim_key) for key, dim_key in zip(keys, dim_keys)],
    ]
    joined = facts.join(
        dimension.withColumnsRenamed(dict(zip(keys, dim_keys))), conditions, how
    ).drop(*dim_keys)
    return joined.selectExpr(*keys, f"* EXCEPT ({', '.join(keys)})")


def filter_by_keys(
    facts: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `facts` to `keys_df`. A Bloom filter drops most non-matching rows before the shuffle."""
    keys_df = materialise(keys_df.select(*keys))
    return join_dimension(
        filter_candidates(facts, keys_df, keys), keys_df, keys, "left_semi"
    )


def with_share(
    df: DataFrame, value_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of the sum of `value_col`, either overall or grouped by the `within` columns."""
    df = materialise(df)
    totals = df.groupBy(*within).agg(F.sum(value_col).alias("_total"))
    if not within:
        return df.withColumn(output_col, ratio(value_col, totals.scalar()))
    return join_dimension(df, totals, within).select(
        *df.columns, ratio(value_col, "_total").alias(output_col)
    )
