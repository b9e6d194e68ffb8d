"""Detect skewed keys that have too many rows for one task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc


def find_skewed_keys(df: DataFrame, key: str) -> list:
    """Return the non-null values of `key` that would each fill more than half an average shuffle partition.

    The result always has fewer values than twice the number of partitions, regardless of the data.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    # The rollup computes the total, under a null key, in the same pass. A subquery would recompute `df`.
    counts = df.filter(f"{key} IS NOT NULL").rollup(key).count()
    top_counts = dict(counts.orderBy(desc("count")).limit(2 * num_partitions).collect())
    skew_threshold = top_counts.pop(None, 0) / (2 * num_partitions)
    return sorted(
        value for value, count in top_counts.items() if count > skew_threshold
    )
