"""Exact global ranking that avoids the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from cardlake.sources.literals import create_local_df
from cardlake.workspace import materialise


def with_rank(df: DataFrame, order: Sequence[Column | str]) -> tuple[DataFrame, int]:
    """Return `df` with a 1-based `rank` column, and its row count. `order` must not have ties.

    Rows are numbered within each partition after a distributed sort. Only the partition sizes and first
    positions are collected to the driver, where they are converted to per-partition offsets.
    """
    position_cols = {
        "_part": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    numbered = materialise(df.orderBy(*order).withColumns(position_cols))
    partition_stats = sorted(
        numbered.groupBy("_part").agg(F.min("_position"), F.count("*")).collect()
    )
    starts = [0, *accumulate(size for _, _, size in partition_stats)]
    offsets = [
        (partition_id, start + 1 - min_position)
        for (partition_id, min_position, _), start in zip(partition_stats, starts)
    ]
    ranked = numbered.join(
        create_local_df(df.sparkSession, offsets, "_part int, _shift bigint"), "_part"
    )
    return (
        ranked.select(*df.columns, (col("_position") + col("_shift")).alias("rank")),
        starts[-1],
    )


def ceil_percent(count: int, percent: int) -> int:
    """Return `percent` percent of `count`, rounded up."""
    return -(-count * percent // 100)
