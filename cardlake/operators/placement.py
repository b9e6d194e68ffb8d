"""Prepare rows for a partitioned write with as little shuffling as possible.

When an input split has enough rows of one output partition to fill a file, they are written without a shuffle.
Input order affects how many rows are shuffled, but never which rows are written.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id

from cardlake.operators.dedup import keep_least
from cardlake.operators.sieve import mark_candidates, find_duplicate_keys
from cardlake.workspace import materialised

SPLIT_ID = "_split"

# Minimum number of rows that justifies a separate output file.
_FILE_ROWS = 10_000
# A partitioned write sorts the rows of each task. This many rows fit in a task's memory.
_TASK_ROWS = 1_500_000


def with_split_id(rows: DataFrame) -> DataFrame:
    """Add each row's input split id. Cache the result so that all downstream steps see the same ids."""
    return rows.withColumn(SPLIT_ID, spark_partition_id())


def _max_split_size(rows: DataFrame) -> int:
    [(max_size,)] = (
        with_split_id(rows).groupBy(SPLIT_ID).count().agg(F.max("count")).collect()
    )
    return max_size or 0


def _subdivide_splits(rows: DataFrame, max_split_size: int) -> DataFrame:
    num_buckets = -(-max_split_size // _TASK_ROWS)
    if num_buckets <= 1:
        return rows
    bucket = pmod(F.hash(rows.columns[0]), lit(num_buckets))
    return reduce(
        DataFrame.union,
        [rows.filter(bucket == bucket_id) for bucket_id in range(num_buckets)],
    )


def partition_for_write(source_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Prepare stored rows to be written per input split.

    Oversized splits are divided across tasks. If all splits are small, the rows are rebalanced instead.
    """
    max_split_size = _max_split_size(source_df)
    return (
        source_df.hint("rebalance", *partition_by)
        if max_split_size < _FILE_ROWS
        else _subdivide_splits(source_df, max_split_size)
    )


@contextmanager
def least_in_place(
    rows: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    order: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Deduplicate with `keep_least`, shuffling only duplicate keys and rows that would produce small files.

    `rows` must be the cached output of `with_split_id`. Small-file rows with a unique key skip deduplication
    and go directly to the task that writes their partition.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return keep_least(df.select(*columns), keys, order)

    def with_shuffle_flags(df: DataFrame) -> DataFrame:
        return mark_candidates(
            mark_candidates(df, duplicate_keys, keys, "_repeated"),
            small_files,
            file_keys,
            "_scattered",
        )

    columns = rows.drop(SPLIT_ID).columns
    max_split_size = _max_split_size(rows)
    if max_split_size < _FILE_ROWS:
        yield deduplicate(rows).hint("rebalance", *partition_by)
        return
    file_keys = [SPLIT_ID, *partition_by]
    needs_shuffle = expr("_repeated OR _scattered")
    small_file_counts = (
        rows.groupBy(*file_keys).count().filter(col("count") < _FILE_ROWS)
    )
    with materialised(find_duplicate_keys(rows, keys)) as duplicate_keys, materialised(
        small_file_counts
    ) as small_files:
        unshuffled_df = with_shuffle_flags(
            _subdivide_splits(rows, max_split_size)
        ).filter(~needs_shuffle)
        unique_df = (
            with_shuffle_flags(rows)
            .filter("_scattered AND NOT _repeated")
            .select(*columns)
        )
        shuffled_df = deduplicate(with_shuffle_flags(rows).filter("_repeated")).union(
            unique_df
        )
        yield unshuffled_df.select(*columns).union(
            shuffled_df.hint("rebalance", *partition_by)
        )
