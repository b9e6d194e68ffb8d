"""Materialisation, row key and running total helpers for corpus-wide jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    spark_partition_id,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from cardlake.sources.literals import create_local_df
from cardlake.workspace import materialise

KEY_BYTES = 12

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_saved_cleanup_settings: dict[SparkSession, str] = {}


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in the block, and restore the previous setting afterwards."""
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _saved_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP)
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                spark.conf.set(_SHUFFLE_CLEANUP, _saved_cleanup_settings.pop(spark))


def stored(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Materialise `df` in the shared folder, so a job needs disk for only one step's shuffle files at a time."""
    with shuffles_released(df.sparkSession):
        return materialise(df, large_rows)


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def row_key() -> Column:
    """Hash doc_id and text into a key of `KEY_BYTES` bytes.

    The key distinguishes documents with duplicate or null ids. Rows with the same id and text share a key.
    """
    key_json = to_json(struct("doc_id", xxhash64("text").alias("content")))
    return substring(unhex(md5(key_json)), 1, KEY_BYTES)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_parallelism(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def total_bytes(df: DataFrame, column: str = "text") -> int:
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def with_offsets(
    df: DataFrame, order_by: Sequence[str], size_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `size_col` over all preceding rows. `order_by` must order the rows without ties.

    Rows are range-partitioned and summed within each partition. Only partition totals are collected to the driver.
    """
    partitioned = stored(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = sorted(partitioned.groupBy("_range").agg(F.sum(size_col)).collect())
    base_offsets = zip(
        [partition_id for partition_id, _ in totals],
        accumulate((total for _, total in totals), initial=0),
    )
    running_total = F.sum(size_col).over(
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = partitioned.join(
        broadcast(
            create_local_df(df.sparkSession, base_offsets, "_range int, _base bigint")
        ),
        "_range",
    )
    return joined.select(
        *df.columns, (col("_base") + running_total - col(size_col)).alias(output_col)
    )
