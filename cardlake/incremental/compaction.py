"""Compact the small files of a partitioned table without changing its rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from cardlake.layers.feeds import TRANSACTIONS
from cardlake.layers.transactions import MONTH
from cardlake.operators.joins import join_dimension
from cardlake.quality.deliveries import control_totals
from cardlake.sources.literals import create_local_df
from cardlake.sources.tables import Partition, Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_layout(table: Table) -> dict[Partition, tuple[int, int]]:
    """Return the data file count and total bytes per partition, using only the file listing."""
    if not table.has_files():
        return {}
    files_df = table.spark.read.format("binaryFile").load(table.path)
    sizes_df = files_df.groupBy(*table.partition_by).agg(F.count("*"), F.sum("length"))
    return {
        tuple(partition): (count, size)
        for *partition, count, size in sizes_df.collect()
    }


def compact(
    table: Table, key: str, target_bytes: int = TARGET_FILE_BYTES, patience: int = 1
) -> set[Partition]:
    """Compact and return the partitions with more than `patience` times the target file count for their size.

    Rows are hash-distributed across a partition's new files by `key` and sorted by it. The old files are
    retained until all new ones are complete, so an interruption at any point loses no data.
    """
    table.prepare()
    plan, total_files = [], 0
    for partition, (file_count, size_bytes) in sorted(file_layout(table).items()):
        target_files = math.ceil(size_bytes / target_bytes)
        if file_count > patience * target_files:
            plan.append((*partition, total_files, target_files))
            total_files += target_files
    fragmented_partitions = {tuple(partition) for *partition, _, _ in plan}
    if plan:
        schema = ", ".join(
            f"{name} int" for name in (*table.partition_by, "_first_file", "_files")
        )
        df = table.read().filter(table.within(fragmented_partitions))
        planned_df = join_dimension(
            df, create_local_df(table.spark, plan, schema), table.partition_by
        )
        file_number = col("_first_file") + pmod(F.hash(key), col("_files"))
        sorted_df = planned_df.repartitionById(
            total_files, file_number
        ).sortWithinPartitions(*table.partition_by, key)
        table.add(sorted_df.select(*df.columns), replacing=fragmented_partitions)
    return fragmented_partitions


def compaction_report(
    transactions: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a transaction table and return monthly control totals with file counts before and after."""
    layout_before = file_layout(transactions)
    compact(transactions, TRANSACTIONS.key, target_bytes)
    file_counts = [
        (*month, layout_before[month][0], count)
        for month, (count, _) in file_layout(transactions).items()
    ]
    schema = "transaction_year int, transaction_month int, files_before bigint, files_after bigint"
    return control_totals(transactions.read()).join(
        create_local_df(transactions.spark, file_counts, schema), [*MONTH]
    )
