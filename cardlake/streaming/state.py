"""Streaming state partitioned by event time, so that each micro-batch reads only the weeks it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardlake.incremental.compaction import compact
from cardlake.sources.tables import Table

DAYS_PER_WEEK = 7
# Compact a weekly partition once it has this many times its target file count, to keep rewrites rare.
FILES_BEFORE_COMPACTION = 6


class EventState:
    """Event store partitioned by week of the date column `day`. The first column distributes rows across files.

    Each batch is written atomically and reads only earlier batches, so it is safe to interrupt and retry.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, day: str):
        self.day = day
        week_expr = f"floor(unix_date({day}) / {DAYS_PER_WEEK})"
        self.table = Table(
            spark,
            folder,
            f"{schema}, batch bigint",
            ("week",),
            partition_value=week_expr,
        )

    def read(self) -> DataFrame:
        self.table.prepare()
        return self.table.read().drop("batch", "week")

    def near(self, df: DataFrame, margin_days: int, before: int) -> DataFrame:
        """Return rows from earlier batches in the weekly partitions within `margin_days` of any date in `df`."""
        self.table.prepare()
        date_range_expr = f"explode(sequence({self.day} - {margin_days}, {self.day} + {margin_days})) AS {self.day}"
        weeks = self.table.partitions_of(
            df.select(self.day).distinct().selectExpr(date_range_expr)
        )
        return (
            self.table.read()
            .filter(self.table.within(weeks) & (col("batch") < before))
            .drop("batch", "week")
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless a previous attempt already wrote it. `df` is evaluated twice."""
        table = self.table
        table.prepare()
        if (
            table.read()
            .filter(table.within(table.partitions_of(df)) & (col("batch") == batch_id))
            .isEmpty()
        ):
            table.add(
                table.arranged(df.withColumn("batch", lit(batch_id).cast("bigint")))
            )
        compact(table, table.columns[0], patience=FILES_BEFORE_COMPACTION)
