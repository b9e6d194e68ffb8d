"""An append-only table with idempotent batch writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardlake.sources import files
from cardlake.sources.literals import create_local_df
from cardlake.sources.tables import Table


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table with one `batch=<number>` partition per batch.

    A batch that reads only earlier batches and overwrites its own partition is idempotent,
    so it can safely be retried after an interruption.
    """

    spark: SparkSession
    path: str
    schema: str

    def batches(self) -> list[int]:
        return sorted(
            int(entry.name.removeprefix("batch="))
            for entry in files.children(self.spark, self.path)
        )

    def write_batches(self, df: DataFrame) -> None:
        """Write multiple batches in one job, partitioned by the `batch` column. Each task writes one file per batch."""
        writer = df.write.mode("overwrite").partitionBy("batch")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def write(self, batch: int, df: DataFrame) -> DataFrame:
        """Overwrite the batch's partition and return it as read back from storage."""
        self._table(batch).overwrite(df)
        return self.read_batch(batch)

    def read_batch(self, batch: int) -> DataFrame:
        table = self._table(batch)
        return table.read() if table.exists() else self._no_rows()

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than `before`."""
        if not files.exists(self.spark, self.path):
            return self._no_rows()
        df = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(self.path)
        return (df if before is None else df.filter(f"batch < {before}")).drop("batch")

    def previous(self, batch: int) -> DataFrame:
        """Read the latest batch before `batch`, or return an empty DataFrame if there is none."""
        earlier_batches = [batch_id for batch_id in self.batches() if batch_id < batch]
        return (
            self.read_batch(earlier_batches[-1]) if earlier_batches else self._no_rows()
        )

    def _no_rows(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)

    def _table(self, batch: int) -> Table:
        return Table(self.spark, files.join(self.path, f"batch={batch}"), self.schema)
