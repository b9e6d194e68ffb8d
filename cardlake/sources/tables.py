"""Parquet tables that support full overwrites and partition-level updates."""

import json
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from cardlake.schemas import column_names
from cardlake.sources import files
from cardlake.sources.literals import create_local_df
from cardlake.workspace import run_concurrently

log = logging.getLogger(__name__)

Partition = tuple[int, ...]

_READY_MANIFEST = "partitions.json"
_CLEARED_MARKER = "cleared"
_SETTLED = "settled"


@dataclass(frozen=True)
class Table:
    """A Parquet directory with an explicit schema, so that it can be read even when empty.

    Partition columns are integers. Files are sorted by `sort_by`, so filters on that column can skip most pages.
    If `partition_value` is set, the single partition column is derived from that SQL expression and is not part of
    the schema. Merges append changed rows to the `change_feed` directory. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: str | None = None
    partition_value: str | None = None
    change_feed: str | None = None
    compression: str = "snappy"

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def has_files(self) -> bool:
        return not files.is_empty(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows. Spark determines the position of partition columns, so select columns by name."""
        schema = (
            f"{self.schema}, {self.partition_by[0]} int"
            if self.partition_value
            else self.schema
        )
        return self.spark.read.schema(schema).parquet(self.path)

    def changes(self) -> DataFrame:
        """Stream the rows upserted by merges. Streaming the table's own files would re-emit entire partitions."""
        files.make_folder(self.spark, self.change_feed)
        return self.spark.readStream.schema(self.schema).parquet(
            self.change_feed, recursiveFileLookup=True
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column, if the table has one."""
        if not self.partition_value:
            return df
        return df.withColumn(
            self.partition_by[0], expr(self.partition_value).cast("int")
        )

    def partitions(self) -> set[Partition]:
        """Return the partitions that have a directory. An unpartitioned table has the single partition `()`."""
        partition_paths = {(): self.path}
        for name in self.partition_by:
            partition_paths = {
                (*values, int(child.name.removeprefix(f"{name}="))): child.path
                for values, folder in partition_paths.items()
                for child in files.children(self.spark, folder)
            }
        return set(partition_paths)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partitions of `df`. For monthly partitions, the date range bounds the result size."""
        return {
            tuple(row)
            for row in self.placed(df).select(*self.partition_by).distinct().collect()
        }

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a partition-pruning predicate that restricts a scan to `partitions`."""
        if not (self.partition_by and partitions):
            return lit(bool(partitions))
        return concat_ws("/", *self.partition_by).isin(
            ["/".join(map(str, p)) for p in partitions]
        )

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the entire table, including partitions absent from `df`. Skip the shuffle if `arranged` is set."""
        for entry in self._unsettled():
            files.write_text(self.spark, files.join(entry, _SETTLED), "superseded")
        self._write(df if arranged else self.arranged(df), self.path)

    def overwrite_checked(
        self, df: DataFrame, check: Callable[[DataFrame], None], arranged: bool = False
    ) -> None:
        """Overwrite the entire table, unless `check` raises an exception on the staged rows."""
        self.prepare()
        self.add(df if arranged else self.arranged(df), self.partitions(), check=check)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows for writing: small partitions get one file and large ones are split evenly."""
        if self.partition_by:
            df = self.placed(df).hint("rebalance", *self.partition_by)
        return (
            df.sortWithinPartitions(*self.partition_by, self.sort_by)
            if self.sort_by
            else df
        )

    def appender(self, stream: DataFrame) -> DataStreamWriter:
        """Create a file sink. It must be the table's only writer, as readers see only files in its metadata log."""
        self.prepare()
        writer = stream.writeStream.format("parquet").options(
            path=self.path, compression=self.compression
        )
        return writer.partitionBy(*self.partition_by)

    def add(
        self,
        df: DataFrame,
        replacing: Collection[Partition] = (),
        changed: DataFrame | None = None,
        check: Callable[[DataFrame], None] | None = None,
        unchanged: DataFrame | None = None,
    ) -> None:
        """Write `df`, overwriting the partitions in `replacing`, and append `changed` to the change feed.

        Spark's overwrite deletes a partition before moving the new files in, so a failure in between
        would lose data. Instead, the rows, which may come from the table itself, are staged once in a
        journal next to the table, from which `prepare` can complete an interrupted commit.

        If `changed` is `df` itself, the change feed is copied from the journal to avoid recomputation.
        In that case, pass rows that belong in the table but not in the change feed as `unchanged`.
        """
        entry = files.ManagedFolder(self.spark, self._journal)
        staged = self._staged(entry.path)
        try:
            self._write(df, staged.path)
            writes = []
            if changed is not None and self.change_feed and staged.has_files():
                # `read` lists files eagerly, so it excludes the unchanged rows appended below.
                change_feed_df = staged.read() if changed is df else changed
                writes.append(
                    partial(
                        change_feed_df.write.parquet, files.join(entry.path, "changed")
                    )
                )
            if unchanged is not None:
                writes.append(partial(self._write, unchanged, staged.path, "append"))
            run_concurrently(self.spark, *writes)
            if check:
                check(staged.read())
        except Exception:
            entry.remove()
            raise
        files.write_text(
            self.spark, files.join(entry.path, "draft"), json.dumps(sorted(replacing))
        )
        entry.move("draft", _READY_MANIFEST)
        self._publish(entry.path)
        # Deleting a directory is not atomic, so first rename the manifest that marks the entry as ready.
        entry.move(_READY_MANIFEST, "published")
        entry.remove()

    def prepare(self) -> None:
        """Create the table directory and complete any interrupted commits before a write."""
        files.make_folder(self.spark, self.path)
        for entry in self._unsettled():
            log.warning("finishing an interrupted change of %s", self.path)
            self._publish(entry)
            files.write_text(self.spark, files.join(entry, _SETTLED), "published")

    @property
    def _journal(self) -> str:
        return f"{self.path.rstrip('/')}.journal"

    def _unsettled(self) -> list[str]:
        return [
            entry.path
            for entry in files.children(self.spark, self._journal)
            if files.exists(self.spark, files.join(entry.path, _READY_MANIFEST))
            and not files.exists(self.spark, files.join(entry.path, _SETTLED))
        ]

    def _spec(self, partition: Partition) -> list[str]:
        return [f"{name}={value}" for name, value in zip(self.partition_by, partition)]

    def _staged(self, entry: str) -> "Table":
        return replace(self, path=files.join(entry, "rows"))

    def _publish(self, entry: str) -> None:
        """Commit a journal entry to the table. Safe to retry after a failure at any point."""
        staged = self._staged(entry)
        changed = files.join(entry, "changed")
        marker = files.join(entry, _CLEARED_MARKER)
        if not files.exists(self.spark, marker):
            self._clear(
                json.loads(
                    files.read_text(self.spark, files.join(entry, _READY_MANIFEST))
                )
            )
            files.write_text(self.spark, marker, "")
        specs = [self._spec(partition) for partition in staged.partitions()]
        files.move_contents(
            self.spark,
            {files.join(staged.path, *s): files.join(self.path, *s) for s in specs},
        )
        if files.exists(self.spark, changed):
            files.move_contents(
                self.spark,
                {changed: files.join(self.change_feed, entry.rsplit("/", 1)[1])},
            )

    def _clear(self, partitions: Collection[Partition]) -> None:
        """Truncate partitions whose replacement data is fully staged in the journal."""
        non_empty = [
            p
            for p in partitions
            if not files.is_empty(self.spark, files.join(self.path, *self._spec(p)))
        ]
        if not non_empty:
            return
        df = self.read()
        empty_df = create_local_df(self.spark, [], self.schema).drop(*self.partition_by)
        for partition in non_empty:
            if partition:
                target = f"{{table}} PARTITION ({', '.join(self._spec(partition))})"
                self.spark.sql(
                    f"INSERT OVERWRITE {target} SELECT * FROM {{nothing}}",
                    table=df,
                    nothing=empty_df,
                )
            else:
                self._write(empty_df, self.path)

    def _write(self, df: DataFrame, folder: str, mode: str = "overwrite") -> None:
        writer = df.write.mode(mode).partitionBy(*self.partition_by)
        writer.options(
            compression=self.compression, partitionOverwriteMode="static"
        ).parquet(folder)
