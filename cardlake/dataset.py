"""Query data sources: a loaded lake or a Parquet snapshot of the bronze layer.

Queries take a session and a folder and call `open_dataset`. On a lake they scan the stored silver
tables; on a snapshot they derive the same rows from the raw text at query time.
"""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardlake.functions.parsing import read_id
from cardlake.lake import Lake, read_feed, silver_by_month
from cardlake.layers import gold, labels, transactions
from cardlake.layers.feeds import (
    CARDS,
    CATEGORIES,
    FEEDS,
    LABELS,
    TRANSACTIONS,
    USERS,
    Feed,
)
from cardlake.layers.runs import Run
from cardlake.operators.fields import source_columns
from cardlake.operators.json_members import explode_entries, parse_member
from cardlake.operators.placement import partition_for_write
from cardlake.operators.skew import find_skewed_keys
from cardlake.sources import files
from cardlake.sources.csv_folders import write_csv
from cardlake.sources.documents import (
    list_empty_documents,
    read_documents,
    write_documents,
)
from cardlake.sources.large_json import read_member
from cardlake.sources.tables import Table
from cardlake.workspace import materialise, run_concurrently

# Bronze sources with no corresponding silver table.
_CARD_UPDATES = "card_updates"
_TRANSACTION_FILES = "transaction_files"
_INCREMENTAL_SOURCES = (
    TRANSACTIONS.name,
    LABELS.name,
    _CARD_UPDATES,
    _TRANSACTION_FILES,
)
# Snapshot table names for the sources that are stored as whole files.
_FILE_TABLES = {
    CATEGORIES.name: "mcc_files",
    LABELS.name: "label_files",
    _TRANSACTION_FILES: _TRANSACTION_FILES,
}

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 100 * 1024


class Dataset(ABC):
    """Interface to one issuer's bronze and silver data."""

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Return the raw input to `feed.clean`. Transactions and labels include a `delivery_date`."""

    @abstractmethod
    def raw_card_updates(self) -> DataFrame:
        """Return the weekly card extracts with their `delivery_date`."""

    @abstractmethod
    def label_files(self) -> DataFrame:
        """Return `file_name`, `delivery_date` and `file_text` for each label document."""

    @abstractmethod
    def transaction_files(self) -> DataFrame:
        """Return the secondary feed of small transaction files, whose headers vary, in the `label_files` schema."""

    @abstractmethod
    def parsed_label_files(self) -> DataFrame:
        """Return the label documents in the `parse_member` schema. A large document may span many rows."""

    @abstractmethod
    def silver(self, feed: Feed) -> DataFrame:
        """Return a feed's silver table without the run metadata columns."""

    @abstractmethod
    def transactions_by_month(self) -> AbstractContextManager[DataFrame]:
        """Provide silver transactions partitioned for writing by month. Write them inside the `with` block."""

    @abstractmethod
    def unloaded(self, *feeds: Feed) -> Lake:
        """Return a scratch lake with the given feeds' CSV and JSON files and no tables loaded."""

    @abstractmethod
    def stored(self, *feeds: Feed) -> Lake:
        """Return a lake containing the silver tables for the given feeds."""

    @abstractmethod
    def stored_gold(self) -> Table:
        """Return a file-backed gold table that can be registered in the catalog."""

    @abstractmethod
    def layers(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the cleaned raw, silver and gold transactions, parsing the raw text only once."""

    @abstractmethod
    def lasting_folder(self, *parts: str) -> str:
        """Return a persistent path for artifacts that outlive the process, such as models and audit tables."""

    def new_version(self, *parts: str) -> str:
        """Return a unique version path under `lasting_folder`. Versions sort chronologically."""
        run = Run()
        return self.lasting_folder(
            *parts, f"{run.started:%Y%m%dT%H%M%S%f}-{run.id[:8]}"
        )

    def gold(self) -> DataFrame:
        """Return the gold table without the run metadata columns."""
        return gold.enrich(*map(self.silver, gold.INPUTS)).selectExpr(*gold.COLUMNS)

    def transactions(self, *columns: str) -> DataFrame:
        """Select the given columns from the silver transactions."""
        return self.silver(TRANSACTIONS).select(*columns)

    def labelled(self, *columns: str) -> DataFrame:
        """Return `transaction_id`, the given columns and the `is_fraud` label for the silver transactions."""
        return gold.with_labels(
            self.transactions("transaction_id", *columns), self.silver(LABELS)
        )

    def busy_cards(self) -> list[int]:
        """Return the skewed card IDs, which have too many transactions for a single task."""
        return find_skewed_keys(self.transactions("card_id"), "card_id")

    def cards(self, *columns: str) -> DataFrame:
        """Select `card_id` and the given columns from silver cards with a non-null ID."""
        return (
            self.silver(CARDS).filter("card_id IS NOT NULL").select("card_id", *columns)
        )

    def clients(self, *columns: str) -> DataFrame:
        """Select `client_id` and the given columns from silver users with a non-null ID."""
        return (
            self.silver(USERS)
            .filter("client_id IS NOT NULL")
            .select("client_id", *columns)
        )


class LoadedLake(Dataset):
    """Dataset backed by a lake. Queries treat its tables as read-only and add only audit reports and models."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def raw(self, feed: Feed) -> DataFrame:
        return self.lake.raw(feed)

    def raw_card_updates(self) -> DataFrame:
        return read_feed(self.lake.spark, CARDS, self.lake.bronze(_CARD_UPDATES))

    def label_files(self) -> DataFrame:
        return read_documents(self.lake.spark, self.lake.bronze(LABELS.name))

    def transaction_files(self) -> DataFrame:
        read_args = self.lake.spark, self.lake.bronze(_TRANSACTION_FILES)
        return read_documents(*read_args).union(list_empty_documents(*read_args))

    def parsed_label_files(self) -> DataFrame:
        read_args = self.lake.spark, self.lake.bronze(LABELS.name)
        return read_member(*read_args, labels.MEMBER).unionByName(
            parse_member(list_empty_documents(*read_args), labels.MEMBER)
        )

    def silver(self, feed: Feed) -> DataFrame:
        return self.lake.silver(feed).read().selectExpr(*feed.columns)

    def transactions_by_month(self) -> AbstractContextManager[DataFrame]:
        return nullcontext(
            partition_for_write(self.silver(TRANSACTIONS), transactions.MONTH)
        )

    def gold(self) -> DataFrame:
        return self.lake.gold.read().selectExpr(*gold.COLUMNS)

    def unloaded(self, *feeds: Feed) -> Lake:
        return Lake.scratch(self.lake.spark, bronze_root=self.lake.folder("bronze"))

    def stored(self, *feeds: Feed) -> Lake:
        return self.lake

    def stored_gold(self) -> Table:
        return self.lake.gold

    def layers(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            materialise(transactions.clean(self.raw(TRANSACTIONS))),
            self.silver(TRANSACTIONS),
            self.gold(),
        )

    def lasting_folder(self, *parts: str) -> str:
        return self.lake.folder(*parts)


class Snapshot(Dataset):
    """Dataset backed by one `bronze_<name>.parquet` per source, holding CSV records as strings or whole files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, feed: Feed) -> DataFrame:
        if feed.csv_fields:
            return self._records(feed.name, feed)
        return (
            explode_entries(self.parsed_label_files())
            if feed is LABELS
            else self._documents(feed.name)
        )

    def raw_card_updates(self) -> DataFrame:
        return self._records(_CARD_UPDATES, CARDS)

    def label_files(self) -> DataFrame:
        return self._documents(LABELS.name)

    def transaction_files(self) -> DataFrame:
        return self._documents(_TRANSACTION_FILES)

    def parsed_label_files(self) -> DataFrame:
        return parse_member(self.label_files(), labels.MEMBER)

    def silver(self, feed: Feed) -> DataFrame:
        df = feed.silver(self.raw(feed))
        # Force a sort-merge join: Spark underestimates the labels from their compressed size and may broadcast them.
        return df.hint("merge") if feed is LABELS else df

    def transactions(self, *columns: str) -> DataFrame:
        return transactions.select_silver_columns(
            transactions.clean(self.raw(TRANSACTIONS)), columns
        )

    def transactions_by_month(self) -> AbstractContextManager[DataFrame]:
        return silver_by_month(self.raw(TRANSACTIONS))

    def busy_cards(self) -> list[int]:
        # Raw rows are accurate enough to detect skew, so skip validation and deduplication.
        return find_skewed_keys(
            self.raw(TRANSACTIONS).select(read_id("card_id").alias("card_id")),
            "card_id",
        )

    def stored(self, *feeds: Feed) -> Lake:
        lake = Lake.scratch(self.spark)
        with (
            self.transactions_by_month() if TRANSACTIONS in feeds else nullcontext()
        ) as transactions_df:
            tables = {
                feed: transactions_df if feed is TRANSACTIONS else self.silver(feed)
                for feed in feeds
            }
            lake.store(tables, arranged=[TRANSACTIONS])
        return lake

    def stored_gold(self) -> Table:
        table = Lake.scratch(self.spark).gold
        self.write_gold(table)
        return table

    def write_gold(self, table: Table) -> None:
        """Overwrite a table with the gold rows."""
        gold_df = gold.enrich_raw(
            self.raw(TRANSACTIONS),
            *map(self.silver, gold.INPUTS[1:]),
            self.busy_cards(),
        )
        table.overwrite(Run().stamp(gold_df.selectExpr(*gold.COLUMNS)), arranged=True)

    def layers(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        cleaned_df = materialise(transactions.clean(self.raw(TRANSACTIONS)))
        silver_df = TRANSACTIONS.survivors(cleaned_df)
        return (
            cleaned_df,
            silver_df,
            gold.enrich(silver_df, *map(self.silver, gold.INPUTS[1:])),
        )

    def lasting_folder(self, *parts: str) -> str:
        # Use the warehouse directory because the snapshot may be read-only.
        return files.join(
            self.spark.conf.get("spark.sql.warehouse.dir"), "cardlake", *parts
        )

    def unloaded(self, *feeds: Feed) -> Lake:
        lake = Lake.scratch(self.spark)
        run_concurrently(
            self.spark, *[partial(self._unpack, feed.name, lake) for feed in feeds]
        )
        return lake

    def unpack(self, lake: Lake) -> None:
        """Write all sources to a new lake's bronze layer, one partition per delivery. File names are not preserved."""
        sources = [*[feed.name for feed in FEEDS], _CARD_UPDATES, _TRANSACTION_FILES]
        run_concurrently(
            self.spark,
            *[
                partial(self._unpack, source, lake, by_delivery=True)
                for source in sources
            ],
        )

    def _unpack(self, source: str, lake: Lake, by_delivery: bool = False) -> None:
        if source in _FILE_TABLES:
            df = self._documents(source)
            write = write_documents
        else:
            df = self.spark.read.parquet(self._path(source))
            write = partial(write_csv, compressed=not by_delivery)
        if by_delivery and source in _INCREMENTAL_SOURCES:
            write(
                df.hint("rebalance", "delivery_date"),
                lake.bronze(source),
                ["delivery_date"],
            )
        else:
            write(df.drop("delivery_date"), lake.bronze(source))

    def _path(self, table_name: str) -> str:
        return files.join(self.folder, f"bronze_{table_name}.parquet")

    def _records(self, table_name: str, feed: Feed) -> DataFrame:
        columns_ddl = ", ".join(
            f"{name} string" for name in source_columns(feed.csv_fields)
        )
        return self.spark.read.load(
            self._path(table_name), "parquet", f"{columns_ddl}, delivery_date date"
        )

    def _documents(self, source: str) -> DataFrame:
        path = self._path(_FILE_TABLES[source])
        df = self.spark.read.load(
            path, "parquet", "file_name string, delivery_date date, file_text string"
        )
        # A few megabytes of compressed documents are read by one task, so repartition to process them in parallel.
        size_bytes = files.total_size(self.spark, path)
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, parallelism)
        if num_partitions > 1 and size_bytes < parallelism * _MIN_SPLIT_BYTES:
            return df.repartition(num_partitions, "file_name")
        return df


def open_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Open a lake if the folder has a bronze or silver layer, and a snapshot otherwise."""
    if any(
        files.exists(spark, files.join(folder, layer)) for layer in ("silver", "bronze")
    ):
        return LoadedLake(Lake(spark, folder))
    return Snapshot(spark, folder)
