"""Storage layout and table definitions for the data lake."""

import logging
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardlake.layers import gold, labels
from cardlake.layers.feeds import CARDS, LABELS, TRANSACTIONS, Feed
from cardlake.layers.runs import AUDIT_SCHEMA, Run
from cardlake.layers.transactions import MONTH
from cardlake.operators.fields import source_columns
from cardlake.operators.json_members import explode_entries
from cardlake.operators.placement import least_in_place, with_split_id
from cardlake.sources import files
from cardlake.sources.batch_log import BatchLog
from cardlake.sources.catalog import Catalog
from cardlake.sources.csv_folders import read_csv, stream_csv
from cardlake.sources.documents import read_documents, with_delivery_date
from cardlake.sources.large_json import read_member
from cardlake.sources.tables import Table
from cardlake.workspace import (
    cached,
    register_cleanup,
    scratch_folder,
    run_concurrently,
)

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = f"{TRANSACTIONS.schema}, rejection_reason string, {AUDIT_SCHEMA}"

# Partition labels by id range so late arrivals touch few partitions. Any id distribution yields at most 1024.
_ID_RANGE_BUCKET = f"pmod(shiftright({LABELS.key}, 24), 1024)"


def read_feed(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Read the raw rows from a feed's bronze folder, each with its `delivery_date`."""
    log.info("reading %s from %s", feed.name, folder)
    if feed.csv_fields:
        return with_delivery_date(
            read_csv(spark, folder, source_columns(feed.csv_fields))
        )
    if feed is LABELS:
        return explode_entries(read_member(spark, folder, labels.MEMBER))
    return read_documents(spark, folder)


@contextmanager
def silver_by_month(raw: DataFrame) -> Iterator[DataFrame]:
    """Yield silver transactions laid out for a month-partitioned write. Write them before the context exits."""
    valid_df = with_split_id(TRANSACTIONS.accepted(TRANSACTIONS.clean(raw)))
    with cached(valid_df), least_in_place(
        TRANSACTIONS.derive(valid_df), [TRANSACTIONS.key], MONTH
    ) as silver_df:
        yield silver_df


def silver_table(spark: SparkSession, feed: Feed, folder: str) -> Table:
    table = Table(spark, folder, f"{feed.schema}, {AUDIT_SCHEMA}", feed.partition_by)
    if feed is LABELS:
        return replace(
            table,
            partition_by=("id_range",),
            partition_value=_ID_RANGE_BUCKET,
            sort_by=LABELS.key,
        )
    return (
        replace(table, change_feed=f"{folder.rstrip('/')}.changes")
        if feed is TRANSACTIONS
        else table
    )


def quarantine_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, folder, QUARANTINE_SCHEMA)


@dataclass(frozen=True)
class Lake:
    """A data lake root with `bronze`, `silver`, `quarantine`, `gold` and `audit` folders, one subfolder per table.

    If set, `bronze_root` overrides the location of the raw files.
    """

    spark: SparkSession
    root: str
    bronze_root: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, bronze_root: str | None = None) -> "Lake":
        """Create an empty lake in the shared scratch folder."""
        return cls(spark, scratch_folder(spark, "lake"), bronze_root)

    def folder(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def catalog(self, database: str | None = None) -> Catalog:
        """Return the lake's catalog. Defaults to a new temporary database that is dropped with the scratch tables."""
        if database:
            return Catalog(self.spark, database, self.folder("catalog"))
        catalog = Catalog(
            self.spark,
            f"cardlake_{uuid.uuid4().hex}",
            scratch_folder(self.spark, "catalog"),
        )
        register_cleanup(
            partial(
                self.spark.sql, f"DROP DATABASE IF EXISTS {catalog.database} CASCADE"
            )
        )
        return catalog

    def bronze(self, source: str) -> str:
        return files.join(self.bronze_root or self.folder("bronze"), source)

    def raw(self, feed: Feed) -> DataFrame:
        return read_feed(self.spark, feed, self.bronze(feed.name))

    def raw_stream(self, feed: Feed) -> DataFrame:
        """Stream the raw rows of a CSV feed as its files arrive."""
        return with_delivery_date(
            stream_csv(
                self.spark, self.bronze(feed.name), source_columns(feed.csv_fields)
            )
        )

    def silver(self, feed: Feed) -> Table:
        return silver_table(self.spark, feed, self.folder("silver", feed.name))

    def store(
        self, tables: Mapping[Feed, DataFrame], arranged: Collection[Feed] = ()
    ) -> None:
        """Overwrite silver tables with cleaned rows under one pipeline run. Feeds in `arranged` are not shuffled."""
        run = Run()
        writes = [
            partial(self.silver(feed).overwrite, run.stamp(df), feed in arranged)
            for feed, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)

    @property
    def current_cards(self) -> Table:
        """The latest state of each card after the weekly extracts, stored alongside the full extract in silver."""
        schema = (
            f"{CARDS.schema}, last_update_date date, is_new boolean, {AUDIT_SCHEMA}"
        )
        return Table(self.spark, self.folder("silver", "current_cards"), schema)

    def newest(self, feed: Feed) -> DataFrame:
        """Read a silver table as input for gold. For cards, applied updates take precedence over the full extract."""
        silver_df = self.silver(feed).read()
        if feed is not CARDS or not self.current_cards.has_files():
            return silver_df
        updates_df = (
            self.current_cards.read()
            .filter("last_update_date IS NOT NULL")
            .select(*silver_df.columns)
        )
        return silver_df.join(updates_df, CARDS.key, "left_anti").unionByName(
            updates_df
        )

    @property
    def quarantine(self) -> Table:
        """The rows rejected by the last full load."""
        return quarantine_table(
            self.spark, self.folder("quarantine", TRANSACTIONS.name)
        )

    @property
    def delivery_quarantine(self) -> BatchLog:
        """The rows rejected from each merged delivery."""
        return BatchLog(
            self.spark, self.folder("quarantine", "deliveries"), QUARANTINE_SCHEMA
        )

    @property
    def gold(self) -> Table:
        schema = f"{gold.SCHEMA}, {AUDIT_SCHEMA}"
        # Use zstd: card hashes take much of the space, and Snappy cannot compress hexadecimal text.
        return Table(
            self.spark,
            self.folder("gold", "fraud_analytics"),
            schema,
            MONTH,
            compression="zstd",
        )

    @property
    def customer_gold(self) -> Table:
        schema = f"{gold.CUSTOMER_SCHEMA}, {AUDIT_SCHEMA}"
        return Table(
            self.spark, self.folder("gold", "customer_analytics"), schema, MONTH
        )

    @property
    def card_report_folder(self) -> str:
        return self.folder("gold", "customer_card_analysis")

    @property
    def run_history_folder(self) -> str:
        return self.folder("audit", "run_history")

    @property
    def job_history_folder(self) -> str:
        return self.folder("audit", "job_history")
