"""Incrementally load deliveries into a transaction table."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from cardlake.dataset import open_dataset
from cardlake.functions.measures import money_sum
from cardlake.incremental.batches import (
    DEFAULT_CUTOFF,
    Batch,
    split_by_delivery_date,
    record_hash,
    split_at_cutoff,
)
from cardlake.incremental.merge import ReplacementCount, merge
from cardlake.lake import QUARANTINE_SCHEMA, Lake
from cardlake.layers import transactions
from cardlake.layers.feeds import TRANSACTIONS
from cardlake.layers.runs import AUDIT_SCHEMA, Run
from cardlake.layers.transactions import MONTH
from cardlake.operators.placement import SPLIT_ID, with_split_id
from cardlake.sources import files
from cardlake.sources.batch_log import BatchLog
from cardlake.sources.literals import create_local_df
from cardlake.sources.tables import Table
from cardlake.workspace import cached, materialise, run_concurrently

# Deduplication order for rows sharing an id: keep the minimum row, as in a full load, or the latest delivered.
MIN_ROW_PRECEDENCE = transactions.FIELD_NAMES[1:]
LATEST_DELIVERY_PRECEDENCE = ("-unix_date(delivery_date)", *MIN_ROW_PRECEDENCE)

_LINEAGE_COLUMNS = ("delivery_date", "record_hash")


def corrected_table(lake: Lake) -> Table:
    """Return the transaction table for `LATEST_DELIVERY_PRECEDENCE`, which also stores each row's delivery date."""
    schema = f"{TRANSACTIONS.schema}, delivery_date date, {AUDIT_SCHEMA}"
    return Table(
        lake.spark, lake.folder("silver", "corrected_transactions"), schema, MONTH
    )


def corrections_quarantine(lake: Lake) -> Table:
    """Return the quarantine table for rows rejected from `corrected_table`, partitioned by delivery month."""
    schema = f"{QUARANTINE_SCHEMA}, delivery_date date, record_hash bigint"
    month_expr = "year(delivery_date) * 100 + month(delivery_date)"
    return Table(
        lake.spark,
        lake.folder("quarantine", "corrections"),
        schema,
        ("delivery_month",),
        None,
        month_expr,
    )


def apply_delivery(
    table: Table, quarantine: BatchLog, raw_df: DataFrame, batch: int
) -> list[ReplacementCount]:
    """Upsert the valid rows of a raw batch into silver and quarantine the rest under the batch number.

    The batch is scanned once, and the operation is idempotent.
    """
    run = Run()
    cleaned = with_split_id(transactions.clean(raw_df))
    write_rejected = partial(
        quarantine.write, batch, run.stamp(TRANSACTIONS.quarantined(cleaned))
    )
    return _merge_valid(table, cleaned, MIN_ROW_PRECEDENCE, run, write_rejected)


def apply_corrections(lake: Lake, raw_df: DataFrame, batches: int) -> Table:
    """Upsert deliveries into the lake's `corrected_table` and quarantine their rejected rows.

    Both tables end up the same regardless of how deliveries are ordered, grouped or replayed. Completed batches
    get a content-based marker, so a rerun after a failure skips them while always applying any other rows.
    """
    table = corrected_table(lake)
    marker_folder = lake.folder("audit", "corrected_batches")
    table.prepare()
    for batch in split_by_delivery_date(raw_df, batches):
        if not files.exists(
            lake.spark, marker_path := files.join(marker_folder, batch.identity)
        ):
            run = Run()
            hashed_df = batch.rows.withColumn("record_hash", record_hash(batch.rows))
            cleaned = with_split_id(transactions.clean(hashed_df, _LINEAGE_COLUMNS))
            write_rejected = partial(
                _quarantine_new_records,
                corrections_quarantine(lake),
                cleaned,
                batch,
                run,
            )
            _merge_valid(
                table, cleaned, LATEST_DELIVERY_PRECEDENCE, run, write_rejected
            )
            files.write_text(
                lake.spark, marker_path, f"{batch.first_day} to {batch.last_day}"
            )
    return table


def _merge_valid(
    table: Table,
    cleaned: DataFrame,
    precedence: Sequence[str],
    run: Run,
    write_rejected: Callable[[], object],
) -> list[ReplacementCount]:
    valid_df = run.stamp(
        transactions.derive(TRANSACTIONS.accepted(cleaned))
    ).selectExpr(*table.columns, SPLIT_ID)
    with cached(cleaned):
        # Populate the cache first, or both concurrent jobs would read and parse the batch.
        cleaned.count()
        return run_concurrently(
            table.spark,
            partial(merge, table, valid_df, [TRANSACTIONS.key], precedence),
            write_rejected,
        )[0]


def _quarantine_new_records(
    quarantine: Table, cleaned: DataFrame, batch: Batch, run: Run
) -> None:
    """Append rejected records not yet quarantined for their delivery date, preserving duplicate counts."""
    quarantine.prepare()
    columns = [*TRANSACTIONS.columns, "rejection_reason", *_LINEAGE_COLUMNS]
    rejected_df = transactions.derive(cleaned.filter(TRANSACTIONS.rejected)).select(
        *columns
    )
    existing_df = quarantine.read().filter(
        col("delivery_date").between(batch.first_day, batch.last_day)
    )
    quarantine.add(
        quarantine.arranged(
            run.stamp(rejected_df.exceptAll(existing_df.select(*columns)))
        )
    )


def backfill(
    table: Table, quarantine: BatchLog, raw_df: DataFrame, batch: int
) -> DataFrame:
    """Upsert new and late-arriving rows into silver and report the changes per month."""
    table.prepare()
    metrics_df = materialise(
        table.read().groupBy(*MONTH).agg(F.count("*").alias("before"))
    )
    replacements = apply_delivery(table, quarantine, raw_df, batch)
    change_counts = [
        (*old, count, 0) if new == old else (*old, 0, count)
        for old, new, count in replacements
    ]
    for df in (
        table.read().selectExpr(*MONTH, "1 AS after", "amount"),
        create_local_df(
            table.spark,
            change_counts,
            "transaction_year int, transaction_month int, changed bigint, removed bigint",
        ),
    ):
        metrics_df = metrics_df.unionByName(df, allowMissingColumns=True)
    before, after, removed, changed = (
        zeroifnull(F.sum(name)) for name in ("before", "after", "removed", "changed")
    )
    return metrics_df.groupBy(*MONTH).agg(
        before.alias("rows_before"),
        after.alias("rows_after"),
        (after - before + removed).alias("added_ids"),
        removed.alias("removed_ids"),
        changed.alias("changed_ids"),
        money_sum("amount").alias("net_amount_after"),
    )


def transaction_delivery_upsert(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Upsert all deliveries into an empty table, so that later corrections replace earlier versions."""
    table = apply_corrections(
        Lake.scratch(spark), open_dataset(spark, folder).raw(TRANSACTIONS), batches
    )
    return table.read().selectExpr(*TRANSACTIONS.columns, "delivery_date")


def late_delivery_backfill(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Build silver as of the cutoff, backfill all later deliveries, and report the changes per month."""
    lake = Lake.scratch(spark)
    initial_df, late_df = split_at_cutoff(
        open_dataset(spark, folder).raw(TRANSACTIONS), cutoff
    )
    lake.store({TRANSACTIONS: TRANSACTIONS.silver(initial_df)})
    return backfill(
        lake.silver(TRANSACTIONS), lake.delivery_quarantine, late_df, batch=0
    )
