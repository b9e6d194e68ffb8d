"""Incrementally update silver, gold and the card report as new files arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardlake.dataset import open_dataset
from cardlake.incremental.merge import merge
from cardlake.incremental.transactions import MIN_ROW_PRECEDENCE, apply_delivery
from cardlake.lake import Lake
from cardlake.layers import gold
from cardlake.layers.feeds import CARDS, CATEGORIES, LABELS, TRANSACTIONS
from cardlake.layers.runs import Run
from cardlake.operators.placement import partition_for_write
from cardlake.reports.card_totals import (
    GROUP,
    REPORT_SCHEMA,
    TOTALS_SCHEMA,
    add_to_totals,
    card_contributions,
    report_of,
)
from cardlake.sources.batch_log import BatchLog
from cardlake.sources.tables import Table
from cardlake.streaming.runner import Replay, run_replay, start
from cardlake.workspace import scratch_folder, run_concurrently


def silver_job(raw: DataFrame, silver: Table, quarantine: BatchLog) -> DataStreamWriter:
    """Merge each batch of raw transactions into silver. The result matches a full load of all data received so far."""
    silver.prepare()
    return raw.writeStream.foreachBatch(
        lambda df, batch_id: apply_delivery(silver, quarantine, df, batch_id)
    )


def start_silver_stream(
    lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume `silver_job` using the lake's directories."""
    writer = silver_job(
        lake.raw_stream(TRANSACTIONS),
        lake.silver(TRANSACTIONS),
        lake.delivery_quarantine,
    )
    return start(
        writer, lake.folder("checkpoints", TRANSACTIONS.name), trigger_interval
    )


def gold_job(transactions: DataFrame, lookups: Lake, target: Table) -> DataStreamWriter:
    """Upsert new and corrected silver transactions into gold, using the same precedence rule as silver.

    Transactions are written even if their label, category or card is missing. Each batch re-reads the lookups,
    restricting labels to its own id ranges. Gold remains a regular table that other jobs can write between batches.
    """
    labels = lookups.silver(LABELS)
    target.prepare()

    def process_batch(df: DataFrame, _: int) -> None:
        def enrich(accepted_df: DataFrame, id_range_filter: Column) -> DataFrame:
            # A partition holds millions of ids. Its files are sorted, so the range filter skips most pages.
            labels_df = labels.read().filter(
                labels.within(labels.partitions_of(accepted_df)) & id_range_filter
            )
            enriched_df = gold.enrich_by_card(
                accepted_df,
                labels_df,
                lookups.newest(CATEGORIES),
                lookups.newest(CARDS),
            )
            return enriched_df.selectExpr(*target.columns)

        merge(target, df, [TRANSACTIONS.key], MIN_ROW_PRECEDENCE, complete=enrich)

    return transactions.writeStream.foreachBatch(process_batch)


def start_gold_stream(
    lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume `gold_job` on the change feed of the lake's silver transactions."""
    writer = gold_job(lake.silver(TRANSACTIONS).changes(), lake, lake.gold)
    return start(writer, lake.folder("checkpoints", "gold"), trigger_interval)


def card_report_job(
    transactions: DataFrame, lookups: Lake, state_folder: str, report: Table
) -> DataStreamWriter:
    """Add each batch of silver transactions to the stored totals and publish the updated report."""
    totals = BatchLog(report.spark, state_folder, TOTALS_SCHEMA)
    fraud_labels = lookups.silver(LABELS).read().filter("is_fraud")
    cards = lookups.silver(CARDS).read()
    report.prepare()

    def process_batch(df: DataFrame, batch_id: int) -> None:
        changes = card_contributions(gold.with_labels(df, fraud_labels), cards)
        updated_totals = totals.write(
            batch_id, add_to_totals(totals.previous(batch_id), changes)
        )
        report.overwrite(report_of(updated_totals, *GROUP))

    return transactions.writeStream.foreachBatch(process_batch)


def stream_raw_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw transactions through cleaning, quarantine and deduplication, and return silver."""
    raw = partition_for_write(
        open_dataset(spark, folder).raw(TRANSACTIONS), ["delivery_date"]
    )
    replay = Replay(raw, "delivery_date", arranged=True)
    lake = Lake.scratch(spark)
    run_replay(
        [replay],
        silver_job(replay.stream, lake.silver(TRANSACTIONS), lake.delivery_quarantine),
    )
    return lake.silver(TRANSACTIONS).read().selectExpr(*TRANSACTIONS.columns)


def stream_gold_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the silver transactions into gold, and return its main columns."""
    dataset = open_dataset(spark, folder)
    target = Lake.scratch(spark).gold

    def create_silver_replay() -> Replay:
        with dataset.transactions_by_month() as df:
            return Replay(Run().stamp(df), "transaction_date", arranged=True)

    replay, lookups = run_concurrently(
        spark, create_silver_replay, lambda: dataset.stored(LABELS, CATEGORIES, CARDS)
    )
    run_replay([replay], gold_job(replay.stream, lookups, target))
    return target.read().selectExpr(
        *(
            "transaction_id",
            "transaction_timestamp",
            "transaction_year",
            "transaction_month",
            "client_id",
        ),
        *(
            "card_id",
            "amount",
            "transaction_method",
            "mcc",
            "is_fraud",
            "mcc_description",
            *GROUP,
        ),
    )


def stream_card_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the silver transactions into the card report, and return the latest published version."""
    dataset = open_dataset(spark, folder)
    report = Table(spark, scratch_folder(spark, "card-report"), REPORT_SCHEMA)
    columns = (
        "transaction_id",
        "transaction_date",
        "card_id",
        "amount",
        "transaction_method",
    )
    replay, lookups = run_concurrently(
        spark,
        lambda: Replay(dataset.transactions(*columns), "transaction_date"),
        lambda: dataset.stored(LABELS, CARDS),
    )
    run_replay(
        [replay],
        card_report_job(
            replay.stream, lookups, scratch_folder(spark, "totals"), report
        ),
    )
    return report.read()
