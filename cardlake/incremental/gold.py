"""Incrementally refresh gold after merges into silver, rebuilding only the months that changed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from cardlake.dataset import open_dataset
from cardlake.incremental.batches import DEFAULT_CUTOFF, split_at_cutoff
from cardlake.incremental.transactions import apply_delivery
from cardlake.lake import Lake, silver_by_month
from cardlake.layers import gold
from cardlake.layers.feeds import TRANSACTIONS
from cardlake.plans.gold import build_gold, enriched
from cardlake.quality.deliveries import control_totals
from cardlake.sources.tables import Partition, Table


def find_stale_months(silver_table: Table, gold_table: Table) -> set[Partition]:
    """Return the month partitions whose transactions differ between silver and gold.

    Gold preserves each transaction's audit columns, so an insert or update in silver shows up in the
    month's latest ingestion timestamp, and a delete shows up in its row count.
    """
    metrics = (count("*"), F.max("ingestion_timestamp"))
    expected, actual = (
        table.read().groupBy(*table.partition_by).agg(*metrics)
        for table in (silver_table, gold_table)
    )
    return {
        tuple(month) for *month, _, _ in set(expected.collect()) ^ set(actual.collect())
    }


def refresh_gold(lake: Lake) -> set[Partition]:
    """Rebuild and return the stale month partitions of gold.

    The other months keep their existing labels and card attributes; see `apply_labels` and `build_gold`.
    """
    lake.gold.prepare()
    stale_months = find_stale_months(lake.silver(TRANSACTIONS), lake.gold)
    if stale_months:
        gold_df = enriched(lake, lake.gold.within(stale_months)).selectExpr(
            *lake.gold.columns
        )
        lake.gold.add(gold_df, replacing=stale_months)
    return stale_months


def gold_month_refresh(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Build gold as of the cutoff, merge later deliveries, and return monthly totals with a `rebuilt` flag."""
    dataset = open_dataset(spark, folder)
    lake = Lake.scratch(spark)
    initial_df, late_df = split_at_cutoff(dataset.raw(TRANSACTIONS), cutoff)
    with silver_by_month(initial_df) as silver_df:
        tables = {
            feed: silver_df if feed is TRANSACTIONS else dataset.silver(feed)
            for feed in gold.INPUTS
        }
        lake.store(tables, arranged=[TRANSACTIONS])
    build_gold(lake, lake.gold)
    apply_delivery(
        lake.silver(TRANSACTIONS), lake.delivery_quarantine, late_df, batch=0
    )
    rebuilt = lake.gold.within(refresh_gold(lake))
    return control_totals(
        lake.gold.read(), count_if("is_fraud").alias("fraud_count")
    ).withColumn("rebuilt", rebuilt)
