"""Detect signs of card takeover and measure the duration of fraud episodes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    unix_micros,
)

from cardlake.dataset import open_dataset
from cardlake.functions.dates import HOUR, to_micros, whole_seconds
from cardlake.functions.measures import money_sum
from cardlake.layers import labels
from cardlake.layers.feeds import LABELS
from cardlake.operators.sequences import asof_join

_TIME = "transaction_timestamp"


def find_purchases_after_card_testing(
    transactions: DataFrame,
    max_probe_amount: int = 3,
    min_purchase_amount: int = 100,
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Find large purchases within `max_gap` after a small probe charge, which fraudsters use to test a card."""
    probes = transactions.filter(f"amount > 0 AND amount <= {max_probe_amount}")
    purchases = transactions.filter(col("amount") >= min_purchase_amount)
    gap_micros = unix_micros(_TIME) - unix_micros(f"probe.{_TIME}")
    return (
        asof_join(
            purchases,
            probes.select("card_id", _TIME, "transaction_id", "amount"),
            ["card_id"],
            _TIME,
            "probe",
        )
        .filter(gap_micros <= to_micros(max_gap))
        .select(
            "transaction_id",
            "card_id",
            "amount",
            col("probe.transaction_id").alias("probe_id"),
            col("probe.amount").alias("probe_amount"),
            whole_seconds(gap_micros).alias("gap_seconds"),
        )
    )


def find_reactivations(transactions: DataFrame, min_idle_days: int = 90) -> DataFrame:
    """Find the dates on which dormant cards are used again. Each card's window has one row per active day."""
    return (
        transactions.groupBy("card_id", "transaction_date")
        .agg(
            count("*").alias("transaction_count"),
            money_sum("abs(amount)").alias("total_value"),
        )
        .withColumn("idle_days", _days_since_previous())
        .filter(col("idle_days") >= min_idle_days)
    )


def find_fraud_episodes(
    transactions: DataFrame, dated_labels: DataFrame, max_gap_days: int = 7
) -> DataFrame:
    """Sessionize each card's fraud into episodes, with total losses and days from first fraud to first label."""
    is_episode_start = coalesce(_days_since_previous() > max_gap_days, lit(True))
    return (
        transactions.join(dated_labels.filter("is_fraud"), "transaction_id")
        .groupBy("card_id", "transaction_date")
        .agg(
            count("*").alias("frauds"),
            F.sum(F.abs("amount")).alias("value"),
            F.min("label_date").alias("known"),
        )
        .withColumn("starts_anew", is_episode_start)
        .withColumn(
            "episode", count_if("starts_anew").over(_card_date_window()).cast("int")
        )
        .groupBy("card_id", "episode")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.sum("frauds").alias("fraud_count"),
            money_sum("value").alias("fraud_value"),
            datediff(F.min("known"), F.min("transaction_date")).alias("days_to_detect"),
        )
    )


def _card_date_window() -> WindowSpec:
    return Window.partitionBy("card_id").orderBy("transaction_date")


def _days_since_previous() -> Column:
    return datediff(
        "transaction_date", lag("transaction_date").over(_card_date_window())
    )


def card_testing_attacks(spark: SparkSession, folder: str) -> DataFrame:
    """Report purchases of 100 or more within an hour after a charge of at most 3 on the same card."""
    transactions = open_dataset(spark, folder).transactions(
        "transaction_id", "card_id", _TIME, "amount"
    )
    return find_purchases_after_card_testing(transactions)


def dormant_card_reactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Report cards used again after 90 or more days of inactivity, with that day's spend."""
    return find_reactivations(
        open_dataset(spark, folder).transactions(
            "card_id", "transaction_date", "amount"
        )
    )


def fraud_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Report fraud episodes per card with their duration, losses and time to detection."""
    dataset = open_dataset(spark, folder)
    transactions = dataset.transactions(
        "transaction_id", "card_id", "transaction_date", "amount"
    )
    return find_fraud_episodes(
        transactions, labels.build_dated_labels(dataset.raw(LABELS))
    )
