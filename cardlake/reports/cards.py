"""Card reports. Transactions are pre-aggregated by card before any join or window to avoid data skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cardlake.dataset import open_dataset
from cardlake.functions.dates import month_number, month_start
from cardlake.functions.measures import (
    MONEY_TOTAL_TYPE,
    fraud_measures,
    money_sum,
    purchases_and_refunds,
    ratio,
    rollup_fraud_measures,
)


def security_exposure(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate card counts, credit limits and fraud metrics by chip and dark web status."""
    card_metrics = transactions.groupBy("card_id").agg(*fraud_measures())
    return (
        cards.join(card_metrics, "card_id", "left")
        .groupBy("has_chip", "card_on_dark_web")
        .agg(
            count("*").alias("card_count"),
            money_sum("credit_limit").alias("total_credit_limit"),
            count_if(col("fraud_count") > 0).alias("fraud_card_count"),
            *rollup_fraud_measures(),
        )
    )


def monthly_statements(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute purchases, refunds, running net amount and credit utilisation per card and month."""
    net_amount = col("net_amount")
    credit_limit = when(col("credit_limit") > 0, col("credit_limit"))
    running_window = Window.partitionBy("card_id").orderBy("month_start")
    return (
        transactions.groupBy(
            "card_id", month_start("transaction_date").alias("month_start")
        )
        .agg(
            count("*").alias("transaction_count"),
            *purchases_and_refunds(),
            money_sum("amount").alias("net_amount"),
        )
        .withColumn(
            "running_net_amount",
            F.sum(net_amount).over(running_window).cast(MONEY_TOTAL_TYPE),
        )
        .join(cards, "card_id", "left")
        .withColumns(
            {
                "utilisation": ratio(net_amount, credit_limit),
                "over_limit": net_amount > credit_limit,
            }
        )
    )


def cohort_activity(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count active cards by account opening month (cohort) and number of months since opening."""
    cohorts = cards.selectExpr("card_id", "account_open_date AS cohort_month").filter(
        "cohort_month IS NOT NULL"
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_cards"))
    monthly_activity = (
        transactions.groupBy("card_id", month_number("transaction_date").alias("month"))
        .agg(F.sum(F.abs("amount")).alias("value"))
        .join(cohorts, "card_id")
        .withColumn("months_open", col("month") - month_number("cohort_month"))
        .filter("months_open >= 0")
        .groupBy("cohort_month", "months_open")
        .agg(count("*").alias("active_cards"), money_sum("value").alias("total_value"))
    )
    active_share = ratio("active_cards", "cohort_cards").alias("active_share")
    return monthly_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_open",
        "cohort_cards",
        "active_cards",
        active_share,
        "total_value",
    )


def card_security_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Report credit exposure and fraud by chip and dark web status."""
    dataset = open_dataset(spark, folder)
    cards = dataset.cards("has_chip", "card_on_dark_web", "credit_limit")
    return security_exposure(cards, dataset.labelled("card_id", "amount"))


def card_monthly_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Build monthly card statements with purchases, refunds, a running total and credit utilisation."""
    dataset = open_dataset(spark, folder)
    return monthly_statements(
        dataset.transactions("card_id", "transaction_date", "amount"),
        dataset.cards("credit_limit"),
    )


def card_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly active cards for each account opening cohort."""
    dataset = open_dataset(spark, folder)
    return cohort_activity(
        dataset.cards("account_open_date"),
        dataset.transactions("card_id", "transaction_date", "amount"),
    )
