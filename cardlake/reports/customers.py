"""Customer reports. Transactions are pre-aggregated by client before any join to avoid data skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from cardlake.dataset import open_dataset
from cardlake.functions.measures import (
    fraud_measures,
    money_sum,
    purchases_and_refunds,
    ratio,
    rollup_fraud_measures,
)


def segment_report(clients: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate client counts, debt, spending and fraud metrics by age group and credit score band."""
    client_metrics = transactions.groupBy("client_id").agg(*fraud_measures())
    debt_ratio_col = "debt_to_income_ratio"
    return (
        clients.join(client_metrics, "client_id", "left")
        .groupBy("age_group", "credit_score_band")
        .agg(
            count("*").alias("client_count"),
            count("transaction_count").alias("active_client_count"),
            ratio(F.sum(debt_ratio_col), count(debt_ratio_col)).alias(
                "average_debt_to_income"
            ),
            *rollup_fraud_measures(),
        )
    )


def spend_profiles(
    clients: DataFrame, cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row per client with card totals, spending metrics and first and last transaction dates."""
    card_totals = cards.groupBy("client_id").agg(
        count("*").alias("card_count"),
        money_sum("credit_limit").alias("total_credit_limit"),
    )
    per_category = transactions.groupBy("client_id", "mcc").agg(
        count("*").alias("transaction_count"),
        *purchases_and_refunds(),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        count_if("is_fraud").alias("fraud_count"),
    )
    purchase_value = col("purchase_value")
    spending = per_category.groupBy("client_id").agg(
        F.sum("transaction_count").alias("transaction_count"),
        money_sum("purchase_value").alias("purchase_value"),
        money_sum("refund_value").alias("refund_value"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min(when(purchase_value > 0, struct(-purchase_value, "mcc")))["mcc"].alias(
            "top_mcc"
        ),
        F.sum("fraud_count").alias("fraud_count"),
    )
    merchant_counts = transactions.groupBy("client_id").agg(
        count_distinct("merchant_id").alias("merchant_count")
    )
    profiles = (
        clients.join(card_totals, "client_id", "left")
        .join(spending, "client_id", "left")
        .join(merchant_counts, "client_id", "left")
    )
    metric_cols = [
        "card_count",
        "total_credit_limit",
        "transaction_count",
        "purchase_value",
        "refund_value",
    ]
    return profiles.fillna(0, [*metric_cols, "merchant_count", "fraud_count"]).select(
        "client_id",
        *metric_cols,
        "merchant_count",
        "first_date",
        "last_date",
        "top_mcc",
        "fraud_count",
    )


def customer_segment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report debt, spending and fraud by age group and credit score band."""
    dataset = open_dataset(spark, folder)
    clients = dataset.clients("age_group", "credit_score_band", "debt_to_income_ratio")
    return segment_report(clients, dataset.labelled("client_id", "amount"))


def customer_spend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build one profile per client with cards, credit limits, spending, refunds, top category and fraud."""
    dataset = open_dataset(spark, folder)
    transactions = dataset.labelled(
        "client_id", "transaction_date", "amount", "merchant_id", "mcc"
    )
    return spend_profiles(
        dataset.clients(), dataset.cards("client_id", "credit_limit"), transactions
    )
