"""Fraud reports by merchant, category and location."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    struct,
    when,
)

from cardlake.dataset import open_dataset
from cardlake.functions.measures import (
    fraud_measures,
    money_sum,
    ratio,
    rollup_fraud_measures,
)
from cardlake.functions.text import UNKNOWN, ascii_upper
from cardlake.layers.feeds import CATEGORIES
from cardlake.operators.joins import with_share


def _fraud_value() -> Column:
    return money_sum("abs(amount)", where="is_fraud").alias("fraud_value")


def _merchant_count() -> Column:
    return count_distinct("merchant_id").alias("merchant_count")


def category_fraud(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute volume, fraud rate and share of total fraud losses per merchant category code (MCC)."""
    per_category = transactions.groupBy("mcc").agg(
        *fraud_measures(), _fraud_value(), _merchant_count()
    )
    return with_share(
        per_category.join(categories, "mcc", "left"), "fraud_value", "fraud_value_share"
    ).select(
        "mcc",
        "mcc_description",
        "transaction_count",
        "total_value",
        "labelled_count",
        "fraud_count",
        "fraud_rate",
        "fraud_value",
        "fraud_value_share",
        "merchant_count",
    )


def top_merchants_by_fraud_loss(transactions: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` merchants by fraud loss in each category, breaking ties by lowest merchant ID."""
    per_merchant = (
        transactions.filter("merchant_id IS NOT NULL")
        .groupBy("mcc", "merchant_id")
        .agg(
            count("*").alias("transaction_count"),
            count_if("is_fraud").alias("fraud_count"),
            _fraud_value(),
            count_distinct(when(col("is_fraud"), col("card_id"))).alias(
                "fraud_card_count"
            ),
        )
        .filter("fraud_count > 0")
    )
    rank = row_number().over(
        Window.partitionBy("mcc").orderBy(desc("fraud_value"), "merchant_id")
    )
    ranked = per_merchant.select(
        "mcc", rank.alias("fraud_rank"), *per_merchant.columns[1:]
    )
    return ranked.filter(col("fraud_rank") <= top_n)


def location_fraud(transactions: DataFrame) -> DataFrame:
    """Aggregate card-present volume and fraud by state and city, with each city's share of its state's total value."""

    def normalise_location(column: str) -> Column:
        return when(col(column) != "", ascii_upper(column)).otherwise(UNKNOWN)

    per_city = (
        transactions.filter("is_card_present")
        .groupBy(
            normalise_location("merchant_state").alias("state"),
            normalise_location("merchant_city").alias("city"),
        )
        .agg(*fraud_measures(), _merchant_count())
    )
    return with_share(per_city, "total_value", "state_value_share", within=["state"])


def merchant_profiles(transactions: DataFrame) -> DataFrame:
    """Return each merchant's most frequent category, distinct card count, date range, refund share and fraud."""
    merchant_transactions = transactions.filter("merchant_id IS NOT NULL")
    total_count = F.sum("transaction_count")
    per_category = merchant_transactions.groupBy("merchant_id", "mcc").agg(
        *fraud_measures(),
        count_if(~col("is_card_present")).alias("online"),
        count_if(col("amount") < 0).alias("refunds"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    profiles = per_category.groupBy("merchant_id").agg(
        F.min(struct(-col("transaction_count"), "mcc"))["mcc"].alias("main_mcc"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *rollup_fraud_measures(),
        ratio(F.sum("online"), total_count).alias("online_share"),
        ratio(F.sum("refunds"), total_count).alias("refund_share"),
    )
    card_counts = merchant_transactions.groupBy("merchant_id").agg(
        count_distinct("card_id").alias("card_count")
    )
    return profiles.join(card_counts, "merchant_id")


def merchant_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the merchant dimension from transactions, since no source feed provides one."""
    columns = (
        "merchant_id",
        "card_id",
        "transaction_date",
        "amount",
        "is_card_present",
        "mcc",
    )
    return merchant_profiles(open_dataset(spark, folder).labelled(*columns))


def merchant_category_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Report volume, fraud rate and fraud losses by merchant category."""
    dataset = open_dataset(spark, folder)
    return category_fraud(
        dataset.labelled("amount", "merchant_id", "mcc"), dataset.silver(CATEGORIES)
    )


def merchant_fraud_ranking(
    spark: SparkSession, folder: str, top_n: int = 10
) -> DataFrame:
    """Report the merchants with the highest fraud losses in each category."""
    return top_merchants_by_fraud_loss(
        open_dataset(spark, folder).labelled("card_id", "amount", "merchant_id", "mcc"),
        top_n,
    )


def merchant_location_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report card-present spending and fraud by merchant state and city."""
    columns = (
        "amount",
        "is_card_present",
        "merchant_id",
        "merchant_city",
        "merchant_state",
    )
    return location_fraud(open_dataset(spark, folder).labelled(*columns))
