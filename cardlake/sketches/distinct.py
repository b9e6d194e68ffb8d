"""Approximate distinct counts using HyperLogLog (HLL). Tasks shuffle one sketch per group instead of raw IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
)

from cardlake.dataset import open_dataset
from cardlake.sources.tables import Table
from cardlake.workspace import scratch_folder

# Base-2 logarithms of the sketch sizes, for standard errors of about 1.2% and 0.8%.
_MERCHANT_PRECISION = 13
_DAY_PRECISION = 14

DAILY_SCHEMA = "transaction_date date, transaction_count bigint, clients binary"


def merchant_reach(transactions: DataFrame) -> DataFrame:
    """Estimate the number of distinct cards and clients per merchant."""
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(f"{entity}_id", _MERCHANT_PRECISION)).alias(
            f"{entity}_estimate"
        )
        for entity in ("card", "client")
    ]
    merchant_transactions = transactions.filter("merchant_id IS NOT NULL")
    return merchant_transactions.groupBy("merchant_id").agg(
        count("*").alias("transaction_count"), *estimates
    )


def daily_summaries(transactions: DataFrame) -> DataFrame:
    """Return one row (a few kilobytes) per day with the transaction count and an HLL sketch of client IDs."""
    return transactions.groupBy("transaction_date").agg(
        count("*").alias("transaction_count"),
        hll_sketch_agg("client_id", _DAY_PRECISION).alias("clients"),
    )


def rolling_clients(summaries: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct clients per day and over the trailing `window_days` calendar days, including that day."""
    window_end_dates = explode(
        sequence("transaction_date", date_add("transaction_date", window_days - 1))
    )
    rolling_counts = (
        summaries.select(window_end_dates.alias("transaction_date"), "clients")
        .groupBy("transaction_date")
        .agg(
            hll_sketch_estimate(hll_union_agg("clients")).alias(
                f"clients_{window_days}d"
            )
        )
    )
    daily_counts = summaries.withColumn(
        "daily_clients", hll_sketch_estimate("clients")
    ).drop("clients")
    return daily_counts.join(rolling_counts, "transaction_date")


def approx_merchant_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate distinct card and client counts per merchant."""
    return merchant_reach(
        open_dataset(spark, folder).transactions("merchant_id", "card_id", "client_id")
    )


def approx_rolling_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and 30-day active clients from persisted daily sketches instead of rescanning transactions."""
    summary_table = Table(spark, scratch_folder(spark, "daily-clients"), DAILY_SCHEMA)
    summary_table.overwrite(
        daily_summaries(
            open_dataset(spark, folder).transactions("transaction_date", "client_id")
        )
    )
    return rolling_clients(summary_table.read())
