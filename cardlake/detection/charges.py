"""Detect duplicates, refunds and subscriptions among charges with the same card, merchant and amount."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, row_number, unix_micros, when

from cardlake.dataset import open_dataset
from cardlake.functions.dates import to_micros, month_number, month_start, utc_date
from cardlake.operators.joins import filter_by_keys
from cardlake.operators.sequences import filter_by_preceding_gap, asof_join

CHARGE_KEY = ("card_id", "merchant_id", "amount")

_TIME = "transaction_timestamp"
_IS_PURCHASE = "amount > 0 AND merchant_id IS NOT NULL"


def find_duplicate_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find error-free purchases repeated within `max_gap`. A retry after an error is not a duplicate."""
    charges = transactions.filter(f"{_IS_PURCHASE} AND NOT has_transaction_error")
    return filter_by_preceding_gap(
        charges, CHARGE_KEY, _TIME, "transaction_id", max_gap
    ).selectExpr(
        "transaction_id",
        "previous.transaction_id AS previous_transaction_id",
        *CHARGE_KEY,
        "gap_seconds",
    )


def match_refunds(
    transactions: DataFrame, lookback: timedelta = timedelta(days=90)
) -> DataFrame:
    """Match each refund to the latest purchase with the same card, merchant and amount within `lookback`, if any."""
    refunds = transactions.filter("amount < 0").selectExpr(
        "transaction_id AS refund_id",
        "card_id",
        "merchant_id",
        "-amount AS amount",
        _TIME,
    )
    purchases = transactions.filter(_IS_PURCHASE).select(
        *CHARGE_KEY, _TIME, "transaction_id"
    )
    # Few purchases are refunded, so filter on the refund keys before the as-of join.
    candidates = filter_by_keys(
        purchases, refunds.select(*CHARGE_KEY).distinct(), CHARGE_KEY
    )
    is_within_lookback = unix_micros(_TIME) - unix_micros(
        f"purchase.{_TIME}"
    ) <= to_micros(lookback)
    return asof_join(refunds, candidates, CHARGE_KEY, _TIME, "purchase").select(
        "refund_id",
        "card_id",
        "merchant_id",
        col("amount").alias("refund_value"),
        when(is_within_lookback, col("purchase.transaction_id")).alias("purchase_id"),
        when(
            is_within_lookback, datediff(utc_date(_TIME), utc_date(f"purchase.{_TIME}"))
        ).alias("days_to_refund"),
    )


def find_subscriptions(transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Return one row per streak of at least `min_months` consecutive months with the same charge."""
    month_window = Window.partitionBy(*CHARGE_KEY).orderBy("month")
    total_months = count("*").over(
        month_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Gaps and islands: the month number minus the row number is constant within a streak.
    streak_id = month_number("month") - row_number().over(month_window)
    return (
        transactions.filter(_IS_PURCHASE)
        .groupBy(*CHARGE_KEY, month_start("transaction_date").alias("month"))
        .agg(count("*").alias("charges"))
        .withColumns({"run": streak_id, "months": total_months})
        # Keys with too few months cannot qualify; drop them early to reduce aggregation memory.
        .filter(col("months") >= min_months)
        .groupBy(*CHARGE_KEY, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("charges").alias("charge_count"),
        )
        .filter(col("month_count") >= min_months)
        .drop("run")
    )


def repeated_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Report likely duplicate charges: the same card, merchant and amount within ten minutes, with different IDs."""
    dataset = open_dataset(spark, folder)
    return find_duplicate_charges(
        dataset.transactions(
            "transaction_id", _TIME, *CHARGE_KEY, "has_transaction_error"
        )
    )


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Report each refund with the purchase it most likely reverses, or null if unmatched."""
    return match_refunds(
        open_dataset(spark, folder).transactions("transaction_id", _TIME, *CHARGE_KEY)
    )


def recurring_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Report subscriptions: the same amount charged to a card by one merchant in consecutive months."""
    return find_subscriptions(
        open_dataset(spark, folder).transactions("transaction_date", *CHARGE_KEY)
    )
