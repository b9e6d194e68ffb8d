"""Detect invalid card use: cardholder mismatches, use outside the validity period and impossible travel."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, when

from cardlake.dataset import open_dataset
from cardlake.functions.dates import HOUR
from cardlake.functions.text import ascii_upper
from cardlake.operators.joins import join_dimension
from cardlake.operators.sequences import filter_by_preceding_gap

# SQL predicate for each exception type. A card is valid through the last day of its expiry month.
EXCEPTIONS = {
    "BEFORE_OPENING": "transaction_date < account_open_date",
    "AFTER_EXPIRY": "transaction_date > last_day(expiry_date)",
    "OTHER_CLIENT": "client_id != holder_id",
}


def find_usage_exceptions(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per transaction and exception type. A check is skipped if its card attribute is null."""
    exception_types = array(
        *[when(expr(predicate), name) for name, predicate in EXCEPTIONS.items()]
    )
    return (
        join_dimension(
            transactions, cards.withColumnRenamed("client_id", "holder_id"), ["card_id"]
        )
        .withColumn("exception_type", explode(exception_types))
        .filter("exception_type IS NOT NULL")
        .select(
            "transaction_id",
            "exception_type",
            "card_id",
            "client_id",
            "holder_id",
            "transaction_date",
            "amount",
        )
    )


def find_location_changes(
    transactions: DataFrame, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find card-present transactions within `max_gap` of the card's previous one but in another state or country."""
    card_present_df = transactions.filter(
        "is_card_present AND merchant_state != ''"
    ).select(
        "transaction_id",
        "card_id",
        "transaction_timestamp",
        ascii_upper("merchant_state").alias("state"),
    )
    consecutive_pairs = filter_by_preceding_gap(
        card_present_df,
        ["card_id"],
        "transaction_timestamp",
        "transaction_id",
        max_gap,
        carry=["state"],
    )
    return consecutive_pairs.filter("state != previous.state").selectExpr(
        "transaction_id",
        "card_id",
        "previous.transaction_id AS previous_transaction_id",
        "previous.state AS previous_state",
        "state",
        "gap_seconds",
    )


def card_use_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Report transactions made before a card was opened, after it expired, or by someone other than its holder."""
    dataset = open_dataset(spark, folder)
    transactions = dataset.transactions(
        "transaction_id", "card_id", "client_id", "transaction_date", "amount"
    )
    return find_usage_exceptions(
        transactions, dataset.cards("client_id", "account_open_date", "expiry_date")
    )


def rapid_location_change(spark: SparkSession, folder: str) -> DataFrame:
    """Report cards used in person in two different states or countries within an hour."""
    columns = (
        "transaction_id",
        "card_id",
        "transaction_timestamp",
        "is_card_present",
        "merchant_state",
    )
    return find_location_changes(open_dataset(spark, folder).transactions(*columns))
