"""Uniqueness and referential integrity audits: duplicate keys and orphaned foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from cardlake.dataset import open_dataset
from cardlake.functions.measures import ratio
from cardlake.layers.feeds import (
    CARDS,
    CATEGORIES,
    FEEDS,
    LABELS,
    TRANSACTIONS,
    USERS,
    Feed,
)


def summarise_duplicate_keys(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the row count and number of distinct versions for each id with more than one accepted row."""
    accepted = feed.accepted(feed.clean(raw_df)).filter(col(feed.key).isNotNull())
    return (
        accepted.groupBy(*accepted.columns)
        .agg(count("*").alias("copies"))
        .groupBy(
            lit(feed.name).alias("source"),
            col(feed.key).cast("bigint").alias("key_value"),
        )
        .agg(F.sum("copies").alias("row_count"), count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def count_corrected_fields(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """For each column, count the duplicate ids whose versions differ in that column."""
    accepted = feed.accepted(feed.clean(raw_df)).filter(col(feed.key).isNotNull())
    value_cols = [name for name in accepted.columns if name != feed.key]
    change_flags = [
        expr(
            f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)) AS {name}"
        )
        for name in value_cols
    ]
    duplicates = (
        accepted.groupBy(feed.key)
        .agg(count("*").alias("copies"), *change_flags)
        .filter("copies > 1")
    )
    counts = duplicates.agg(
        count("*").alias("repeated_ids"),
        *[count_if(name).alias(name) for name in value_cols],
    )
    return counts.unpivot(
        "repeated_ids", value_cols, "column_name", "corrected_ids"
    ).select(
        "column_name",
        "repeated_ids",
        "corrected_ids",
        ratio("corrected_ids", "repeated_ids").alias("corrected_share"),
    )


def find_orphan_keys(
    relation: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return each value of `key` in `child_df` that is missing from `parent_df`, with its row count."""
    key_counts = (
        child_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("row_count"))
    )
    return key_counts.join(parent_df.select(key), key, "left_anti").select(
        lit(relation).alias("relation"),
        col(key).cast("bigint").alias("missing_key"),
        "row_count",
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the duplicate ids in each feed. A `version_count` of 1 indicates harmless exact duplicates."""
    dataset = open_dataset(spark, folder)
    return reduce(
        DataFrame.union,
        [summarise_duplicate_keys(feed, dataset.raw(feed)) for feed in FEEDS],
    )


def transaction_correction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns change when a transaction is redelivered."""
    return count_corrected_fields(
        TRANSACTIONS, open_dataset(spark, folder).raw(TRANSACTIONS)
    )


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphaned foreign keys in the silver tables, which would cause missing data in gold."""
    dataset = open_dataset(spark, folder)
    transactions = dataset.transactions("transaction_id", "client_id", "card_id", "mcc")
    cards = dataset.silver(CARDS)
    users = dataset.silver(USERS)
    reports = [
        find_orphan_keys("transaction_card", transactions, cards, "card_id"),
        find_orphan_keys("transaction_client", transactions, users, "client_id"),
        find_orphan_keys(
            "transaction_mcc", transactions, dataset.silver(CATEGORIES), "mcc"
        ),
        find_orphan_keys("card_client", cards, users, "client_id"),
        find_orphan_keys(
            "label_transaction",
            dataset.silver(LABELS),
            transactions.hint("merge"),
            "transaction_id",
        ),
    ]
    return reduce(DataFrame.union, reports)
