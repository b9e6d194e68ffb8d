"""Backtest the detection rules against the fraud labels."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
)

from cardlake.dataset import open_dataset
from cardlake.detection.card_use import find_location_changes, find_usage_exceptions
from cardlake.detection.charges import find_duplicate_charges, match_refunds
from cardlake.detection.outliers import find_amount_outliers
from cardlake.detection.takeover import (
    find_purchases_after_card_testing,
    find_reactivations,
)
from cardlake.detection.velocity import SLIDE_INTERVAL, find_high_velocity_windows
from cardlake.functions.dates import period_number
from cardlake.functions.measures import ratio
from cardlake.operators.joins import filter_by_keys
from cardlake.sources.literals import create_local_df
from cardlake.workspace import materialise

ANY_RULE = "any_rule"

_COLUMNS = (
    "transaction_timestamp",
    "transaction_date",
    "client_id",
    "card_id",
    "amount",
    "merchant_id",
    "merchant_state",
    "is_card_present",
    "has_transaction_error",
)


def rule_hits(transactions: DataFrame, cards: DataFrame) -> dict[str, DataFrame]:
    """Map each transaction-level rule to a DataFrame with one row per flagged `transaction_id`."""
    card_date_keys = ["card_id", "transaction_date"]
    unmatched_refunds = match_refunds(transactions).filter("purchase_id IS NULL")
    return {
        "card_use_exception": find_usage_exceptions(transactions, cards)
        .select("transaction_id")
        .distinct(),
        "rapid_location_change": find_location_changes(transactions),
        "repeated_charge": find_duplicate_charges(transactions),
        "amount_outlier": find_amount_outliers(transactions),
        "card_testing": find_purchases_after_card_testing(transactions),
        "velocity_alert": _filter_high_velocity_events(
            transactions.select("transaction_id", "card_id", "transaction_timestamp")
        ),
        "dormant_card": filter_by_keys(
            transactions, find_reactivations(transactions), card_date_keys
        ),
        "unmatched_refund": unmatched_refunds.selectExpr("refund_id AS transaction_id"),
    }


def _filter_high_velocity_events(events: DataFrame) -> DataFrame:
    window_buckets = sequence(
        period_number("window_start", SLIDE_INTERVAL),
        period_number("window_end", SLIDE_INTERVAL) - 1,
    )
    alert_buckets = find_high_velocity_windows(events).select(
        "card_id", explode(window_buckets).alias("quarter")
    )
    bucketed_events = events.withColumn(
        "quarter", period_number("transaction_timestamp", SLIDE_INTERVAL)
    )
    return filter_by_keys(bucketed_events, alert_buckets, alert_buckets.columns)


def score_rules(
    hits_by_rule: Mapping[str, DataFrame], labelled_df: DataFrame
) -> DataFrame:
    """Compute precision, recall and lift over the base fraud rate for `ANY_RULE` and each rule, even with no hits."""
    [(total_labelled, total_frauds)] = labelled_df.agg(
        count("is_fraud"), count_if("is_fraud")
    ).collect()
    precision = ratio(count_if("is_fraud"), count("is_fraud"))
    hit_dfs = [
        df.select(lit(name).alias("rule_name"), "transaction_id")
        for name, df in hits_by_rule.items()
    ]
    all_rules_df = create_local_df(
        labelled_df.sparkSession, zip([*hits_by_rule, ANY_RULE]), "rule_name string"
    )
    return (
        reduce(DataFrame.union, hit_dfs)
        .groupBy("transaction_id")
        .agg(collect_list("rule_name").alias("rules"))
        .join(labelled_df, "transaction_id")
        .withColumn("rule_name", explode(array_append("rules", ANY_RULE)))
        .unionByName(all_rules_df, allowMissingColumns=True)
        .groupBy("rule_name")
        .agg(
            count("transaction_id").alias("flagged_count"),
            count("is_fraud").alias("labelled_count"),
            count_if("is_fraud").alias("fraud_count"),
            precision.alias("rule_precision"),
            ratio(count_if("is_fraud"), lit(total_frauds)).alias("rule_recall"),
            ratio(precision * total_labelled, lit(total_frauds)).alias("lift"),
        )
    )


def detection_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much labelled fraud each detection rule catches and how many false positives it produces."""
    dataset = open_dataset(spark, folder)
    labelled_df = materialise(dataset.labelled(*_COLUMNS))
    return score_rules(
        rule_hits(
            labelled_df, dataset.cards("client_id", "account_open_date", "expiry_date")
        ),
        labelled_df,
    )
