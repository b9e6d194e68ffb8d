"""Data quality expectations for silver. Loads keep implausible values; these checks flag when there are too many."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    zeroifnull,
)

from cardlake.dataset import open_dataset
from cardlake.functions.measures import ratio
from cardlake.layers.feeds import CARDS, CATEGORIES, LABELS, TRANSACTIONS, USERS


class Expectation(NamedTuple):
    """A SQL condition that rows should meet. Rows for which it evaluates to null are not checked."""

    name: str
    condition: str
    tolerated_share: float = 0.05


EXPECTATIONS = {
    TRANSACTIONS: (
        Expectation("has_merchant", "merchant_id IS NOT NULL"),
        Expectation("amount_not_zero", "amount != 0"),
        Expectation("category_has_four_digits", "mcc BETWEEN 0 AND 9999"),
        Expectation(
            "shop_has_state",
            "if(is_card_present, coalesce(merchant_state, '') != '', NULL)",
        ),
    ),
    CARDS: (
        Expectation("has_holder", "client_id IS NOT NULL"),
        Expectation("has_number", "card_number_hash IS NOT NULL"),
        Expectation("limit_not_negative", "credit_limit >= 0"),
        Expectation("opened_before_expiry", "account_open_date <= expiry_date"),
    ),
    USERS: (
        Expectation("age_possible", "current_age BETWEEN 0 AND 120"),
        Expectation("credit_score_in_range", "credit_score BETWEEN 300 AND 850"),
        Expectation("income_positive", "yearly_income > 0"),
        Expectation("home_on_earth", "abs(latitude) <= 90 AND abs(longitude) <= 180"),
    ),
    CATEGORIES: (Expectation("has_description", "mcc_description IS NOT NULL"),),
    LABELS: (
        Expectation("flag_readable", "is_fraud IS NOT NULL", tolerated_share=0.01),
    ),
}


def check_expectations(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Evaluate all expectations in one scan, returning checked and failed row counts and whether each passed."""
    metrics = [
        struct(
            lit(name).alias("expectation"),
            count(expr(condition)).alias("checked_rows"),
            count_if(~expr(condition)).alias("failed_rows"),
            lit(tolerated_share).alias("tolerated_share"),
        )
        for name, condition, tolerated_share in expectations
    ]
    failed_share = ratio("failed_rows", "checked_rows")
    counts = df.agg(array(*metrics).alias("figures")).select(inline("figures"))
    return counts.withColumns(
        {
            "failed_share": failed_share,
            "passed": zeroifnull(failed_share) <= col("tolerated_share"),
        }
    )


def silver_expectation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count silver values that parse but are implausible, such as impossible ages or negative credit limits."""
    dataset = open_dataset(spark, folder)
    reports = [
        check_expectations(dataset.silver(feed), expectations).select(
            lit(f"silver_{feed.name}").alias("table_name"), "*"
        )
        for feed, expectations in EXPECTATIONS.items()
    ]
    return reduce(DataFrame.union, reports)
