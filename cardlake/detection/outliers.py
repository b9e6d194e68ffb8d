"""Detect unusually large purchases per client using the interquartile range (IQR)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cardlake.dataset import open_dataset
from cardlake.functions.parsing import MONEY
from cardlake.operators.joins import join_dimension
from cardlake.operators.sequences import with_running_total

# Width in whole currency units. Each bucket holds at most 100 times this many distinct amounts.
_AMOUNT_BUCKET_WIDTH = 1000


def exact_quartiles(purchases: DataFrame, min_purchases: int) -> DataFrame:
    """Return the amounts at ranks ceil(n/4) and ceil(3n/4) for each client with at least `min_purchases` purchases.

    Uses a cumulative histogram of the amounts instead of `percentile`, which would collect all of
    a client's purchases in a single task.
    """
    histogram = purchases.groupBy("client_id", "amount").agg(
        count("*").alias("purchases")
    )
    amount_bucket = expr(f"amount div {_AMOUNT_BUCKET_WIDTH}")
    return (
        with_running_total(
            histogram, ["client_id"], ["amount"], amount_bucket, "purchases"
        )
        .groupBy("client_id")
        .agg(
            expr(
                "min(amount) FILTER (WHERE 4 * running_total >= grand_total) AS lower_quartile"
            ),
            expr(
                "min(amount) FILTER (WHERE 4 * running_total >= 3 * grand_total) AS upper_quartile"
            ),
            F.sum("purchases").alias("purchases"),
        )
        .filter(col("purchases") >= min_purchases)
    )


def find_amount_outliers(transactions: DataFrame, min_purchases: int = 20) -> DataFrame:
    """Find purchases more than three interquartile ranges above the client's upper quartile."""
    purchases = transactions.filter("amount > 0")
    threshold = expr("upper_quartile + 3 * (upper_quartile - lower_quartile)")
    client_thresholds = exact_quartiles(purchases, min_purchases).withColumn(
        "threshold", threshold
    )
    return (
        join_dimension(purchases, client_thresholds, ["client_id"])
        # Without the coalesce, Spark would rewrite this as an inner join and might broadcast the purchases.
        .filter("amount > coalesce(threshold, amount)")
        .select(
            "transaction_id",
            "client_id",
            "amount",
            "lower_quartile",
            "upper_quartile",
            "threshold",
        )
        .withColumn("threshold", col("threshold").try_cast(MONEY))
    )


def client_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Report purchases far above the client's typical amount."""
    return find_amount_outliers(
        open_dataset(spark, folder).transactions(
            "transaction_id", "client_id", "amount"
        )
    )
