"""Heavy hitter detection using one frequent-items sketch per month instead of an exact count per merchant."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, inline

from cardlake.dataset import open_dataset
from cardlake.functions.dates import month_start

# For n rows and m counters, the count error is at most this factor times n / m, regardless of row order.
_ERROR_FACTOR = 3.5


def find_heavy_hitter_merchants(
    transactions: DataFrame, min_share: float = 0.01, epsilon: float = 0.001
) -> DataFrame:
    """Return every merchant with at least `min_share` of a month's rows, and none below `min_share - 2 * epsilon`."""
    num_counters = math.ceil(_ERROR_FACTOR / epsilon)
    num_candidates = math.ceil(1 / (min_share - 2 * epsilon))
    return (
        transactions.filter("merchant_id IS NOT NULL")
        .groupBy(month_start("transaction_date").alias("month_start"))
        .agg(
            expr(f"approx_top_k(merchant_id, {num_candidates}, {num_counters}) AS top"),
            count("*").alias("month_count"),
        )
        .select(
            "month_start",
            inline("top").alias("merchant_id", "count_estimate"),
            "month_count",
        )
        .filter(col("count_estimate") >= col("month_count") * (min_share - epsilon))
    )


def approx_heavy_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which merchants account for at least 1% of a month's transactions."""
    return find_heavy_hitter_merchants(
        open_dataset(spark, folder).transactions("transaction_date", "merchant_id")
    )
