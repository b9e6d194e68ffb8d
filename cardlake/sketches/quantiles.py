"""Approximate quantiles using KLL sketches (Karnin, Lang and Liberty, 2016)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from cardlake.dataset import open_dataset
from cardlake.functions.parsing import MONEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Quantiles are exact for groups up to this size; larger groups have a rank error of at most about 0.03%.
_SKETCH_SIZE = 8192


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate quantiles of the absolute amount per merchant category and payment method.

    The sketch stores integer cents, so every estimate is an amount present in the input.
    `percentile_approx` converts to double, which cannot preserve all 18 digits of precision.
    """
    abs_amount = F.abs("amount")
    sketches = transactions.groupBy("mcc", "transaction_method").agg(
        count("*").alias("transaction_count"),
        kll_sketch_agg_bigint((abs_amount * 100).cast("bigint"), _SKETCH_SIZE).alias(
            "sketch"
        ),
        F.max(abs_amount).alias("max_value"),
    )
    estimates = [
        (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(19,0)")
            / 100
        )
        .cast(MONEY)
        .alias(name)
        for name, rank in QUANTILES.items()
    ]
    return sketches.select(
        "mcc", "transaction_method", "transaction_count", *estimates, "max_value"
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate transaction amount quantiles per merchant category and payment method."""
    return amount_quantiles(
        open_dataset(spark, folder).transactions("mcc", "transaction_method", "amount")
    )
