"""Fraud and terminal errors by payment method."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    explode,
    split,
    transform,
    trim,
)

from cardlake.dataset import open_dataset
from cardlake.functions.dates import month_number, month_start
from cardlake.functions.measures import fraud_measures, ratio, rollup_fraud_measures
from cardlake.operators.joins import join_dimension
from cardlake.workspace import materialise


def fraud_trend(transactions: DataFrame) -> DataFrame:
    """Compute monthly fraud metrics per method, with month-over-month change and a trailing three-month rate."""
    month = month_start("transaction_date").alias("month_start")
    monthly_metrics = transactions.groupBy(month, "transaction_method").agg(
        *fraud_measures()
    )
    # Use range frames over calendar months, since row frames would skip months without transactions.
    month_window = Window.partitionBy("transaction_method").orderBy(
        month_number("month_start")
    )
    trailing_window = month_window.rangeBetween(-2, 0)
    return monthly_metrics.withColumns(
        {
            "rate_change": col("fraud_rate")
            - F.max("fraud_rate").over(month_window.rangeBetween(-1, -1)),
            "trailing_fraud_rate": ratio(
                F.sum("fraud_count").over(trailing_window),
                F.sum("labelled_count").over(trailing_window),
            ),
        }
    )


def error_breakdown(transactions: DataFrame) -> DataFrame:
    """Aggregate fraud metrics by error and payment method. A transaction counts once per distinct error."""
    # Error lists have low cardinality, so aggregate before exploding them.
    per_error_list = materialise(
        transactions.groupBy("transaction_method", "transaction_errors").agg(
            *fraud_measures()
        )
    )
    per_method = per_error_list.groupBy("transaction_method").agg(
        F.sum("transaction_count").alias("method_count")
    )
    error_names = transform(split("transaction_errors", ","), lambda name: trim(name))
    per_error = (
        per_error_list.withColumn(
            "error_name", explode(array_distinct(array_remove(error_names, "")))
        )
        .groupBy("error_name", "transaction_method")
        .agg(*rollup_fraud_measures())
    )
    return join_dimension(per_error, per_method, ["transaction_method"]).select(
        *per_error.columns,
        ratio("transaction_count", "method_count").alias("method_share")
    )


def monthly_fraud_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly volume and fraud rate for swipe, chip and online transactions."""
    return fraud_trend(
        open_dataset(spark, folder).labelled(
            "transaction_date", "amount", "transaction_method"
        )
    )


def transaction_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Report the frequency and fraud rate of each terminal error."""
    dataset = open_dataset(spark, folder)
    return error_breakdown(
        dataset.labelled("amount", "transaction_method", "transaction_errors")
    )
