"""Monitor the feeds for issues that row-level checks cannot detect: missing days, data drift and label delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    dayofweek,
    explode,
    floor,
    length,
    log,
    percentile,
    sequence,
    when,
    zeroifnull,
)

from cardlake.dataset import open_dataset
from cardlake.functions.dates import month_start, utc_hour
from cardlake.functions.measures import ratio
from cardlake.layers import labels
from cardlake.layers.feeds import LABELS, TRANSACTIONS

# Conventional population stability index (PSI) threshold above which a distribution is considered to have drifted.
DRIFT_THRESHOLD = 0.1


def volume_alerts(raw_df: DataFrame, weeks: int = 4, factor: int = 2) -> DataFrame:
    """Compare each day's row count with the median for the same weekday over the preceding `weeks` weeks.

    Covers every day from the first delivery to the last. A day is MISSING if it has no rows, LOW or HIGH if it
    deviates from the median by more than `factor` times, and OK otherwise.
    The window processes only one row per calendar day.
    """
    daily_counts = raw_df.groupBy("delivery_date").agg(F.count("*").alias("row_count"))
    calendar = daily_counts.agg(
        sequence(F.min("delivery_date"), F.max("delivery_date")).alias("days")
    )
    baseline_window = (
        Window.partitionBy(dayofweek("delivery_date"))
        .orderBy("delivery_date")
        .rowsBetween(-weeks, -1)
    )
    count = zeroifnull("row_count")
    baseline = col("usual_count")
    status = (
        when(count == 0, "MISSING")
        .when(count * factor < baseline, "LOW")
        .when(count > baseline * factor, "HIGH")
    ).otherwise("OK")
    return (
        calendar.select(explode("days").alias("delivery_date"))
        .join(daily_counts, "delivery_date", "left")
        .withColumn("usual_count", percentile("row_count", 0.5).over(baseline_window))
        .select(
            "delivery_date", count.alias("row_count"), baseline, status.alias("status")
        )
    )


def feed_drift(transactions: DataFrame) -> DataFrame:
    """Compute the population stability index of five features between consecutive calendar months.

    Counts are smoothed by adding 0.5, so that a value seen in only one month has a finite effect.
    """
    features = {
        "amount_digits": length(floor(F.abs("amount"))),
        "hour": utc_hour("transaction_timestamp"),
        **{
            name: col(name)
            for name in ("transaction_method", "mcc", "has_transaction_error")
        },
    }
    string_cols = [value.cast("string").alias(name) for name, value in features.items()]
    counts = (
        transactions.select(
            month_start("transaction_date").alias("month"), *string_cols
        )
        .unpivot("month", list(features), "trait", "value")
        .groupBy("month", "trait", "value")
        .count()
    )
    stack_expr = "stack(2, month, count, 0L, add_months(month, 1), 0L, count) AS (month_start, now, before)"
    current = col("now") + 0.5
    previous = col("before") + 0.5
    log_ratio = log(current / previous)
    return (
        counts.selectExpr("trait", "value", stack_expr)
        .groupBy("month_start", "trait", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy("month_start", "trait")
        .agg(
            F.sum("now").alias("row_count"),
            F.sum("before").alias("previous_row_count"),
            (
                F.sum(current * log_ratio) / F.sum(current)
                - F.sum(previous * log_ratio) / F.sum(previous)
            ).alias("stability_index"),
        )
        .filter("row_count > 0 AND previous_row_count > 0")
        .withColumn("drifted", col("stability_index") > DRIFT_THRESHOLD)
    )


def label_maturity(
    transactions: DataFrame,
    dated_labels: DataFrame,
    horizons: Sequence[int] = (30, 60, 90),
) -> DataFrame:
    """For each month, compute the share of transactions with a valid label within each of the `horizons`, in days."""
    delay_days = datediff("label_date", "transaction_date")
    count = F.count("*")
    return (
        transactions.join(
            dated_labels.filter("is_fraud IS NOT NULL"), "transaction_id", "left"
        )
        .groupBy(month_start("transaction_date").alias("month_start"))
        .agg(
            count.alias("transaction_count"),
            F.count("label_date").alias("labelled_count"),
            *[
                ratio(count_if(delay_days <= days), count).alias(
                    f"labelled_share_{days}d"
                )
                for days in horizons
            ],
            avg(delay_days).alias("average_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def delivery_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days on which the transaction delivery is missing or its volume is unusually low or high."""
    return volume_alerts(open_dataset(spark, folder).raw(TRANSACTIONS))


def monthly_feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report month-over-month drift in transaction amounts, hours, methods, categories and errors."""
    columns = (
        "transaction_timestamp",
        "transaction_date",
        "amount",
        "transaction_method",
        "mcc",
    )
    return feed_drift(
        open_dataset(spark, folder).transactions(*columns, "has_transaction_error")
    )


def label_maturity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how quickly each month's transactions are labelled, which shows when its fraud rate becomes reliable."""
    dataset = open_dataset(spark, folder)
    return label_maturity(
        dataset.transactions("transaction_id", "transaction_date"),
        labels.build_dated_labels(dataset.raw(LABELS)),
    )
