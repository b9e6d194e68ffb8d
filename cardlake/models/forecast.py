"""A seasonal forecast of daily transaction counts, backtested on the last weeks of the data.

forecast = recent level x weekday factor x yearly factor (the change over the same weeks a year earlier)

Each factor falls back to 1 when there is not enough history. Everything after the first aggregation
runs on one row per payment method and calendar day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    expr,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from cardlake.dataset import open_dataset
from cardlake.workspace import materialise

_LEVEL_DAYS = 28
# Exactly 52 weeks, so that weekdays line up.
_YEAR_DAYS = 364


def daily_counts(transactions: DataFrame) -> DataFrame:
    """Return `actual_count` per method and `day`, zero-filling gaps, with `days_left` until the last date."""
    counts = materialise(
        transactions.groupBy(
            "transaction_method", col("transaction_date").alias("day")
        ).agg(count("*").alias("actual_count"))
    )
    date_bounds = {
        "first": counts.agg(F.min("day")).scalar(),
        "last": counts.agg(F.max("day")).scalar(),
    }
    return (
        counts.select("transaction_method")
        .distinct()
        .withColumns(date_bounds)
        .withColumn("day", expr("explode(sequence(first, last))"))
        .select("transaction_method", "day", datediff("last", "day").alias("days_left"))
        .join(counts, ["transaction_method", "day"], "left")
        .fillna({"actual_count": 0})
    )


def backtest_forecast(counts: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast the last `horizon` days from the earlier ones, alongside actuals and a historical mean baseline."""
    method_window = Window.partitionBy("transaction_method")
    weekday_window = Window.partitionBy("transaction_method", dayofweek("day"))
    # The last training day has lag 0. Holdout counts are masked to prevent leakage.
    lag_days = col("days_left") - horizon
    train_count = when(lag_days >= 0, col("actual_count"))

    def mean_count(min_lag: int, days: int, window=method_window) -> Column:
        return avg(
            when(lag_days.between(min_lag, min_lag + days - 1), train_count)
        ).over(window)

    def ratio_or_one(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(1.0))

    prior_year_week = method_window.orderBy("days_left").rangeBetween(
        _YEAR_DAYS - 3, _YEAR_DAYS + 3
    )
    has_full_year = F.max(lag_days).over(method_window) >= _YEAR_DAYS + _LEVEL_DAYS - 1
    yearly_factor = ratio_or_one(
        when(has_full_year, avg(train_count).over(prior_year_week)),
        mean_count(_YEAR_DAYS, _LEVEL_DAYS),
    )
    weekday_factor = ratio_or_one(
        mean_count(0, _YEAR_DAYS, weekday_window), mean_count(0, _YEAR_DAYS)
    )
    estimates = {
        "baseline_count": zeroifnull(avg(train_count).over(method_window)),
        "forecast_count": zeroifnull(mean_count(0, _LEVEL_DAYS))
        * weekday_factor
        * yearly_factor,
    }
    holdout = counts.withColumns(estimates).filter(lag_days < 0)
    return holdout.selectExpr(
        "transaction_method", "day AS forecast_date", "actual_count", *estimates
    )


def daily_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily counts per payment method for the last four weeks."""
    return backtest_forecast(
        daily_counts(
            open_dataset(spark, folder).transactions(
                "transaction_date", "transaction_method"
            )
        )
    )
