"""Alert on the first transaction that takes a card's monthly spending over its credit limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from cardlake.dataset import open_dataset
from cardlake.functions.dates import month_start
from cardlake.functions.measures import MONEY_TOTAL_TYPE, money_sum
from cardlake.layers.feeds import CARDS
from cardlake.operators.dedup import keep_least
from cardlake.operators.joins import join_dimension
from cardlake.operators.sequences import SLICE_ID, with_even_slices, with_running_total
from cardlake.schemas import column_names
from cardlake.sources.batch_log import BatchLog
from cardlake.streaming.runner import Replay, run_replay
from cardlake.streaming.state import EventState
from cardlake.workspace import materialised, scratch_folder, run_concurrently

ALERT_SCHEMA = """
    card_id bigint, month_start date, transaction_id bigint, transaction_timestamp timestamp,
    running_amount decimal(28,2), credit_limit decimal(18,2)
"""

_SPENDING_SCHEMA = (
    "card_id bigint, month_start date, net decimal(28,2), purchases decimal(28,2)"
)
_CARD_MONTH_KEY = ["card_id", "month_start"]
_ORDER_COLUMNS = ["transaction_timestamp", "transaction_id"]


def limit_job(
    transactions: DataFrame, cards: DataFrame, state_folder: str, alerts: BatchLog
) -> DataStreamWriter:
    """Append at most one alert per card and month. Batches must contain complete transaction dates, in order."""
    state = EventState(alerts.spark, state_folder, _SPENDING_SCHEMA, "month_start")
    limits = cards.filter("credit_limit > 0").select("card_id", "credit_limit")

    def process_batch(df: DataFrame, batch_id: int) -> None:
        measures = [
            money_sum("amount").alias("net"),
            money_sum("amount", where="amount > 0").alias("purchases"),
        ]
        with materialised(df.groupBy(*_CARD_MONTH_KEY).agg(*measures)) as spend:
            candidates = join_dimension(
                df, find_at_risk_card_months(spend, batch_id), _CARD_MONTH_KEY, "inner"
            )
            with materialised(
                with_even_slices(candidates, _CARD_MONTH_KEY + _ORDER_COLUMNS)
            ) as sliced_df:
                alerts.write(batch_id, _first_over_limit(sliced_df))
            state.append(batch_id, spend)

    def find_at_risk_card_months(spend: DataFrame, batch_id: int) -> DataFrame:
        """Return card-months that could first exceed their limit in this batch. Only these need running totals."""
        month_filter = col("month_start").isin(
            [day for (day,) in spend.select("month_start").distinct().collect()]
        )
        balances = (
            state.near(spend, 0, before=batch_id)
            .groupBy(*_CARD_MONTH_KEY)
            .agg(money_sum("net").alias("opening"))
        )
        return (
            spend.join(limits, "card_id")
            .join(balances, _CARD_MONTH_KEY, "left")
            .fillna({"opening": 0})
            .filter("opening + purchases > credit_limit")
            .join(
                alerts.read(before=batch_id).filter(month_filter),
                _CARD_MONTH_KEY,
                "left_anti",
            )
        )

    return transactions.withColumn(
        "month_start", month_start("transaction_date")
    ).writeStream.foreachBatch(process_batch)


def _first_over_limit(sliced_df: DataFrame) -> DataFrame:
    over_limit_df = (
        with_running_total(
            sliced_df, _CARD_MONTH_KEY, _ORDER_COLUMNS, col(SLICE_ID), "amount"
        )
        .withColumn(
            "running_amount",
            (col("opening") + col("running_total")).cast(MONEY_TOTAL_TYPE),
        )
        .filter("running_amount > credit_limit")
    )
    return keep_least(
        over_limit_df.select(*column_names(ALERT_SCHEMA)),
        _CARD_MONTH_KEY,
        _ORDER_COLUMNS,
    )


def stream_credit_limit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the silver transactions in date order, and return the credit limit alerts."""
    dataset = open_dataset(spark, folder)
    alerts = BatchLog(spark, scratch_folder(spark, "limit-alerts"), ALERT_SCHEMA)
    df = dataset.transactions(*_ORDER_COLUMNS, "transaction_date", "card_id", "amount")
    replay, lookups = run_concurrently(
        spark, lambda: Replay(df, "transaction_date"), lambda: dataset.stored(CARDS)
    )
    cards = lookups.silver(CARDS).read()
    run_replay(
        [replay],
        limit_job(replay.stream, cards, scratch_folder(spark, "spending"), alerts),
    )
    return alerts.read()
