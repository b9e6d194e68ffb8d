"""Sessionise card activity into bursts, which late transactions can extend or merge at any time.

State is stored as a changelog: each batch appends new bursts with sign +1 and retracts superseded ones with
sign -1. A burst is recorded in every week it spans, so a batch can find it by reading only the relevant weeks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count_if,
    explode,
    expr,
    lit,
    make_interval,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from cardlake.dataset import open_dataset
from cardlake.functions.dates import HOUR, to_micros, period_number, utc_date
from cardlake.functions.measures import money_sum
from cardlake.operators.joins import join_dimension
from cardlake.schemas import column_names
from cardlake.streaming.runner import Replay, run_replay
from cardlake.streaming.state import DAYS_PER_WEEK, EventState
from cardlake.workspace import materialised, scratch_folder

_BURST_SCHEMA = """
    card_id bigint, burst_start timestamp, burst_end timestamp,
    transaction_count bigint, total_value decimal(28,2), error_count bigint
"""
_BURST_COLUMNS = column_names(_BURST_SCHEMA)


def burst_ledger(spark: SparkSession, folder: str) -> EventState:
    return EventState(spark, folder, f"{_BURST_SCHEMA}, sign bigint, day date", "day")


def current_bursts(changes: DataFrame) -> DataFrame:
    """Return the bursts that remain after applying the given changelog rows."""
    return _net_postings(changes).drop("sign")


def burst_job(
    transactions: DataFrame, changelog: EventState, quiet: timedelta = HOUR / 2
) -> DataStreamWriter:
    """Group each card's silver transactions into bursts separated by inactivity gaps longer than `quiet`."""

    def process_batch(df: DataFrame, batch_id: int) -> None:
        state = changelog.near(
            df.select(utc_date("transaction_timestamp").alias("day")),
            quiet.days + 1,
            before=batch_id,
        )
        affected = current_bursts(_filter_nearby_postings(state, df, quiet))
        merged = _merge_adjacent_bursts(
            affected.unionByName(_aggregate_by_time_bucket(df, quiet)), quiet
        )
        changes = _net_postings(
            merged.withColumn("sign", lit(1)).union(
                affected.withColumn("sign", lit(-1))
            )
        )
        start = utc_date("burst_start")
        end = utc_date("burst_end")
        days = array_union(
            sequence(start, end, make_interval(days=lit(DAYS_PER_WEEK))), array(end)
        )
        with materialised(changes.withColumn("day", explode(days))) as weekly_changes:
            changelog.append(batch_id, weekly_changes)

    return transactions.writeStream.foreachBatch(process_batch)


def _net_postings(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_BURST_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _aggregate_bursts(partial_bursts: DataFrame, group_key: Column) -> DataFrame:
    return (
        partial_bursts.groupBy("card_id", group_key.alias("group"))
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("transaction_count").alias("transaction_count"),
            money_sum("total_value").alias("total_value"),
            F.sum("error_count").alias("error_count"),
        )
        .drop("group")
    )


def _aggregate_by_time_bucket(transactions: DataFrame, quiet: timedelta) -> DataFrame:
    """Pre-aggregate by card and time bucket of length `quiet`, whose rows always belong to the same burst.

    This bounds the window sort by the number of time buckets, regardless of a card's transaction volume.
    """
    partial_bursts = transactions.selectExpr(
        "card_id",
        "transaction_timestamp",
        "transaction_timestamp",
        "1",
        "abs(amount)",
        "int(has_transaction_error)",
    )
    return _aggregate_bursts(
        partial_bursts.toDF(*_BURST_COLUMNS), period_number("burst_start", quiet)
    )


def _filter_nearby_postings(
    changes: DataFrame, transactions: DataFrame, quiet: timedelta
) -> DataFrame:
    """Keep changelog rows for bursts within `quiet` of the time range of their card's new transactions."""
    earliest = f"timestamp_micros(unix_micros(min(transaction_timestamp)) - {to_micros(quiet)})"
    latest = f"timestamp_micros(unix_micros(max(transaction_timestamp)) + {to_micros(quiet)})"
    bounds = transactions.groupBy("card_id").agg(
        expr(f"{earliest} AS earliest"), expr(f"{latest} AS latest")
    )
    return join_dimension(changes, bounds, ["card_id"], "inner").filter(
        "burst_end >= earliest AND burst_start <= latest"
    )


def _merge_adjacent_bursts(partial_bursts: DataFrame, quiet: timedelta) -> DataFrame:
    window = Window.partitionBy("card_id").orderBy("burst_start", "burst_end")
    previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = unix_micros("burst_start") - unix_micros(previous_end) > to_micros(
        quiet
    )
    flagged_df = partial_bursts.withColumn("starts_anew", is_new_burst)
    return _aggregate_bursts(
        flagged_df.withColumn("burst", count_if("starts_anew").over(window)),
        col("burst"),
    )


def stream_card_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the silver transactions and return each card's bursts, using a 30-minute inactivity gap."""
    columns = (
        "card_id",
        "transaction_timestamp",
        "transaction_date",
        "amount",
        "has_transaction_error",
    )
    replay = Replay(
        open_dataset(spark, folder).transactions(*columns), "transaction_date"
    )
    changelog = burst_ledger(spark, scratch_folder(spark, "bursts"))
    run_replay([replay], burst_job(replay.stream, changelog))
    return current_bursts(changelog.read())
