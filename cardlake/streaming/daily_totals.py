"""Daily totals of the feed as delivered. State is bounded by the number of days, so it is kept in the state store.

Read the stream in a `small_state_session`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from cardlake.dataset import open_dataset
from cardlake.functions.measures import money_sum
from cardlake.layers import transactions
from cardlake.layers.feeds import TRANSACTIONS
from cardlake.sources.tables import Table
from cardlake.streaming.runner import Replay, run_replay, small_state_session
from cardlake.workspace import scratch_folder

TOTALS_SCHEMA = """
    transaction_date date, transaction_method string,
    on_time_count bigint, on_time_value decimal(28,2), late_count bigint, late_value decimal(28,2)
"""
LATE_ROWS_SCHEMA = f"{TRANSACTIONS.schema}, delivery_date date"

# Derive lateness from the row itself. A watermark would make it depend on micro-batch boundaries.
_IS_LATE = f"datediff(delivery_date, transaction_date) > {transactions.ON_TIME_DAYS}"


def totals_job(raw: DataFrame, totals: Table) -> DataStreamWriter:
    """Publish counts and values per day and method. Late rows never change a closed day's on-time totals."""
    measures = []
    for prefix, condition in {"on_time": f"NOT ({_IS_LATE})", "late": _IS_LATE}.items():
        measures.append(expr(f"count_if({condition}) AS {prefix}_count"))
        measures.append(
            money_sum("abs(amount)", where=condition).alias(f"{prefix}_value")
        )
    valid_df = transactions.get_valid_records(raw, keep=["delivery_date"])
    daily_totals = valid_df.groupBy("transaction_date", "transaction_method").agg(
        *measures
    )
    totals.prepare()
    return daily_totals.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: totals.overwrite(df)
    )


def late_rows_job(raw: DataFrame, late_rows: Table) -> DataStreamWriter:
    """Append valid late-arriving rows to a separate table."""
    return late_rows.appender(
        transactions.get_valid_records(raw, keep=["delivery_date"]).filter(_IS_LATE)
    )


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw transactions into daily totals per method, counting and storing late rows separately."""
    replay = Replay(
        open_dataset(spark, folder).raw(TRANSACTIONS),
        "delivery_date",
        reader=small_state_session(spark),
    )
    totals = Table(spark, scratch_folder(spark, "daily-totals"), TOTALS_SCHEMA)
    late_rows = Table(spark, scratch_folder(spark, "late-rows"), LATE_ROWS_SCHEMA)
    run_replay(
        [replay],
        totals_job(replay.stream, totals),
        late_rows_job(replay.stream, late_rows),
    )
    return totals.read()
