"""Streaming alerts for cards with a high transaction count in a one-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, explode
from pyspark.sql.streaming import DataStreamWriter

from cardlake.dataset import open_dataset
from cardlake.detection.velocity import (
    HIGH_VELOCITY_MIN_EVENTS,
    find_high_velocity_windows,
)
from cardlake.functions.dates import utc_date, utc_date_sql
from cardlake.incremental.merge import merge
from cardlake.layers import transactions
from cardlake.layers.feeds import TRANSACTIONS
from cardlake.schemas import column_names
from cardlake.sources.tables import Table
from cardlake.streaming.runner import Replay, run_replay
from cardlake.streaming.state import EventState
from cardlake.workspace import materialised, scratch_folder

_ALERT_SCHEMA = (
    "card_id bigint, window_start timestamp, window_end timestamp, event_count bigint"
)
_EVENT_SCHEMA = "transaction_id bigint, card_id bigint, transaction_timestamp timestamp, transaction_date date"


def alert_table(spark: SparkSession, folder: str) -> Table:
    """Return the alerts table, partitioned by `window_month` (yyyyMM) so a batch rewrites only affected months."""
    date_expr = utc_date_sql("window_start")
    return Table(
        spark,
        folder,
        _ALERT_SCHEMA,
        ("window_month",),
        partition_value=f"year({date_expr}) * 100 + month({date_expr})",
    )


def velocity_job(
    raw_df: DataFrame,
    state_folder: str,
    alerts: Table,
    min_events: int = HIGH_VELOCITY_MIN_EVENTS,
) -> DataStreamWriter:
    """Upsert one alert per card and high-velocity window (one hour, 15-minute slide). Redelivered rows count once."""
    event_state = EventState(
        alerts.spark, state_folder, _EVENT_SCHEMA, "transaction_date"
    )
    alerts.prepare()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialised(batch_df) as new_df:
            alerts_df = find_high_velocity_windows(
                new_df.unionByName(
                    _filter_nearby_events(
                        event_state.near(new_df, 1, before=batch_id), new_df
                    )
                ),
                min_events,
            )
            # Windows at the edge of the loaded range may be undercounted. Counts only increase, so keep the maximum.
            merge(alerts, alerts_df, ["card_id", "window_start"], ["-event_count"])
            event_state.append(batch_id, new_df)

    return (
        transactions.get_valid_records(raw_df)
        .select(*column_names(_EVENT_SCHEMA))
        .writeStream.foreachBatch(process_batch)
    )


def _filter_nearby_events(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return past events that may share a window with a new event: same card, on a date within an hour of it."""
    start_date, end_date = (
        utc_date(f"transaction_timestamp {sign} INTERVAL 1 HOUR") for sign in "-+"
    )
    join_keys_df = new_df.select(
        "card_id",
        explode(array_distinct(array(start_date, end_date))).alias("transaction_date"),
    )
    return history_df.join(join_keys_df.distinct(), join_keys_df.columns, "left_semi")


def stream_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw transactions and return the one-hour windows in which a card has five or more."""
    replay = Replay(open_dataset(spark, folder).raw(TRANSACTIONS), "delivery_date")
    alerts = alert_table(spark, scratch_folder(spark, "velocity-alerts"))
    run_replay(
        [replay], velocity_job(replay.stream, scratch_folder(spark, "events"), alerts)
    )
    return alerts.read().drop("window_month")
