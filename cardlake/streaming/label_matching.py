"""Join a stream of fraud labels to the corresponding stream of transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, datediff, lit
from pyspark.sql.streaming import DataStreamWriter

from cardlake.dataset import open_dataset
from cardlake.layers import labels, transactions
from cardlake.layers.feeds import LABELS, TRANSACTIONS
from cardlake.operators.json_members import member_entries
from cardlake.sources.batch_log import BatchLog
from cardlake.streaming.runner import Replay, run_replay
from cardlake.streaming.state import EventState
from cardlake.workspace import materialised, scratch_folder, run_concurrently

MATCH_SCHEMA = "transaction_id bigint, transaction_date date, label_date date, is_fraud boolean, delay_days int"

# Shared by both streams: `day` is the transaction date for transactions and the delivery date for labels.
_EVENT_SCHEMA = "transaction_id bigint, day date, is_label boolean, is_fraud boolean"


def matching_job(
    raw_transactions: DataFrame,
    label_files: DataFrame,
    state_folder: str,
    matches: BatchLog,
    max_days: int = 30,
) -> DataStreamWriter:
    """Append each distinct transaction-label pair once, in the first batch by which both sides have arrived."""
    state = EventState(matches.spark, state_folder, _EVENT_SCHEMA, "day")
    label_entries = LABELS.clean(
        member_entries(label_files, labels.MEMBER), keep=["delivery_date"]
    )
    event_stream = (
        transactions.get_valid_records(raw_transactions)
        .selectExpr(
            "transaction_id",
            "transaction_date AS day",
            "false AS is_label",
            "boolean(NULL) AS is_fraud",
        )
        .union(
            LABELS.accepted(label_entries).selectExpr(
                "transaction_id", "delivery_date", "true", "is_fraud"
            )
        )
    )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        with materialised(df.distinct()) as events:
            matches.write(
                batch_id,
                _find_new_matches(
                    events, state.near(events, max_days, before=batch_id), max_days
                ),
            )
            state.append(batch_id, events)

    return event_stream.writeStream.foreachBatch(process_batch)


def _find_new_matches(
    new_events: DataFrame, prior_events: DataFrame, max_days: int
) -> DataFrame:
    """Return the transaction-label pairs that involve at least one new event.

    Both sides are deduplicated by id and day, so the date range bounds the join output even for hot keys.
    """
    # Force sort-merge joins: stored ids compress so well that Spark would otherwise broadcast millions of them.
    related_events = prior_events.join(
        new_events.hint("merge"), "transaction_id", "left_semi"
    )
    events = (
        new_events.withColumn("is_new", lit(True))
        .unionByName(related_events.withColumn("is_new", lit(False)))
        .groupBy(*new_events.columns)
        .agg(bool_and("is_new").alias("is_new"))
    )
    transaction_events = events.filter("NOT is_label").selectExpr(
        "transaction_id", "day AS transaction_date", "is_new"
    )
    label_events = events.filter("is_label").withColumnsRenamed(
        {"day": "label_date", "is_new": "new_label"}
    )
    return (
        transaction_events.join(label_events.hint("merge"), "transaction_id")
        .withColumn("delay_days", datediff("label_date", "transaction_date"))
        .filter(f"(is_new OR new_label) AND delay_days BETWEEN 0 AND {max_days}")
        .drop("is_new", "new_label", "is_label")
    )


def stream_label_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Stream transactions and label files together and return the pairs at most 30 days apart."""
    dataset = open_dataset(spark, folder)
    matches = BatchLog(spark, scratch_folder(spark, "matches"), MATCH_SCHEMA)
    replays = run_concurrently(
        spark,
        lambda: Replay(dataset.raw(TRANSACTIONS), "delivery_date"),
        lambda: Replay(dataset.label_files(), "delivery_date"),
    )
    streams = [replay.stream for replay in replays]
    run_replay(
        replays, matching_job(*streams, scratch_folder(spark, "arrivals"), matches)
    )
    return matches.read()
