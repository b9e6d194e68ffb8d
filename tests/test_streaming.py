"""Test streaming jobs with late data and restarts. Each micro-batch is rerun to simulate a failure before commit."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from cardlake.lake import Lake
from cardlake.layers.feeds import TRANSACTIONS
from cardlake.layers.runs import AUDIT_COLUMNS
from cardlake.sources.batch_log import BatchLog
from cardlake.sources.literals import create_local_df
from cardlake.sources.tables import Table
from cardlake.streaming import daily_totals, label_matching, velocity_alerts
from cardlake.streaming.bursts import burst_job, burst_ledger, current_bursts
from cardlake.streaming.layers import silver_job
from cardlake.streaming.runner import Replay, run_replay, small_state_session, start
from cardlake.streaming.state import FILES_BEFORE_COMPACTION, EventState
from cardlake.workspace import scratch_folder
from tests.samples import documents, label_text, raw, transaction
from tests.support import collect_rows, data_file_mtimes, collect_values


class FileStreamSource:
    """A file stream source that receives the given batches one at a time."""

    def __init__(self, *batches: DataFrame):
        self.spark = batches[0].sparkSession
        self.batches = list(batches)
        self.folder = scratch_folder(self.spark, "inbox")
        Path(self.folder).mkdir()
        self.stream = self.spark.readStream.schema(batches[0].schema).parquet(
            self.folder
        )


def run_each_batch_twice(job, *sources: FileStreamSource) -> None:
    checkpoint_dir = scratch_folder(sources[0].spark, "checkpoint")
    for batch_id in range(len(sources[0].batches)):
        for source in sources:
            source.batches[batch_id].coalesce(1).write.mode("append").parquet(
                source.folder
            )
        start(job, checkpoint_dir).awaitTermination()
        for commit_file in (str(batch_id), f".{batch_id}.crc"):
            Path(checkpoint_dir, "commits", commit_file).unlink()
        start(job, checkpoint_dir).awaitTermination()


@pytest.fixture
def folder(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture
def batch(spark):
    return lambda *rows: raw(spark, "transactions", *rows)


def transaction_at(txn_id: int, time: str, **overrides) -> dict:
    return transaction(id=str(txn_id), date=f"2023-01-10 {time}", **overrides)


def test_replay_delivers_whole_months_in_order_exactly_once(batch):
    days_per_batch = []
    replay = Replay(
        batch(
            *[transaction(delivery_date=date(2023, n // 2, n)) for n in range(2, 10)]
        ),
        "delivery_date",
    )
    job = replay.stream.writeStream.foreachBatch(
        lambda df, _: days_per_batch.append(collect_values(df, "day(delivery_date)"))
    )
    run_replay([replay], job)
    assert days_per_batch == [[2, 3], [4, 5], [6, 7, 8, 9]]


def test_small_state_session_limits_state_partitions_without_changing_caller_session(
    spark, batch, folder
):
    replay = Replay(
        batch(transaction()),
        "delivery_date",
        deliveries=1,
        reader=small_state_session(spark, 2),
    )
    replay.deliver()
    counts_df = replay.stream.groupBy("id").count()
    query = start(
        counts_df.writeStream.outputMode("complete").format("noop"),
        folder("checkpoint"),
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_streamed_silver_and_quarantine_match_full_load(spark, batch, folder):
    first_df = batch(
        transaction(date="2023-06-01"), transaction(id="2"), transaction(id="?")
    )
    second_df = batch(
        transaction(), transaction(id="2", amount="$99"), transaction(id="?")
    )
    source = FileStreamSource(first_df, second_df)
    silver = Lake.scratch(spark).silver(TRANSACTIONS)
    quarantine = Lake(spark, folder("lake")).delivery_quarantine
    run_each_batch_twice(silver_job(source.stream, silver, quarantine), source)
    cleaned_df = TRANSACTIONS.clean(first_df.union(second_df))
    assert collect_rows(silver.read(), *TRANSACTIONS.columns) == collect_rows(
        TRANSACTIONS.survivors(cleaned_df)
    )
    assert collect_rows(quarantine.read().drop(*AUDIT_COLUMNS)) == collect_rows(
        TRANSACTIONS.quarantined(cleaned_df)
    )


def test_state_bounds_file_count_and_prunes_unrelated_weeks_for_late_rows(
    spark, folder
):
    state = EventState(spark, folder("state"), "id bigint, day date", "day")

    def make_events(event_id: int, *months: int) -> DataFrame:
        return create_local_df(
            spark,
            [(event_id, date(2023, month, 15)) for month in months],
            "id bigint, day date",
        )

    state.append(0, make_events(0, *range(1, 13)))
    for batch_id in (*range(1, 14), 13):
        state.append(batch_id, make_events(batch_id, 12))
        assert len(data_file_mtimes(folder("state"))) <= 11 + FILES_BEFORE_COMPACTION
    assert state.read().count() == 12 + 13

    for filename in sorted(data_file_mtimes(folder("state")))[1:11]:
        Path(folder("state"), filename).write_text("made unreadable for the test")
    nearby_df = state.near(make_events(14, 1, 12), margin_days=3, before=13)
    assert collect_rows(nearby_df, "id", "month(day)") == [
        (0, 1),
        *[(event_id, 12) for event_id in range(13)],
    ]


def test_daily_totals_route_rows_over_three_days_late_to_late_table(
    spark, batch, folder
):
    batches = [
        batch(transaction(delivery_date=date(2023, 1, day), amount=f"-{day}"))
        for day in (13, 14)
    ]
    totals_table = Table(spark, folder("totals"), daily_totals.TOTALS_SCHEMA)
    late_table = Table(spark, folder("late"), daily_totals.LATE_ROWS_SCHEMA)
    for build_job, table in (
        (daily_totals.totals_job, totals_table),
        (daily_totals.late_rows_job, late_table),
    ):
        source = FileStreamSource(*batches)
        run_each_batch_twice(build_job(source.stream, table), source)
    assert collect_rows(totals_table.read()) == [
        (date(2023, 1, 10), "Swipe Transaction", 1, 13, 1, 14)
    ]
    assert collect_values(late_table.read(), "amount") == [-14]


def test_label_matches_transaction_once_regardless_of_arrival_order(
    spark, batch, folder
):
    def make_label_file(delivery_date: date, *ids: int) -> list[dict]:
        return documents(
            label_text(dict.fromkeys(ids, "Yes")), delivery_date=delivery_date
        )

    cutoff_date = date(2023, 2, 9)
    after_cutoff = date(2023, 2, 10)
    txn_source = FileStreamSource(
        batch(transaction_at(1, "9"), transaction_at(3, "9"), transaction_at(4, "9")),
        batch(transaction_at(1, "10"), transaction_at(2, "9")),
    )
    label_source = FileStreamSource(
        raw(spark, "label_files", *make_label_file(date(2023, 1, 10), 1, 2)),
        raw(
            spark,
            "label_files",
            *make_label_file(cutoff_date, 3),
            *make_label_file(after_cutoff, 4),
        ),
    )
    match_log = BatchLog(spark, folder("matches"), label_matching.MATCH_SCHEMA)
    job = label_matching.matching_job(
        txn_source.stream, label_source.stream, folder("state"), match_log
    )
    run_each_batch_twice(job, txn_source, label_source)
    assert collect_rows(match_log.read(), "transaction_id", "delay_days") == [
        (1, 0),
        (2, 0),
        (3, 30),
    ]


def test_velocity_job_upserts_alerts_for_late_events_and_ignores_duplicates(
    spark, batch, folder
):
    on_time_rows = [
        transaction_at(txn_id, time)
        for txn_id, time in enumerate(["12:00", "12:15", "12:30", "12:45", "12:59"])
    ]
    source = FileStreamSource(
        batch(*on_time_rows),
        batch(on_time_rows[0], transaction_at(8, "12:01"), transaction_at(9, "13:00")),
    )
    alerts = velocity_alerts.alert_table(spark, folder("alerts"))
    run_each_batch_twice(
        velocity_alerts.velocity_job(source.stream, folder("state"), alerts), source
    )
    assert collect_rows(
        alerts.read(), "date_format(window_start, 'HH:mm')", "event_count"
    ) == [("12:00", 6), ("12:15", 5)]


def test_late_transaction_merges_adjacent_bursts(spark, batch, folder):
    first_df = batch(
        transaction_at(1, "10:00"),
        transaction_at(2, "11:00"),
        transaction_at(3, "11:30:01"),
    )
    late_df = batch(transaction_at(4, "10:30", errors="Bad PIN"))
    source = FileStreamSource(
        TRANSACTIONS.silver(first_df), TRANSACTIONS.silver(late_df)
    )
    ledger = burst_ledger(spark, folder("bursts"))
    run_each_batch_twice(burst_job(source.stream, ledger), source)
    time_exprs = [
        f"date_format(burst_{boundary}, 'HH:mm')" for boundary in ("start", "end")
    ]
    assert collect_rows(
        current_bursts(ledger.read()),
        *time_exprs,
        "transaction_count",
        "total_value",
        "error_count",
    ) == [
        ("10:00", "11:00", 3, 75, 1),
        ("11:30", "11:30", 1, 25, 0),
    ]


def test_late_transaction_merges_into_multi_week_burst(spark, batch, folder):
    daily_rows = [
        transaction(id=str(offset), date=str(date(2023, 1, 1) + timedelta(offset)))
        for offset in range(70)
    ]
    source = FileStreamSource(
        *[
            TRANSACTIONS.silver(batch(*rows))
            for rows in (daily_rows, [transaction(id="99", date="2023-02-05")])
        ]
    )
    ledger = burst_ledger(spark, folder("bursts"))
    run_each_batch_twice(
        burst_job(source.stream, ledger, quiet=timedelta(days=1)), source
    )
    assert collect_values(current_bursts(ledger.read()), "transaction_count") == [71]
