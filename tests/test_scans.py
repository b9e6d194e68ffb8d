"""Test how many times jobs scan their input and that scan optimisations preserve results."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from cardlake.incremental.labels import apply_labels
from cardlake.incremental.merge import ReplacementCount
from cardlake.incremental.transactions import apply_delivery
from cardlake.lake import Lake
from cardlake.layers.feeds import CARDS, CATEGORIES, LABELS, TRANSACTIONS
from cardlake.layers.runs import AUDIT_COLUMNS, Run
from cardlake.operators.placement import least_in_place, with_split_id
from cardlake.operators.skew import find_skewed_keys
from cardlake.sources.literals import create_local_df
from cardlake.streaming.layers import gold_job
from cardlake.streaming.runner import Replay, run_replay
from cardlake.workspace import cached, materialise
from tests.samples import raw, transaction
from tests.support import collect_rows, data_file_mtimes, collect_values
from tests.test_streaming import FileStreamSource, run_each_batch_twice

NUM_ROWS = 1000
NUM_LABELLED = 200_000
FILES = "Scan parquet"
CACHE = "InMemoryTableScan"
STREAM = "Scan ExistingRDD"


def _row_counters(node: dict) -> Iterator[tuple[int, str]]:
    for metric in node["metrics"]:
        if metric["name"] == "number of output rows":
            yield metric["accumulatorId"], node["nodeName"].strip()
    for child in node["children"]:
        yield from _row_counters(child)


@contextmanager
def rows_by_step(spark: SparkSession) -> Iterator[Counter]:
    """Count output rows per plan node type across all actions in the block, using the Spark event log."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    row_counts = Counter()
    node_by_accumulator = {}
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(f"file:{log_dir}"),
            log_conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield row_counts
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line) for line in Path(log_dir, "log").read_text().splitlines()
        ]
    for event in events:
        node_by_accumulator.update(
            _row_counters(event["sparkPlanInfo"]) if "sparkPlanInfo" in event else ()
        )
    for event in events:
        for accumulator in (
            event["Task Info"]["Accumulables"]
            if event["Event"] == "SparkListenerTaskEnd"
            else ()
        ):
            if accumulator["ID"] in node_by_accumulator:
                row_counts[node_by_accumulator[accumulator["ID"]]] += int(
                    accumulator["Update"]
                )


@pytest.fixture(autouse=True)
def small_files(monkeypatch):
    """Lower the rows-per-file threshold so small inputs exercise the code paths used at scale."""
    monkeypatch.setattr("cardlake.operators.placement._FILE_ROWS", 3)


def make_delivery(spark: SparkSession, *rows: dict) -> DataFrame:
    return materialise(raw(spark, "transactions", *rows).coalesce(1))


def numbered(ids: range) -> list[dict]:
    return [transaction(id=str(txn_id)) for txn_id in ids]


def test_delivery_is_scanned_once_for_load_and_once_for_change_feed(spark):
    lake = Lake.scratch(spark)
    for batch_id in range(2):
        delivery_df = make_delivery(
            spark, *numbered(range(batch_id * NUM_ROWS, (batch_id + 1) * NUM_ROWS))
        )
        with rows_by_step(spark) as row_counts:
            apply_delivery(
                lake.silver(TRANSACTIONS),
                lake.delivery_quarantine,
                delivery_df,
                batch_id,
            )
        assert row_counts[FILES] == 2 * NUM_ROWS


def test_reusing_deduplicated_rows_does_not_recount_fragmented_months(spark):
    df = with_split_id(
        spark.range(0, NUM_ROWS, 1, 2).selectExpr(
            "id % 990 AS key", "id", "greatest(id, 980) AS month"
        )
    )
    with cached(df), least_in_place(
        df, ["key"], ["month"]
    ) as deduplicated_df, rows_by_step(spark) as row_counts:
        assert collect_values(deduplicated_df, "id") == list(range(990))
    assert 0 < row_counts[CACHE] <= 3 * NUM_ROWS


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_change_feed_contains_only_upserts_from_duplicate_malformed_and_empty_deliveries(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("cardlake.incremental.merge.BROADCAST_KEYS", broadcast_keys)
    lake = Lake.scratch(spark)
    silver = lake.silver(TRANSACTIONS)
    quarantine = lake.delivery_quarantine
    # Synthetic data: null ids, and duplicates that sort lower, higher or equal, contain a null or fall in another month.
    rejected_df = make_delivery(spark, transaction(id=None))
    first_df = make_delivery(spark, *numbered(range(6)))
    second_df = make_delivery(
        spark,
        *[transaction(id="1", amount=amount) for amount in ("$99", "$1", "?")],
        *[
            transaction(id="2", amount="$99"),
            transaction(id="3"),
            transaction(id="7"),
            transaction(id=None),
        ]
        * 2,
        *[
            transaction(id="4", merchant_city=None),
            transaction(id="5", date="2022-12"),
            transaction(id="5"),
        ],
    )
    assert apply_delivery(silver, quarantine, rejected_df, 0) == []
    assert not data_file_mtimes(lake.folder("silver"))
    assert apply_delivery(silver, quarantine, first_df, 1) == []
    replacements = apply_delivery(silver, quarantine, second_df, 2)
    assert sorted(replacements) == [
        ReplacementCount((2023, 1), (2022, 12), 1),
        ReplacementCount((2023, 1), (2023, 1), 2),
    ]

    cleaned_df = TRANSACTIONS.clean(rejected_df.union(first_df).union(second_df))
    assert collect_rows(silver.read(), *TRANSACTIONS.columns) == collect_rows(
        TRANSACTIONS.survivors(cleaned_df)
    )
    assert collect_rows(quarantine.read().drop(*AUDIT_COLUMNS)) == collect_rows(
        TRANSACTIONS.quarantined(cleaned_df)
    )
    change_feed_df = spark.read.schema(silver.schema).parquet(
        silver.change_feed, recursiveFileLookup=True
    )
    upserted_df = TRANSACTIONS.survivors(cleaned_df).filter(
        "transaction_id IN (1, 4, 5, 7)"
    )
    assert collect_rows(change_feed_df, *TRANSACTIONS.columns) == collect_rows(
        TRANSACTIONS.silver(first_df).union(upserted_df)
    )

    mtimes_before = data_file_mtimes(lake.folder("silver"))
    for redelivery_df in (second_df, second_df.limit(0)):
        assert apply_delivery(silver, quarantine, redelivery_df, 3) == []
        assert data_file_mtimes(lake.folder("silver")) == mtimes_before


@pytest.fixture
def labelled_lake(spark):
    """Return a lake with no cards or categories and a large label table that marks even ids as fraud."""
    lake = Lake.scratch(spark)
    labels_df = spark.range(NUM_LABELLED).selectExpr(
        "id AS transaction_id", "id % 2 = 0 AS is_fraud"
    )
    lake.store(
        {
            LABELS: labels_df,
            **{
                feed: create_local_df(spark, [], feed.schema)
                for feed in (CATEGORIES, CARDS)
            },
        }
    )
    return lake


def silver_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    return Run().stamp(TRANSACTIONS.silver(raw(spark, "transactions", *rows)))


def test_gold_job_scans_batch_once_and_prunes_labels_by_id_range(spark, labelled_lake):
    silver_df = silver_rows(
        spark, *numbered(range(2)), transaction(id="150000", date="2023-02-01")
    )
    replay = Replay(silver_df, "transaction_date", deliveries=2)
    with rows_by_step(spark) as row_counts:
        run_replay([replay], gold_job(replay.stream, labelled_lake, labelled_lake.gold))
    assert collect_rows(labelled_lake.gold.read(), *LABELS.columns) == [
        (0, True),
        (1, False),
        (150_000, True),
    ]
    assert row_counts[STREAM] == 3
    assert 0 < row_counts[FILES] < NUM_LABELLED / 2


def test_gold_job_handles_empty_batches_and_null_duplicate_or_sparse_ids(
    spark, labelled_lake
):
    silver_df = silver_rows(
        spark, *[transaction(id=str(txn_id)) for txn_id in (2, NUM_LABELLED - 1, 2**40)]
    )
    null_id_df = silver_df.withColumn("transaction_id", silver_df.transaction_id + None)
    source = FileStreamSource(
        silver_df.limit(0), silver_df.union(silver_df).union(null_id_df)
    )
    run_each_batch_twice(
        gold_job(source.stream, labelled_lake, labelled_lake.gold), source
    )
    # A null id never matches an existing row, so each run of its batch inserts another row.
    expected = [
        (None, None),
        (None, None),
        (2, True),
        (NUM_LABELLED - 1, False),
        (2**40, None),
    ]
    assert collect_rows(labelled_lake.gold.read(), *LABELS.columns) == expected


@pytest.fixture
def flagged_lake(labelled_lake):
    """Extend labelled_lake with a gold table holding the labelled ids across ten months, plus two unlabelled ids."""
    fraud_expr = "if(id >= 0, id % 2 = 0, NULL) AS is_fraud"
    month_expr = f"int(id * 10 div {NUM_LABELLED}) + 1 AS transaction_month"
    ids_df = labelled_lake.spark.range(-2, NUM_LABELLED)
    labelled_lake.gold.overwrite(
        ids_df.selectExpr(
            "id AS transaction_id", fraud_expr, "2023 AS transaction_year", month_expr
        )
    )
    return labelled_lake


def changed_flags(lake: Lake, *labels: tuple) -> list[tuple]:
    changes_df = apply_labels(
        lake.silver(LABELS),
        lake.gold,
        create_local_df(lake.spark, labels, "key string, value string"),
    )
    return collect_rows(changes_df, "transaction_id", "old_is_fraud", "new_is_fraud")


def test_late_label_lookup_scans_once_and_prunes_by_id_range(spark, flagged_lake):
    with rows_by_step(spark) as row_counts:
        assert changed_flags(flagged_lake, ("2", "Yes"), ("3", "Yes")) == []
    assert 0 < row_counts[FILES] < NUM_LABELLED / 4


def test_gold_recovers_from_interruption_with_null_duplicate_and_malformed_labels(
    flagged_lake, monkeypatch
):
    # Synthetic data: labels with a missing id or flag, conflicting values, or no matching transaction.
    labels = [
        (None, "Yes"),
        ("?", "No"),
        ("-1", "Yes"),
        ("-1", "No"),
        ("-2", None),
        ("-2", "Yes"),
        ("-9", "Yes"),
    ]
    labels += [("2", "No"), ("2", "No"), ("3", "Yes"), ("4", "?")]
    assert changed_flags(flagged_lake) == []
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "cardlake.incremental.labels.update_flags",
            Mock(side_effect=InterruptedError),
        )
        changed_flags(flagged_lake, *labels)
    assert changed_flags(flagged_lake, *labels) == [
        (-1, None, False),
        (2, True, False),
        (4, True, None),
    ]
    assert changed_flags(flagged_lake, ("4", "No"), ("-2", "Yes")) == []
    silver_df = (
        flagged_lake.silver(LABELS)
        .read()
        .filter("transaction_id < 5 AND transaction_id NOT IN (0, 1)")
    )
    assert collect_rows(silver_df, *LABELS.columns) == [
        (-9, True),
        (-2, None),
        (-1, False),
        (2, False),
        (3, False),
        (4, None),
    ]


@pytest.mark.parametrize(
    ("key", "heavy"),
    [("least(id, 500)", [500]), ("7", [7]), ("id", []), ("bigint(NULL)", [])],
)
def test_skewed_keys_are_found_in_single_scan(spark, key, heavy):
    df = spark.range(NUM_ROWS).selectExpr(f"{key} AS key")
    with cached(df), rows_by_step(spark) as row_counts:
        assert find_skewed_keys(df, "key") == heavy
    assert row_counts[CACHE] <= NUM_ROWS
    assert find_skewed_keys(df.limit(0), "key") == []
