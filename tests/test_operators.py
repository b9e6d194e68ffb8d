"""Test skew-resistant operators against brute-force results and check the query plans they rely on to scale."""

import random
from datetime import datetime, timedelta, timezone
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from cardlake.dataset import Snapshot
from cardlake.detection.card_use import card_use_exceptions
from cardlake.detection.outliers import client_amount_outliers
from cardlake.detection.velocity import with_velocity_features
from cardlake.functions.dates import HOUR, period_number
from cardlake.operators.dedup import keep_least
from cardlake.operators.joins import join_dimension
from cardlake.operators.ranking import ceil_percent, with_rank
from cardlake.operators.sequences import (
    SLICE_ID,
    filter_by_preceding_gap,
    asof_join,
    with_even_slices,
    with_running_total,
)
from cardlake.operators.skew import find_skewed_keys
from cardlake.sources.literals import create_local_df
from tests.support import final_plan, collect_rows, settings

SCHEMA = "key int, time timestamp, id int"


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return events near the epoch, sorted by key, time and id, with tied timestamps, one hot key and two sparse keys."""
    rng = random.Random(3)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    timestamps = [
        epoch + timedelta(minutes=10 * rng.randrange(-400, 400)) for _ in range(500)
    ]
    return sorted(
        (rng.choice([1] * 30 + [2, 3]), timestamp, event_id)
        for event_id, timestamp in enumerate(timestamps)
    )


@pytest.fixture
def skewed(spark):
    return spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


@pytest.fixture
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_gap_filter_finds_previous_event_across_slices(spark, events, many_slices):
    result_df = filter_by_preceding_gap(
        create_local_df(spark, events, SCHEMA), ["key"], "time", "id", HOUR
    )
    pairs = [
        (curr[2], prev[2], (curr[1] - prev[1]).total_seconds())
        for prev, curr in pairwise(events)
        if prev[0] == curr[0]
    ]
    assert collect_rows(
        result_df, "id", "previous.id AS previous", "gap_seconds"
    ) == sorted(p for p in pairs if p[2] <= 3600)


def test_asof_join_matches_latest_event_with_unbounded_lookback(
    spark, events, many_slices
):
    events = [*events, *[(2, events[0][1], event_id) for event_id in range(500, 800)]]
    probes = [*events[::2], (None, events[0][1], -1)]
    history = events[1::2]
    joined_df = asof_join(
        create_local_df(spark, probes, SCHEMA),
        create_local_df(spark, history, SCHEMA),
        ["key"],
        "time",
        "last",
    )
    expected = [
        (
            event_id,
            max(
                (
                    event
                    for event in history
                    if event[0] == key and event[1] <= timestamp
                ),
                default=[None],
            )[-1],
        )
        for key, timestamp, event_id in probes
    ]
    assert collect_rows(joined_df, "id", "last.id AS last") == sorted(expected)


def test_running_totals_continue_across_slices(spark, events):
    df = create_local_df(spark, events, SCHEMA)
    totals_df = with_running_total(
        df, ["key"], ["time", "id"], period_number("time", HOUR), "id"
    )
    ids_per_key = [
        [event_id for *_, event_id in group]
        for _, group in groupby(events, lambda event: event[0])
    ]
    expected = [
        (event_id, total, sum(ids))
        for ids in ids_per_key
        for event_id, total in zip(ids, accumulate(ids))
    ]
    assert collect_rows(totals_df, "id", "running_total", "grand_total") == sorted(
        expected
    )


def test_ranks_continue_across_partitions(spark, events):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df, row_count = with_rank(
            create_local_df(spark, events[::-1], SCHEMA), ["key", "time", "id"]
        )
    assert len(ranked_df.inputFiles()) > 1
    assert row_count == len(events)
    assert collect_rows(ranked_df) == [
        (*event, rank) for rank, event in enumerate(events, start=1)
    ]


def test_ceil_percent_rounds_up():
    assert [ceil_percent(count, 1) for count in (0, 1, 100, 101)] == [0, 1, 1, 2]


def test_find_skewed_keys_returns_only_non_null_hot_keys(skewed):
    assert find_skewed_keys(skewed, "key") == [0]
    assert find_skewed_keys(skewed.selectExpr("nullif(key, 0) AS key"), "key") == []


def test_dimension_join_uses_skew_join_between_aggregations(spark, skewed):
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    }
    with settings(spark, cluster_conf):
        joined_df = join_dimension(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in final_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        )


def test_transactions_are_not_broadcast_despite_small_size_estimate(
    spark, odd_snapshot
):
    for query in (client_amount_outliers, card_use_exceptions):
        assert "BuildLeft" not in final_plan(query(spark, odd_snapshot))


def test_duplicate_keys_are_dropped_before_shuffle(skewed):
    plan = final_plan(keep_least(skewed, ["key"]))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_velocity_features_match_with_and_without_slicing(
    spark, odd_snapshot, odd_transactions
):
    snapshot = Snapshot(spark, odd_snapshot)
    df = snapshot.transactions(
        "transaction_id", "card_id", "transaction_timestamp", "amount", "merchant_id"
    )
    all_card_ids = sorted({row["card_id"] for row in odd_transactions})
    assert 100 in snapshot.busy_cards()
    assert collect_rows(with_velocity_features(df, all_card_ids)) == collect_rows(
        with_velocity_features(df, [])
    )


def test_single_day_hot_card_is_distributed_across_slices(spark, many_slices):
    df = spark.range(4000).selectExpr("1 AS card_id", "id * 1000 AS at")
    slice_sizes = collect_rows(
        with_even_slices(df, ["card_id", "at"]).groupBy(SLICE_ID).count(), "count"
    )
    assert len(slice_sizes) == 8 and slice_sizes[-1] < (1000,)


def test_required_columns_are_parsed_once_and_unused_columns_are_pruned(
    spark, odd_snapshot
):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        plan = final_plan(Snapshot(spark, odd_snapshot).labelled("amount"))
    assert plan.count("as decimal(18,2))") == 1
    assert plan.count("Exchange") == 2
    assert not any(
        fragment in plan
        for fragment in ("merchant_id", "errors", "Python", "Broadcast")
    )
