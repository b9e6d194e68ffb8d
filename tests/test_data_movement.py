"""Tests for full-row shuffle volume and the correctness of shuffle optimisations."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from cardlake.dataset import Snapshot
from cardlake.detection.charges import find_subscriptions
from cardlake.functions.dates import HOUR
from cardlake.graph.communities import find_communities
from cardlake.graph.links import card_merchant_links
from cardlake.layers import gold
from cardlake.layers.feeds import TRANSACTIONS
from cardlake.models import fraud
from cardlake.operators.placement import least_in_place, with_split_id
from cardlake.operators.sequences import filter_by_preceding_gap
from cardlake.operators.sieve import filter_candidates
from cardlake.sources import files
from cardlake.workspace import cached
from tests.samples import card, documents, transaction, user, write_snapshot
from tests.support import final_plan, collect_rows, settings, collect_values

NUM_ROWS = 3000
DAYS = [date(2023, month, 28) for month in (2, 5, 8)]


def _find_plan_nodes(node, target_name: str) -> Iterator:
    name = node.nodeName()
    if name == target_name:
        yield node
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [node.plan()]
    elif node.getClass().getSimpleName() == "InMemoryTableScanExec":
        children = [node.relation().cachedPlan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from _find_plan_nodes(child, target_name)


def _count_shuffled_full_rows(exchange, columns: list[str]) -> int:
    """Count the rows written by an exchange, excluding label-only rows shuffled with the transactions."""
    count = exchange.metrics().apply("shuffleRecordsWritten").value()
    if {"_label", "_part"} <= set(columns):
        count -= sum(
            join.metrics().apply("numOutputRows").value()
            for join in _find_plan_nodes(exchange, "SortMergeJoin")
        )
    return count


@contextmanager
def shuffled_columns() -> Iterator[Counter]:
    """Count shuffled rows per column for the Parquet writes in the block. The counter is populated on exit."""
    shuffle_counts = Counter()
    exchanges = {}
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer, *args, **kwargs) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        for node in _find_plan_nodes(plan, "Exchange"):
            column_names = list(node.schema().fieldNames())
            exchanges[node.id()] = column_names, _count_shuffled_full_rows(
                node, column_names
            )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_metrics)
        yield shuffle_counts
    for columns, count in exchanges.values():
        shuffle_counts.update(dict.fromkeys(columns, count))


def write_monthly_deliveries(folder) -> str:
    """Write a synthetic snapshot of three monthly deliveries, the last including corrections to the first."""

    def make_transaction(index: int, **overrides) -> dict:
        day = DAYS[3 * index // NUM_ROWS]
        timestamp = f"{day:%Y-%m}-{index % 27 + 1:02} {index % 23:02}:00:00"
        defaults = {
            "id": str(index),
            "date": timestamp,
            "card_id": str(index % 50),
            "amount": f"${index + 5}.00",
        }
        return transaction(**{**defaults, "delivery_date": day, **overrides})

    def make_label_files(transaction_ids: range, day: date) -> list[dict]:
        labels = {i: "No" if i % 7 else "Yes" for i in transaction_ids}
        return documents(json.dumps({"target": labels}), delivery_date=day)

    corrections = [
        make_transaction(i, amount=text, delivery_date=DAYS[2])
        for i, text in enumerate(["$1.00", "$99.00", "?"])
    ]
    return write_snapshot(
        folder,
        transactions=[*map(make_transaction, range(NUM_ROWS)), *corrections],
        cards=[card(id=str(i)) for i in range(49)],
        users=[user()],
        mcc_files=documents('{"5812": "Restaurants"}'),
        label_files=[
            *make_label_files(range(0, NUM_ROWS, 3), DAYS[0]),
            *make_label_files(range(0, NUM_ROWS, 2), DAYS[2]),
        ],
    )


@pytest.fixture(autouse=True)
def small_thresholds(monkeypatch):
    """Lower the size thresholds so a few thousand rows exercise the code paths used for millions."""
    monkeypatch.setattr("cardlake.operators.placement._FILE_ROWS", 100)
    monkeypatch.setattr("cardlake.operators.placement._TASK_ROWS", 2000)
    monkeypatch.setattr("cardlake.incremental.merge.BROADCAST_KEYS", 0)
    monkeypatch.setattr("cardlake.incremental.labels._LONGEST_LIST", 13)


def test_filter_candidates_matches_null_keys_and_mixed_key_types(spark):
    df = spark.range(NUM_ROWS).selectExpr("nullif(id, 0) AS id")
    keys_df = spark.range(0, NUM_ROWS, 1000).selectExpr("int(nullif(id, 0)) AS id")
    assert collect_values(filter_candidates(df, keys_df, ["id"]), "id") == [
        None,
        1000,
        2000,
    ]


def test_communities_limit_edge_shuffles_and_are_unchanged_by_skew_handling(
    spark, monkeypatch
):
    merchant_expr = "if(id % 7 = 0, 999, id % 3 * 100 + id % 19) AS merchant_id"
    edges_df = card_merchant_links(
        spark.range(NUM_ROWS).selectExpr(
            "id % 60 AS card_id", merchant_expr, "false AS is_fraud"
        )
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled_columns() as shuffle_counts:
        members = collect_rows(find_communities(edges_df))
    assert (
        shuffle_counts["merchant_id"] + shuffle_counts["source"] <= 3 * edges_df.count()
    )
    monkeypatch.setattr("cardlake.graph.communities._TASK_WEIGHT", 100)
    assert collect_rows(find_communities(edges_df)) == members


def test_scratch_csv_files_are_compressed_and_complete(spark, tmp_path):
    snapshot = Snapshot(spark, write_monthly_deliveries(tmp_path))
    lake = snapshot.unloaded(TRANSACTIONS)
    raw_df = snapshot.raw(TRANSACTIONS)
    assert files.total_size(spark, lake.bronze(TRANSACTIONS.name)) < 30 * NUM_ROWS
    assert collect_rows(TRANSACTIONS.clean(lake.raw(TRANSACTIONS))) == collect_rows(
        TRANSACTIONS.clean(raw_df)
    )


def test_find_subscriptions_filters_one_off_purchases_before_aggregation(spark):
    date_expr = "add_months(date'2023-11-01', int(id % 3)) AS transaction_date"
    subscriptions_df = find_subscriptions(
        spark.range(NUM_ROWS).selectExpr(
            "1 card_id", "1 merchant_id", "greatest(id, 2) amount", date_expr
        )
    )
    plan = final_plan(subscriptions_df)
    assert "Filter" in plan[plan.index("Aggregate") : plan.index("Window")]
    assert collect_rows(subscriptions_df, "amount", "month_count") == [(2, 3)]


def test_gap_filter_shuffles_only_rows_close_in_time(spark):
    time_expr = "timestamp_seconds((id div 2 - 20) * 1800 + id % 2 * if(id < 100, 3600, 360000)) AS time"
    with shuffled_columns() as shuffle_counts:
        filtered_df = filter_by_preceding_gap(
            spark.range(NUM_ROWS).selectExpr("id", "id div 2 AS key", time_expr),
            ["key"],
            "time",
            "id",
            HOUR,
        )
    assert collect_values(filtered_df, "id") == list(range(1, 100, 2))
    assert shuffle_counts["time"] == 100


def test_review_curve_materialises_features_only_for_labelled_transactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        fraud, "materialise", materialise_spy := Mock(wraps=fraud.materialise)
    )
    curve_df = fraud.fraud_review_budget_curve(
        spark, write_monthly_deliveries(tmp_path)
    )
    labelled_ids = [i for i in range(NUM_ROWS) if i % 2 == 0 or i % 3 == 0]
    assert (
        collect_values(materialise_spy.call_args.args[0], "transaction_id")
        == labelled_ids
    )
    assert max(collect_values(curve_df, "reviewed_count")) == sum(
        i >= 2000 for i in labelled_ids
    )


@pytest.mark.parametrize(
    "month", ["id div 1000", "id % 200", "if(id % 2 = 0, 0, id % 200)"]
)
def test_deduplication_keeps_minimum_row_for_any_month_distribution(spark, month):
    df = with_split_id(
        spark.range(0, NUM_ROWS, 1, 3).selectExpr(
            "nullif(id % 2900, 0) AS key", "id", f"{month} AS month"
        )
    )
    with cached(df), least_in_place(df, ["key"], ["month"]) as deduplicated_df:
        assert collect_values(deduplicated_df, "id") == list(range(2900))
