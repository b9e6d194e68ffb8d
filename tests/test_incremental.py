"""Tests that incremental merges are order-independent, idempotent and rewrite only changed partitions."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from cardlake.incremental.cards import apply_card_updates, initialize_card_table
from cardlake.incremental.merge import merge
from cardlake.incremental.transactions import (
    apply_corrections,
    apply_delivery,
    backfill,
    corrections_quarantine,
)
from cardlake.lake import Lake
from cardlake.layers import gold
from cardlake.layers.feeds import CARDS, LABELS, TRANSACTIONS
from cardlake.layers.runs import Run
from cardlake.sources import files
from cardlake.sources.literals import create_local_df
from cardlake.sources.tables import Table
from tests.samples import card, raw, transaction
from tests.support import collect_rows, data_file_mtimes, collect_values

JANUARY = date(2023, 1, 1)
APRIL = date(2023, 4, 1)
JULY = date(2023, 7, 1)


@pytest.fixture
def quarantine(spark, tmp_path):
    return Lake(spark, str(tmp_path)).delivery_quarantine


def month_files(table: Table, month: int) -> dict[str, int]:
    return data_file_mtimes(
        Path(table.path, "transaction_year=2023", f"transaction_month={month}")
    )


CORRECTIONS = [
    [transaction(), transaction(id="2", date="2023-02-01"), *[transaction(id="?")] * 2],
    [
        transaction(date="2023-03-01", delivery_date=JULY),
        transaction(id="2", amount="?", delivery_date=JULY),
    ],
    [
        transaction(id="3", date="2023-02-02", delivery_date=JULY),
        transaction(id="2", amount="!", delivery_date=JULY),
    ],
]


@pytest.mark.parametrize("calls", ["0 1 2", "2 1 0", "1 012 0"])
def test_corrections_are_order_independent_and_idempotent(spark, calls):
    lake = Lake.scratch(spark)
    for batch_indices in calls.split():
        rows = [row for index in batch_indices for row in CORRECTIONS[int(index)]]
        table = apply_corrections(lake, raw(spark, "transactions", *rows), batches=1)
    assert collect_rows(table.read(), "transaction_id", "transaction_month") == [
        (1, 3),
        (2, 2),
        (3, 2),
    ]
    assert table.partitions() == {(2023, 2), (2023, 3)}
    assert collect_values(corrections_quarantine(lake).read(), "transaction_id") == [
        None,
        None,
        2,
        2,
    ]

    mtimes_before = data_file_mtimes(table.path), data_file_mtimes(
        corrections_quarantine(lake).path
    )
    apply_corrections(
        lake, raw(spark, "transactions", *CORRECTIONS[1], *CORRECTIONS[2]), batches=1
    )
    assert (
        data_file_mtimes(table.path),
        data_file_mtimes(corrections_quarantine(lake).path),
    ) == mtimes_before


def test_corrections_resume_after_last_completed_batch(spark, monkeypatch):
    lake = Lake.scratch(spark)
    days = (JANUARY, APRIL, JULY)
    rows = [
        transaction(id=key, amount=str(day.month), delivery_date=day)
        for day in days
        for key in ("1", "?")
    ]
    write_text = files.write_text

    def fail_before_second_checkpoint(session, path: str, text: str) -> None:
        if text.endswith(str(APRIL)):
            raise InterruptedError
        write_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", fail_before_second_checkpoint)
        apply_corrections(lake, raw(spark, "transactions", *rows), batches=3)

    monkeypatch.setattr(
        "cardlake.incremental.transactions.merge", merge_spy := Mock(wraps=merge)
    )
    table = apply_corrections(lake, raw(spark, "transactions", *rows), batches=3)
    assert merge_spy.call_count == 2
    assert collect_rows(table.read(), "amount", "delivery_date") == [(7, JULY)]
    assert collect_values(corrections_quarantine(lake).read(), "amount") == [1, 4, 7]


def test_single_label_update_rewrites_one_partition_with_sparse_ids(spark):
    table = Lake.scratch(spark).silver(LABELS)
    ids = [-(2**63), -1, 5, 2**63 - 1, *[i * 3**17 for i in range(1, 40)]]

    def upsert_labels(labels: dict) -> None:
        merge(
            table,
            Run().stamp(create_local_df(spark, labels.items(), LABELS.schema)),
            [LABELS.key],
            ["is_fraud"],
        )

    upsert_labels(dict.fromkeys(ids, True))
    mtimes_before = data_file_mtimes(table.path)
    upsert_labels({**dict.fromkeys(ids, True), 5: False})
    assert collect_rows(table.read(), *LABELS.columns) == [
        (key, key != 5) for key in sorted(ids)
    ]
    assert {
        name.split("/")[0]
        for name, _ in mtimes_before.items() ^ data_file_mtimes(table.path).items()
    } == {"id_range=0"}


def test_backfill_rewrites_only_partitions_with_replaced_or_removed_rows(
    spark, quarantine
):
    table = Lake.scratch(spark).silver(TRANSACTIONS)
    initial_rows = [
        transaction(id=str(month), date=f"2023-{month}") for month in (1, 2, 3)
    ]
    apply_delivery(table, quarantine, raw(spark, "transactions", *initial_rows), 0)
    january_mtimes = month_files(table, 1)
    late_rows = [
        initial_rows[0],
        transaction(id="2", date="2023-2", amount="$1"),
        transaction(id="3", date="2023-2-9"),
    ]
    changes_df = backfill(
        table,
        quarantine,
        raw(spark, "transactions", *late_rows, transaction(id="4", date="2023-4")),
        1,
    )
    assert [row[1:] for row in collect_rows(changes_df)] == [
        (1, 1, 1, 0, 0, 0, 25),
        (2, 1, 2, 1, 0, 1, 26),
        (3, 1, 0, 0, 1, 0, 0),
        (4, 0, 1, 1, 0, 0, 25),
    ]
    assert month_files(table, 1) == january_mtimes
    assert (2023, 3) not in table.partitions()


def test_out_of_order_card_updates_keep_latest_record_including_nulls(spark, tmp_path):
    table = Lake(spark, str(tmp_path)).current_cards
    initialize_card_table(
        table,
        CARDS.silver(raw(spark, "cards", card(id="1"), card(id="2"), card(id=None))),
    )
    newer_batch = [
        card(id=card_id, credit_limit=None, delivery_date=JULY) for card_id in "23"
    ]
    older_batch = [
        card(id=card_id, credit_limit="$5", delivery_date=APRIL) for card_id in "23"
    ]
    for batch in (older_batch, newer_batch, older_batch):
        apply_card_updates(table, raw(spark, "card_updates", *batch))
    assert collect_rows(
        table.read(), "card_id", "credit_limit", "last_update_date", "is_new"
    ) == [
        (1, 1000, None, False),
        (2, None, JULY, False),
        (3, None, JULY, True),
    ]
