"""Tests for row-level transformations from raw records to the silver and gold tables."""

from datetime import date, datetime, timezone
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql.types import StructType

from cardlake.dataset import Snapshot
from cardlake.layers import transactions
from cardlake.layers.feeds import CARDS, CATEGORIES, FEEDS, LABELS, TRANSACTIONS, USERS
from cardlake.sources.literals import create_local_df
from tests.samples import CARD, card, documents, raw, transaction, user
from tests.support import collect_rows

REJECTION_CASES = [
    ({}, None),
    ({"id": "abc", "amount": "abc"}, "INVALID_TRANSACTION_ID"),
    ({"date": "2010-02-30 00:00:00", "mcc": None}, "INVALID_TRANSACTION_DATE"),
    ({"client_id": "", "card_id": ""}, "MISSING_CLIENT_ID"),
    ({"card_id": None}, "MISSING_CARD_ID"),
    ({"amount": "($5)"}, "INVALID_AMOUNT"),
    ({"mcc": "99999999999"}, "MISSING_MCC"),
    ({"mcc": "5812.0", "use_chip": " Online Transaction "}, None),
    ({"use_chip": ""}, "MISSING_TRANSACTION_METHOD"),
    ({"use_chip": "   "}, "INVALID_TRANSACTION_METHOD"),
    ({"use_chip": "swipe transaction"}, "INVALID_TRANSACTION_METHOD"),
    (
        {
            "merchant_id": "?",
            "merchant_city": None,
            "merchant_state": None,
            "zip": None,
        },
        None,
    ),
]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_silver_tables_match_declared_schema(spark, odd_snapshot, feed):
    silver_df = Snapshot(spark, odd_snapshot).silver(feed)
    assert (
        silver_df.schema.simpleString()
        == StructType.fromDDL(feed.schema).simpleString()
    )


def test_silver_transactions_cast_types_trim_strings_and_derive_dates(spark):
    row = transaction(amount="$-77.00", merchant_city=" Testville ", errors=" Bad PIN")
    ts = datetime(2023, 1, 10, 12, tzinfo=timezone.utc)
    typed_values = (
        1,
        ts,
        10,
        100,
        Decimal("-77.00"),
        "Swipe Transaction",
        7,
        "Testville",
        "KY",
        "40211.0",
        5411,
        "Bad PIN",
    )
    assert collect_rows(TRANSACTIONS.silver(raw(spark, "transactions", row))) == [
        (*typed_values, ts.date(), 2023, 1, True, True)
    ]


def test_rejection_reason_is_first_failed_rule(spark):
    rows = [
        transaction(**overrides, errors=f"{i:02}")
        for i, (overrides, _) in enumerate(REJECTION_CASES)
    ]
    actual = collect_rows(
        transactions.clean(raw(spark, "transactions", *rows)),
        "transaction_errors",
        "rejection_reason",
    )
    assert [reason for _, reason in actual] == [reason for _, reason in REJECTION_CASES]


def test_keeps_minimum_valid_row_and_quarantines_all_rejected_rows(spark):
    duplicates = [
        transaction(amount="$10"),
        transaction(amount="$9"),
        transaction(id=" 1.0", amount="$9", zip=None),
    ]
    invalid_row = transaction(date="2020", use_chip=None, errors="  ")
    cleaned_df = TRANSACTIONS.clean(
        raw(spark, "transactions", *duplicates, invalid_row, invalid_row)
    )
    assert collect_rows(
        TRANSACTIONS.survivors(cleaned_df), "amount", "merchant_zip"
    ) == [(9, None)]
    assert (
        collect_rows(
            TRANSACTIONS.quarantined(cleaned_df),
            "is_card_present",
            "has_transaction_error",
        )
        == [(None, False)] * 2
    )


@pytest.mark.parametrize(
    "columns",
    [["transaction_id"], ["card_id", "transaction_month"], ["has_transaction_error"]],
)
def test_column_projection_matches_full_table_regardless_of_row_order(
    spark, odd_snapshot, columns
):
    raw_df = Snapshot(spark, odd_snapshot).raw(TRANSACTIONS)
    reordered_df = raw_df.repartition(5, "amount").sortWithinPartitions(
        "zip", ascending=False
    )
    cleaned_df = transactions.clean(reordered_df)
    assert collect_rows(
        transactions.select_silver_columns(cleaned_df, columns)
    ) == collect_rows(TRANSACTIONS.silver(raw_df), *columns)


def test_cards_are_masked_and_null_ids_are_deduplicated(spark):
    cards_df = CARDS.silver(
        raw(spark, "cards", card(), card(id=None), card(id="x", card_number=""))
    )
    number_hash = sha256(CARD["card_number"].encode()).hexdigest()
    assert collect_rows(cards_df, "card_id", "card_number_hash", "card_last_four") == [
        (None,) * 3,
        (100, number_hash, "3333"),
    ]


@pytest.mark.parametrize(
    "source, derived, expected",
    [
        (
            "current_age",
            "age_group",
            {None: "UNKNOWN", "-3": "UNDER_25", "24": "UNDER_25", "25": "25_TO_39"},
        ),
        (
            "current_age",
            "age_group",
            {"39": "25_TO_39", "40": "40_TO_59", "59": "40_TO_59", "60": "60_PLUS"},
        ),
        (
            "credit_score",
            "credit_score_band",
            {"?": "UNKNOWN", "579": "POOR", "580": "FAIR", "670": "GOOD"},
        ),
        (
            "credit_score",
            "credit_score_band",
            {"739": "GOOD", "740": "VERY_GOOD", "800": "EXCELLENT"},
        ),
        (
            "yearly_income",
            "debt_to_income_ratio",
            {"$0": None, "$-5": None, None: None, "45000": Decimal("0.3333")},
        ),
        (
            "total_debt",
            "debt_to_income_ratio",
            {"3": Decimal("0.0001"), "-3": Decimal("-0.0001"), None: None},
        ),
    ],
)
def test_client_bands_and_debt_to_income_ratio(spark, source, derived, expected):
    users = [user(id=str(i), **{source: text}) for i, text in enumerate(expected)]
    assert collect_rows(
        USERS.silver(raw(spark, "users", *users)), "client_id", derived
    ) == [*enumerate(expected.values())]


def test_combines_category_files_and_skips_malformed_files(spark):
    texts = (
        '{"0310": "b", "310.0": "a", "x": "odd"}',
        '{\n "5": " caf\\u00e9",\n "6": {"a": 1}\n}',
        '{"7": "cut off"',
    )
    categories_df = CATEGORIES.silver(raw(spark, "mcc_files", *documents(*texts)))
    assert collect_rows(categories_df) == [
        (None, "odd"),
        (5, " café"),
        (6, '{"a":1}'),
        (310, "a"),
    ]


def test_label_deduplication_keeps_minimum_value_per_id(spark):
    entries = [
        ("1", "Yes"),
        ("2", "Yes"),
        ("2.0", " no "),
        ("3", "No"),
        ("3", "maybe"),
        ("abc", "Yes"),
    ]
    labels_df = LABELS.silver(
        create_local_df(spark, entries, "key string, value string")
    )
    assert collect_rows(labels_df) == [(1, True), (2, False), (3, None)]
