"""Builders for raw test rows and snapshots. All card numbers, addresses and malformed files are synthetic."""

import csv
import io
import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardlake.lake import Lake
from cardlake.layers.transactions import CHIP, ONLINE, SWIPE
from tests.support import write_files

DELIVERY_DATE = date(2023, 1, 11)

TRANSACTION = {
    "id": "1",
    "date": "2023-01-10 12:00:00",
    "client_id": "10",
    "card_id": "100",
    "amount": "$25.00",
    "use_chip": SWIPE,
    "merchant_id": "7",
    "merchant_city": "Testville",
    "merchant_state": "KY",
    "zip": "40211.0",
    "mcc": "5411",
    "errors": None,
}
CARD = {
    "id": "100",
    "client_id": "10",
    "card_brand": "Visa",
    "card_type": "Debit",
    "card_number": "0000111122223333",
    "expires": "12/2025",
    "cvv": "000",
    "has_chip": "YES",
    "num_cards_issued": "1",
    "credit_limit": "$1,000",
    "acct_open_date": "03/2020",
    "year_pin_last_changed": "2021",
    "card_on_dark_web": "No",
}
USER = {
    "id": "10",
    "current_age": "40",
    "retirement_age": "67",
    "birth_year": "1983",
    "birth_month": "5",
    "gender": "Female",
    "address": "1 Example Street",
    "latitude": "38.25",
    "longitude": "-85.76",
    "per_capita_income": "$30000",
    "yearly_income": "$60000",
    "total_debt": "$15000",
    "credit_score": "700",
    "num_credit_cards": "2",
}

_FILE_COLUMNS = ("file_name", "delivery_date", "file_text")
_COLUMNS = {
    "transactions": (*TRANSACTION, "delivery_date"),
    "cards": tuple(CARD),
    "card_updates": (*CARD, "delivery_date"),
    "users": tuple(USER),
    "mcc_files": ("file_name", "file_text"),
    "label_files": _FILE_COLUMNS,
    "transaction_files": _FILE_COLUMNS,
}


def transaction(**overrides) -> dict:
    return {**TRANSACTION, "delivery_date": DELIVERY_DATE, **overrides}


def card(**overrides) -> dict:
    return {**CARD, "delivery_date": DELIVERY_DATE, **overrides}


def user(**overrides) -> dict:
    return {**USER, **overrides}


def documents(*texts: str, delivery_date: date = DELIVERY_DATE) -> list[dict]:
    return [
        dict(zip(_FILE_COLUMNS, (f"{delivery_date}-{i}", delivery_date, text)))
        for i, text in enumerate(texts)
    ]


def label_text(labels: Mapping) -> str:
    return json.dumps({"target": labels})


def csv_text(columns: Sequence[str], *rows: dict) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", lineterminator="\n")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def _table(source: str, rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        (name, pa.date32() if name == "delivery_date" else pa.string())
        for name in _COLUMNS[source]
    )
    return pa.Table.from_pylist(list(rows), schema)


def raw(spark: SparkSession, source: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(_table(source, rows))


def write_snapshot(
    folder: Path, base: str | None = None, **rows_by_source: Sequence[dict]
) -> str:
    """Write a snapshot with the given rows for each source, appended to those of the optional `base` snapshot."""
    for source in _COLUMNS:
        file_name = f"bronze_{source}.parquet"
        base_rows = pq.read_table(Path(base, file_name)).to_pylist() if base else []
        pq.write_table(
            _table(source, [*base_rows, *rows_by_source.get(source, ())]),
            folder / file_name,
        )
    return str(folder)


def create_small_lake(spark: SparkSession, root: Path) -> Lake:
    """Create a lake whose bronze layer has four valid transactions over two months, one duplicate and one invalid row."""
    lake = Lake(spark, str(root))
    transactions = [
        transaction(),
        transaction(amount="$99.00"),
        transaction(id="2", amount="$-10.01", use_chip=ONLINE),
        transaction(id="3", date="2023-02-01 00:00:00", card_id="101", mcc="9999"),
        transaction(id="4", date="2023-02-02 08:00:00", card_id="555", client_id="55"),
        transaction(id="5", amount="n/a"),
    ]
    cards = [
        card(),
        card(id="101", client_id="11", card_brand="Amex", card_type="Credit"),
        card(id=None),
    ]
    write_files(lake.bronze("transactions"), first=csv_text(TRANSACTION, *transactions))
    write_files(lake.bronze("cards"), first=csv_text(CARD, *cards))
    write_files(lake.bronze("users"), first=csv_text(USER, user()))
    write_files(lake.bronze("mcc"), first=json.dumps({"5411": "Groceries"}, indent=2))
    write_files(
        lake.bronze("fraud_labels"),
        first=label_text({1: "Yes", 2: "No", 3: "maybe", 5: "Yes"}),
    )
    return lake


_MALFORMED_VALUES = (
    None,
    "",
    "  ",
    "?",
    ' a,"b" \\',
    "two\nlines",
    "Ünï 𝒳",
    "0",
    "-1",
    "\t7.9 ",
)


def _make_malformed_rows(row: dict, first_id: int) -> list[dict]:
    """Return copies of `row` with each malformed value in each text column, plus duplicates, a null row and a header row."""
    text_columns = [name for name in row if name != "delivery_date"]
    overrides = [{name: value} for name in text_columns for value in _MALFORMED_VALUES]
    unique_id_rows = [
        {**row, "id": str(first_id + i), **override}
        for i, override in enumerate(overrides)
    ]
    duplicate_id_rows = [
        {**row, "id": str(first_id - 1 - i // 7), **override}
        for i, override in enumerate(overrides)
    ]
    return [
        *unique_id_rows,
        *duplicate_id_rows,
        *unique_id_rows[::5],
        {**row, **dict.fromkeys(text_columns)},
        {**row, **dict(zip(text_columns, text_columns))},
    ]


def _make_hot_card_transactions(count: int, rng: random.Random) -> list[dict]:
    """Generate one card's transactions around two month boundaries, in 5-minute steps to hit ties and exact bounds."""
    rows = []
    for i in range(count):
        offset = timedelta(
            minutes=5 * rng.randrange(-1500, 1500),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        event_time = rng.choice([datetime(2023, 1, 1), datetime(2023, 7, 1)]) + offset
        row = transaction(
            id=str(10_000 + i),
            date=rng.choice(
                [
                    str(event_time),
                    f"{(event_time + timedelta(hours=2)).isoformat()}+02:00",
                ]
            ),
            amount=rng.choice(
                [
                    "$1.00",
                    "$25.00",
                    "$-25.00",
                    "$0",
                    "$120.005",
                    f"${rng.randrange(3000)}",
                ]
            ),
            use_chip=rng.choice([SWIPE, CHIP, ONLINE]),
            merchant_id=rng.choice(["7", "7", None, str(rng.randrange(90, 130))]),
            merchant_state=rng.choice(["KY", "ky", "OH", "Italy", " ", None]),
            errors=rng.choice(
                [None, None, None, "Bad PIN", " Bad PIN,,Bad CVV , Bad PIN"]
            ),
            delivery_date=event_time.date()
            + timedelta(days=rng.choice([-1, 1, 1, 3, 4, 100])),
        )
        rows.append(row)
    return rows


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build malformed and duplicate rows for every source, a hot card with a third of all transactions, and a hot ID."""
    rng = random.Random(1)
    hot_card_rows = _make_hot_card_transactions(2400, rng)
    hot_id_rows = [{**row, "id": "9"} for row in hot_card_rows[:300]]
    header = ",".join(TRANSACTION)

    def make_sampled_labels() -> str:
        return label_text(
            {
                row["id"]: rng.choice(["No"] * 20 + ["Yes", "?"])
                for row in rng.sample(hot_card_rows, 900)
            }
        )

    malformed_documents = (
        "",
        " \n",
        "[]",
        "null",
        "{}",
        '{"target": {"1001": "Yes"',
        '{"target": {}} x',
    )
    return {
        "transactions": [
            *_make_malformed_rows(transaction(), 1000),
            *hot_card_rows,
            *hot_id_rows,
            transaction(id="2", amount="$9,999,999,999,999,999.99"),
            transaction(id="3", amount=None, delivery_date=date(2024, 8, 1)),
        ],
        "cards": [card(), *_make_malformed_rows(card(), 500_000)],
        "card_updates": [
            *_make_malformed_rows(card(card_type="Credit"), 500_050),
            *[
                card(
                    credit_limit=f"${day % 3}",
                    delivery_date=date(2023, 7, 1 + day // 2),
                )
                for day in range(9)
            ],
        ],
        "users": [user(), *_make_malformed_rows(user(), 500_000)],
        "mcc_files": documents(
            '{"5411": "b", "5411.0": "a", "x": null, "1": [1, {"a": 2}]}',
            *malformed_documents,
        ),
        "label_files": [
            *documents(
                make_sampled_labels(),
                '{"target": 1}',
                '{"target": {}}',
                *malformed_documents,
            ),
            *documents(
                make_sampled_labels(),
                '{"target": {"1002": "Yes"}, "target": {"9": " yes", "9.0": "YES", "": "No", "2": true}, "1003": "No"}',
                delivery_date=date(2023, 7, 20),
            ),
        ],
        "transaction_files": documents(
            "",
            f"\r\n{header.upper()}\r\n \r\n1,2\r\n",
            f"{header},id\n1",
            f'note,{header}\n"a,b","",," 3\n4",,,,,,,,,,,,,,surplus',
            f" {header}\n1",
        ),
    }
