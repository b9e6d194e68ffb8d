"""Unit tests for column expressions. All card numbers are synthetic."""

from datetime import date, datetime, timezone
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from cardlake.functions import parsing
from cardlake.functions.dates import utc_date, utc_hour
from cardlake.functions.masking import last_four, mask
from cardlake.functions.measures import mean_to_cents
from cardlake.functions.text import ascii_upper
from cardlake.sources.literals import create_local_df
from tests.support import collect_rows, settings


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def unparseable_cases(*texts: str) -> dict:
    return dict.fromkeys((None, "", "  ", "abc", *texts))


PARSING_CASES = {
    parsing.read_id: {
        **{
            "7": 7,
            "+7": 7,
            "007": 7,
            "5.": 5,
            "5812.0": 5812,
            "-1.9": -1,
            " \t3\r\n": 3,
        },
        "9223372036854775807": 2**63 - 1,
        **unparseable_cases(
            "1e3",
            "1,000",
            ".5",
            "7L",
            "1 2",
            "1.2.3",
            "5 .0",
            "\x015",
            "5\x7f",
            "1٣1",
            str(2**63),
        ),
    },
    parsing.read_integer: {
        "-2147483648": -(2**31),
        "2147483647.9": 2**31 - 1,
        **unparseable_cases("2147483648"),
    },
    parsing.read_real: {
        **{
            "1.5": 1.5,
            " -2 ": -2.0,
            ".5": 0.5,
            "1E-2": 0.01,
            "1e-10000": 0.0,
            "0e99999999999999999999": 0.0,
        },
        **unparseable_cases("NaN", "inf", "1.5d", "0x1p3"),
    },
    parsing.read_money: {
        "$-1,234.505": Decimal("-1234.51"),
        "-$5": Decimal("-5.00"),
        "\t$ 12.344": Decimal("12.34"),
        "1e3": Decimal("1000.00"),
        "5e-3": Decimal("0.01"),
        f"7{'0' * 10_000}e-10000": Decimal("7.00"),
        **dict.fromkeys(
            ["1e-10000", "0e10000", "-1e-999999999", "1e-99999999999999999999"],
            Decimal("0.00"),
        ),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        **unparseable_cases(
            "($5)",
            "€5",
            "$",
            "-",
            "12345678901234567",
            "9999999999999999.995",
            "1e9999",
            "1e999999999",
        ),
    },
    parsing.read_time: {
        "2023-03-12 02:30:00": utc(2023, 3, 12, 2, 30),
        "2023": utc(2023, 1, 1),
        " 2023-2 ": utc(2023, 2, 1),
        "2023-2-3T4": utc(2023, 2, 3, 4),
        "2023-01-01T00:00:00.25Z": utc(2023, 1, 1, 0, 0, 0, 250_000),
        "2023-01-01 00:30:00+02:00": utc(2022, 12, 31, 22, 30),
        **unparseable_cases(
            "2022-02-30",
            "2022-02-30 00:00:00",
            "12:30:00",
            "31/12/2022",
            "now",
            "2023-01-01 00:00:00 PST",
        ),
    },
    parsing.read_month: {
        "12/2022": date(2022, 12, 1),
        **unparseable_cases("13/2024", "9/2025", "12/24", " 12/2022"),
    },
    parsing.read_flag: {
        "YES": True,
        " yes ": True,
        "No": False,
        **unparseable_cases("Y", "true", "\tyes"),
    },
    parsing.read_name: {
        " Paris ": "Paris",
        "  ": "",
        "\tx": "\tx",
        "": None,
        None: None,
    },
    parsing.read_plain: {" 40211.0 ": " 40211.0 ", "": None, None: None},
    mask: {" 0000é": sha256(" 0000é".encode()).hexdigest(), "": None, None: None},
    last_four: {"0000111122220444": "0444", "123": "123", "": None, None: None},
}

SESSION_CONFIGS = {
    "ansi_utc": {"spark.sql.ansi.enabled": "true", "spark.sql.session.timeZone": "UTC"},
    "lenient_pacific": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
}


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    # Repartition so Spark runs the generated code instead of evaluating the expression during planning.
    input_df = create_local_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(2)
    return dict(collect_rows(input_df.select("value", expression.alias("result"))))


@pytest.mark.parametrize("session", SESSION_CONFIGS)
@pytest.mark.parametrize("read", PARSING_CASES, ids=lambda read: read.__name__)
def test_parsing_is_independent_of_session_config(spark, read, session):
    with settings(spark, SESSION_CONFIGS[session]):
        assert (
            evaluate_expression(spark, read("value"), PARSING_CASES[read])
            == PARSING_CASES[read]
        )


@pytest.mark.parametrize("session", SESSION_CONFIGS)
def test_date_and_hour_are_extracted_in_utc(spark, session):
    timestamps = [
        utc(2023, 1, 1),
        utc(2022, 12, 31, 23, 59, 59, 999_999),
        utc(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    with settings(spark, SESSION_CONFIGS[session]):
        assert evaluate_expression(
            spark, utc_date("value"), timestamps, "timestamp"
        ) == {ts: ts.date() for ts in timestamps}
        assert evaluate_expression(
            spark, utc_hour("value"), timestamps, "timestamp"
        ) == {ts: ts.hour for ts in timestamps}


def test_mask_prepends_salt_before_hashing(spark):
    assert evaluate_expression(spark, mask("value", lit("salt")), ["0000", ""]) == {
        "0000": sha256(b"salt0000").hexdigest(),
        "": None,
    }


def test_ascii_upper_preserves_non_ascii_characters(spark):
    assert evaluate_expression(spark, ascii_upper("value"), ["straße é"]) == {
        "straße é": "STRAßE é"
    }


def test_mean_to_cents_avoids_double_rounding(spark):
    totals_df = create_local_df(
        spark,
        [(Decimal("0.01"), 2), (Decimal("49999.99"), 10**7)],
        "total decimal(28,2), n bigint",
    )
    assert collect_rows(totals_df.select("n", mean_to_cents("total", "n"))) == [
        (2, Decimal("0.01")),
        (10**7, Decimal("0.00")),
    ]
