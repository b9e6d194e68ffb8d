"""Tests for CSV folders with a shared header and CSV files with per-file headers."""

from datetime import date

import pytest

from cardlake.errors import HeaderError
from cardlake.lake import read_feed
from cardlake.layers.feeds import TRANSACTIONS
from cardlake.quality.csv_files import (
    check_headers,
    csv_header_validation,
    csv_transaction_read,
    read_records,
    report_rejected_files,
)
from cardlake.quality.label_files import fraud_label_validation
from cardlake.sources.csv_folders import read_csv, reporting_header_errors, write_csv
from cardlake.sources.literals import create_local_df
from tests.samples import TRANSACTION, csv_text, documents, raw, transaction
from tests.support import collect_rows, collect_values, write_files


def test_reads_short_long_and_quoted_records_as_strings(spark, tmp_path):
    folder = write_files(
        tmp_path, one='a,b\n 1 ,"x, y"\n2\n3,"",surplus\n', two="a,b\r\n04,z\r\na,b\r\n"
    )
    assert collect_rows(read_csv(spark, folder)) == [
        (" 1 ", "x, y"),
        ("04", "z"),
        ("2", None),
        ("3", None),
        ("a", "b"),
    ]


def test_unused_column_does_not_shift_other_columns(spark, tmp_path):
    folder = write_files(tmp_path, one="a,extra,B\n1,2,3\n")
    assert collect_rows(read_csv(spark, folder, ["a", "b"]), "a", "b") == [("1", "3")]


def test_header_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(HeaderError, match="columns b, c"):
        read_csv(spark, write_files(tmp_path, one="a\n1\n"), ["a", "b", "c"])


@pytest.mark.parametrize("other", ["a,c,b\n1,3,2\n", "a,b,c,d\n1,2,3,4\n"])
def test_header_mismatch_raises_even_if_selected_column_matches(spark, tmp_path, other):
    folder = write_files(tmp_path, one="a,b,c\n1,2,3\n", two=other)
    with pytest.raises(HeaderError, match="different headers"), reporting_header_errors(
        "feed"
    ):
        read_csv(spark, folder).select("a").collect()


@pytest.mark.parametrize(
    "texts",
    [[" a ", 'say "x"', "\\", '\\"', "#1", "a,\0", "𝒳"], ["a\nb", "c\r\nd", "e\r"]],
)
def test_csv_round_trip_preserves_values(spark, tmp_path, texts):
    df = create_local_df(
        spark,
        [(None, None), ("a", "b"), *zip(texts, reversed(texts))],
        "a string, b string",
    )
    write_csv(df, str(tmp_path / "csv"))
    assert collect_rows(read_csv(spark, str(tmp_path / "csv"))) == collect_rows(df)


def test_multiline_value_does_not_affect_parsing_of_other_files(spark, tmp_path):
    rows = [("1", "100%0A"), ("2", "two\nlines%0A")]
    write_csv(create_local_df(spark, rows, "a string, b string"), str(tmp_path / "csv"))
    folder = write_files(
        tmp_path / "csv", open_quote='a,b\n3,"x\n4,y\n', crlf="a,b\r\n5,%25\r\n"
    )
    assert collect_rows(read_csv(spark, folder)) == [
        *rows,
        ("3", "x"),
        ("4", "y"),
        ("5", "%25"),
    ]


def test_audits_empty_files_and_persists_rejected_file_names(spark, lake):
    write_files(
        lake.bronze("fraud_labels"), **{"no bytes 100%": "", "odd name é": "{}"}
    )
    write_files(
        lake.bronze("transaction_files"),
        good=csv_text(TRANSACTION, transaction()),
        none="",
    )
    assert collect_values(fraud_label_validation(spark, lake.root), "status") == [
        "EMPTY",
        "NO_TARGET",
        "OK",
    ]
    assert collect_values(csv_header_validation(spark, lake.root), "status") == [
        "EMPTY",
        "OK",
    ]
    assert csv_transaction_read(spark, lake.root).count() == 1
    rejected_df = spark.read.parquet(lake.folder("audit", "refused_files", "*"))
    assert collect_rows(rejected_df, "file_name", "status") == [
        (f"file:{lake.bronze('transaction_files')}/none", "EMPTY")
    ]


def test_reads_delivery_date_from_partition_folder(spark, tmp_path):
    write_files(
        tmp_path / "delivery_date=2023-05-06", one=csv_text(TRANSACTION, transaction())
    )
    assert collect_values(
        read_feed(spark, TRANSACTIONS, str(tmp_path)), "delivery_date"
    ) == [date(2023, 5, 6)]


@pytest.fixture
def mixed_files(spark):
    columns = list(TRANSACTION)
    headers = (
        columns,
        columns[::-1],
        ["note", *columns],
        [*columns, "id"],
        columns[2:],
    )
    texts = [
        csv_text(header, transaction(id=str(i))) for i, header in enumerate(headers)
    ]
    return raw(spark, "transaction_files", *documents(*texts, " \n"))


def test_check_headers_reports_status_per_file(mixed_files):
    assert [row[1:] for row in collect_rows(check_headers(mixed_files))] == [
        ("OK", True, "", 1),
        ("REORDERED", True, "", 1),
        ("EXTRA_COLUMNS", True, "", 1),
        ("REPEATED_COLUMNS", False, "", 1),
        ("MISSING_COLUMNS", False, "id,date", 1),
        ("EMPTY", False, ",".join(TRANSACTION), 0),
    ]


def test_parses_files_by_own_header_and_reports_rejected_files(
    spark, mixed_files, tmp_path
):
    assert collect_rows(read_records(mixed_files), "id", "amount") == [
        (transaction_id, "$25.00") for transaction_id in "012"
    ]
    report_rejected_files(mixed_files, str(tmp_path))
    assert collect_values(spark.read.parquet(str(tmp_path)), "right(file_name, 1)") == [
        "3",
        "4",
        "5",
    ]
