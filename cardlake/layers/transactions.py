"""Card transaction schema, validation rules and derived columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardlake.functions.dates import utc_date_sql
from cardlake.functions.parsing import (
    read_id,
    read_integer,
    read_money,
    read_name,
    read_plain,
    read_time,
)
from cardlake.operators.dedup import keep_least
from cardlake.operators.fields import Field, parse_fields

# Supported payment methods.
SWIPE = "Swipe Transaction"
CHIP = "Chip Transaction"
ONLINE = "Online Transaction"

# Listed in bronze column order, which is also the tie-break order when deduplicating by ID.
FIELDS = (
    Field("transaction_id", "id", read_id),
    Field("transaction_timestamp", "date", read_time),
    Field("client_id", "client_id", read_id),
    Field("card_id", "card_id", read_id),
    Field("amount", "amount", read_money),
    Field("transaction_method", "use_chip", read_name),
    Field("merchant_id", "merchant_id", read_id),
    Field("merchant_city", "merchant_city", read_name),
    Field("merchant_state", "merchant_state", read_name),
    Field("merchant_zip", "zip", read_plain),
    Field("mcc", "mcc", read_integer),
    Field("transaction_errors", "errors", read_name),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)

SCHEMA = """
    transaction_id bigint, transaction_timestamp timestamp, client_id bigint, card_id bigint,
    amount decimal(18,2), transaction_method string, merchant_id bigint, merchant_city string,
    merchant_state string, merchant_zip string, mcc int, transaction_errors string,
    transaction_date date, transaction_year int, transaction_month int,
    has_transaction_error boolean, is_card_present boolean
"""
MONTH = ("transaction_year", "transaction_month")

# A record is late-arriving if it is delivered more than this many days after the transaction.
ON_TIME_DAYS = 3


class ValidationRule(NamedTuple):
    """A rejection reason, the field to validate, and the SQL predicate that matches invalid values."""

    reason: str
    field: str
    fault: str = "IS NULL"

    @property
    def broken(self) -> str:
        """SQL condition that is true when a row violates the rule. Never evaluates to null."""
        return f"(({self.field} {self.fault}) IS TRUE)"


# Validation rules, in evaluation order.
VALIDATION_RULES = (
    ValidationRule("INVALID_TRANSACTION_ID", "transaction_id"),
    ValidationRule("INVALID_TRANSACTION_DATE", "transaction_timestamp"),
    ValidationRule("MISSING_CLIENT_ID", "client_id"),
    ValidationRule("MISSING_CARD_ID", "card_id"),
    ValidationRule("INVALID_AMOUNT", "amount"),
    ValidationRule("MISSING_MCC", "mcc"),
    ValidationRule("MISSING_TRANSACTION_METHOD", "transaction_method"),
    ValidationRule(
        "INVALID_TRANSACTION_METHOD",
        "transaction_method",
        f"NOT IN ('{SWIPE}', '{CHIP}', '{ONLINE}')",
    ),
)

# Using one predicate per rule also lets the optimizer infer which columns are non-null in valid rows.
_IS_VALID = " AND ".join(
    f"NOT ({rule.field} {rule.fault})" for rule in VALIDATION_RULES
)
_VALIDATED_FIELDS = tuple(dict.fromkeys(rule.field for rule in VALIDATION_RULES))

_UTC_DATE = utc_date_sql("transaction_timestamp")
# Maps each derived column to its source field and SQL expression.
_DERIVED_COLUMNS = {
    "transaction_date": ("transaction_timestamp", _UTC_DATE),
    "transaction_year": ("transaction_timestamp", f"year({_UTC_DATE})"),
    "transaction_month": ("transaction_timestamp", f"month({_UTC_DATE})"),
    "has_transaction_error": (
        "transaction_errors",
        "coalesce(transaction_errors, '') != ''",
    ),
    "is_card_present": (
        "transaction_method",
        f"transaction_method IN ('{SWIPE}', '{CHIP}')",
    ),
}


def clean(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw rows into typed columns and add `rejection_reason`: the first failed rule, or null if valid."""
    when_clauses = " ".join(
        f"WHEN {rule.broken} THEN '{rule.reason}'" for rule in VALIDATION_RULES
    )
    return parse_fields(raw, FIELDS, keep, _VALIDATED_FIELDS).selectExpr(
        "*", f"CASE {when_clauses} END AS rejection_reason"
    )


def derive(rows: DataFrame) -> DataFrame:
    """Add any missing calendar columns and flags whose source column is present in `rows`."""
    existing_columns = set(rows.columns)
    exprs = [
        f"{sql} AS {name}"
        for name, (source, sql) in _DERIVED_COLUMNS.items()
        if source in existing_columns and name not in existing_columns
    ]
    return rows.selectExpr("*", *exprs)


def get_valid_records(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the silver columns for rows that pass validation, without deduplicating by ID."""
    return derive(clean(raw, keep).filter(_IS_VALID).drop("rejection_reason"))


def select_unvalidated_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select typed or derived columns from all raw rows, valid or not, reading only the ID and their source columns."""
    return derive(parse_fields(raw, FIELDS, checked=FIELD_NAMES[:1])).selectExpr(
        *columns
    )


def select_silver_columns(cleaned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the requested silver columns directly from cleaned rows.

    Deduplication compares rows column by column, so fields after the last required one cannot affect the
    result. They are pruned to avoid reading and shuffling them.
    """
    last_field_idx = max(
        FIELD_NAMES.index(
            _DERIVED_COLUMNS[name][0] if name in _DERIVED_COLUMNS else name
        )
        for name in columns
    )
    required_fields = FIELD_NAMES[: max(last_field_idx, 1) + 1]
    valid_df = cleaned_df.filter(_IS_VALID).selectExpr(*required_fields)
    return derive(
        keep_least(valid_df, required_fields[:1], required_fields[1:])
    ).selectExpr(*columns)
