"""Fraud labels, delivered as `{"target": {"<transaction id>": "Yes" or "No", ...}}`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardlake.functions.parsing import read_flag, read_id
from cardlake.operators.fields import Field, parse_fields

# The top-level JSON key that holds the label entries.
MEMBER = "target"

FIELDS = (
    Field("transaction_id", "key", read_id),
    Field("is_fraud", "value", read_flag),
)

SCHEMA = "transaction_id bigint, is_fraud boolean"

_MIN_FRAUD_FLAG = "min_by(is_fraud, coalesce(int(is_fraud), -1)) AS is_fraud"


def clean(entries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the `key` and `value` of every entry into typed columns."""
    return parse_fields(entries, FIELDS, keep, checked=["transaction_id"])


def least_flag(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum fraud flag per key (null < false < true), using a hash aggregate to avoid a sort."""
    return labels.groupBy(*keys).agg(expr(_MIN_FRAUD_FLAG))


def build_dated_labels(entries: DataFrame) -> DataFrame:
    """Return the silver labels with `label_date`, the earliest delivery date for each transaction id."""
    grouped = (
        clean(entries, ["delivery_date"])
        .filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
    )
    # Labels grow with transaction volume, so they are never broadcast.
    return grouped.agg(
        expr(_MIN_FRAUD_FLAG), F.min("delivery_date").alias("label_date")
    ).hint("merge")
