"""Definitions of the five feeds, shared by loads, audits and merges."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardlake.layers import cards, categories, labels, transactions, users
from cardlake.operators.dedup import keep_least
from cardlake.operators.fields import Field
from cardlake.schemas import column_names


@dataclass(frozen=True)
class Feed:
    """A feed's bronze-to-silver steps: clean, filter out rejected rows, deduplicate by key, derive columns."""

    name: str
    key: str
    schema: str
    clean: Callable[..., DataFrame]
    derive: Callable[[DataFrame], DataFrame] = lambda df: df
    least_per_key: Callable[[DataFrame, list[str]], DataFrame] = keep_least
    rejected: str = "false"
    csv_fields: tuple[Field, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def accepted(self, cleaned_df: DataFrame) -> DataFrame:
        """Return the cleaned rows that pass validation, without deduplicating."""
        return cleaned_df.filter(f"NOT ({self.rejected})").drop("rejection_reason")

    def quarantined(self, cleaned_df: DataFrame) -> DataFrame:
        """Return the rejected rows, rebalanced to avoid small files since each input split has only a few."""
        return (
            self.derive(cleaned_df.filter(self.rejected))
            .selectExpr(*self.columns, "rejection_reason")
            .hint("rebalance")
        )

    def survivors(self, cleaned_df: DataFrame) -> DataFrame:
        """Return deduplicated silver rows, keeping the entire valid row that sorts first for each key."""
        return self.derive(self.least_per_key(self.accepted(cleaned_df), [self.key]))

    def silver(self, raw_df: DataFrame) -> DataFrame:
        return self.survivors(self.clean(raw_df))


TRANSACTIONS = Feed(
    "transactions",
    "transaction_id",
    transactions.SCHEMA,
    transactions.clean,
    transactions.derive,
    rejected="rejection_reason IS NOT NULL",
    csv_fields=transactions.FIELDS,
    partition_by=transactions.MONTH,
)
CARDS = Feed("cards", "card_id", cards.SCHEMA, cards.clean, csv_fields=cards.FIELDS)
USERS = Feed(
    "users",
    "client_id",
    users.SCHEMA,
    users.clean,
    users.derive,
    csv_fields=users.FIELDS,
)
CATEGORIES = Feed("mcc", "mcc", categories.SCHEMA, categories.clean)
LABELS = Feed(
    "fraud_labels",
    "transaction_id",
    labels.SCHEMA,
    labels.clean,
    least_per_key=labels.least_flag,
    rejected="transaction_id IS NULL",
)

CSV_FEEDS = (TRANSACTIONS, CARDS, USERS)
FEEDS = (*CSV_FEEDS, CATEGORIES, LABELS)
