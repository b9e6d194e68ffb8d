"""Fraud model feature definitions and their analyst-facing descriptions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.dates import utc_hour
from cardlake.layers.transactions import ONLINE, SWIPE
from cardlake.operators.joins import join_dimension

# The silver columns that the features are derived from.
TRANSACTION_COLUMNS = (
    "transaction_timestamp",
    "transaction_date",
    "client_id",
    "card_id",
    "amount",
    "transaction_method",
    "merchant_id",
    "merchant_state",
    "mcc",
    "has_transaction_error",
)

# merchant_state is a two-letter code for domestic merchants and a country name for foreign ones.
ABROAD = "length(merchant_state) > 2"


class Feature(NamedTuple):
    """A numeric or boolean SQL expression and its description. Null is treated as 0."""

    expression: str
    meaning: str


# Row-level features of the transaction, its card and its client. They need no transaction history.
ROW_FEATURES = {
    "online": Feature(f"transaction_method = '{ONLINE}'", "paid online"),
    "swiped": Feature(f"transaction_method = '{SWIPE}'", "paid by magnetic stripe"),
    "abroad": Feature(ABROAD, "merchant is abroad"),
    "night": Feature(
        "greatest(cos((hour - 2) * pi() / 12), 0)", "closeness to 2 at night, UTC"
    ),
    "terminal_error": Feature("has_transaction_error", "terminal reported an error"),
    "refund": Feature("amount < 0", "is a refund"),
    "amount_size": Feature("ln(1 + value)", "size of the amount"),
    "tiny_amount": Feature(
        "amount BETWEEN 0 AND 3", "amount is small enough to be a card test"
    ),
    "limit_share": Feature(
        "if(credit_limit > 0, least(value / credit_limit, 1), 0)",
        "share of the credit limit",
    ),
    "income_days": Feature(
        "if(yearly_income > 0, ln(1 + 365 * value / yearly_income), 0)",
        "days of income spent",
    ),
    "category_risk": Feature(
        "category_log_odds", "past fraud in the merchant's category"
    ),
    "dark_web": Feature("card_on_dark_web", "card was seen on the dark web"),
    "no_chip": Feature("NOT has_chip", "card has no chip"),
    "not_holder": Feature(
        "client_id IS DISTINCT FROM holder_id", "client is not the card's known holder"
    ),
}

# Features of the card's transaction history, from `with_velocity_features`.
HISTORY_FEATURES = {
    "uses_in_hour": Feature("ln(1 + count_1h)", "uses of the card in the hour before"),
    "uses_in_day": Feature("ln(1 + count_24h)", "uses of the card in the day before"),
    "value_in_day": Feature(
        "ln(1 + double(value_24h) / greatest(count_24h, 1))",
        "typical amount in the day before",
    ),
    "recent_use": Feature(
        "exp(-seconds_since_previous / 43200)", "how recently the card was used"
    ),
    "new_merchant": Feature("new_merchant", "card is new to this merchant"),
}

FEATURES = {**ROW_FEATURES, **HISTORY_FEATURES}


def feature_sql(name: str) -> str:
    return f"coalesce(double({FEATURES[name].expression}), 0)"


def with_context(
    transactions: DataFrame, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Add the hour, absolute amount, and card and client attributes required by `ROW_FEATURES`."""
    card_attributes = cards.selectExpr(
        "card_id",
        "client_id AS holder_id",
        "has_chip",
        "card_on_dark_web",
        "double(credit_limit) AS credit_limit",
    )
    incomes = users.selectExpr("client_id", "double(yearly_income) AS yearly_income")
    enriched = join_dimension(
        join_dimension(transactions, card_attributes, ["card_id"]),
        incomes,
        ["client_id"],
    )
    return enriched.withColumns(
        {
            "hour": utc_hour("transaction_timestamp"),
            "value": F.abs("amount").cast("double"),
        }
    )
