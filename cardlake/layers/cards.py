"""Card parsing and masking. Card numbers are output only as a hash and the last four characters; the CVV is dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardlake.functions.masking import last_four, mask
from cardlake.functions.parsing import (
    read_flag,
    read_id,
    read_integer,
    read_money,
    read_month,
    read_name,
)
from cardlake.operators.fields import Field, parse_fields

# Listed in bronze column order, which is also the sort order for deduplicating rows that share an id.
FIELDS = (
    Field("card_id", "id", read_id),
    Field("client_id", "client_id", read_id),
    Field("card_brand", "card_brand", read_name),
    Field("card_type", "card_type", read_name),
    Field("card_number_hash", "card_number", mask),
    Field("card_last_four", "card_number", last_four),
    Field("expiry_date", "expires", read_month),
    Field("has_chip", "has_chip", read_flag),
    Field("num_cards_issued", "num_cards_issued", read_integer),
    Field("credit_limit", "credit_limit", read_money),
    Field("account_open_date", "acct_open_date", read_month),
    Field("year_pin_last_changed", "year_pin_last_changed", read_integer),
    Field("card_on_dark_web", "card_on_dark_web", read_flag),
)

ATTRIBUTE_SCHEMA = """
    card_brand string, card_type string, card_number_hash string, card_last_four string,
    expiry_date date, has_chip boolean, num_cards_issued int, credit_limit decimal(18,2),
    account_open_date date, year_pin_last_changed int, card_on_dark_web boolean
"""
SCHEMA = f"card_id bigint, client_id bigint, {ATTRIBUTE_SCHEMA}"


def clean(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and mask every row of a full or weekly card extract."""
    return parse_fields(raw, FIELDS, keep)
