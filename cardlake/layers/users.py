"""Client profile schema and transformations. Addresses are only output as hashes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, when

from cardlake.functions.masking import mask
from cardlake.functions.parsing import (
    read_id,
    read_integer,
    read_money,
    read_name,
    read_real,
)
from cardlake.functions.text import band
from cardlake.operators.fields import Field, parse_fields

# Listed in bronze column order, which is also the tie-break order when deduplicating by ID.
FIELDS = (
    Field("client_id", "id", read_id),
    Field("current_age", "current_age", read_integer),
    Field("retirement_age", "retirement_age", read_integer),
    Field("birth_year", "birth_year", read_integer),
    Field("birth_month", "birth_month", read_integer),
    Field("gender", "gender", read_name),
    Field("address_hash", "address", mask),
    Field("latitude", "latitude", read_real),
    Field("longitude", "longitude", read_real),
    Field("per_capita_income", "per_capita_income", read_money),
    Field("yearly_income", "yearly_income", read_money),
    Field("total_debt", "total_debt", read_money),
    Field("credit_score", "credit_score", read_integer),
    Field("num_credit_cards", "num_credit_cards", read_integer),
)

SCHEMA = """
    client_id bigint, current_age int, retirement_age int, birth_year int, birth_month int,
    gender string, address_hash string, latitude double, longitude double,
    per_capita_income decimal(18,2), yearly_income decimal(18,2), total_debt decimal(18,2),
    credit_score int, num_credit_cards int,
    debt_to_income_ratio decimal(23,4), age_group string, credit_score_band string
"""

# Age groups and credit score bands, as ({exclusive upper bound: label}, default label).
AGE_GROUPS = ({25: "UNDER_25", 40: "25_TO_39", 60: "40_TO_59"}, "60_PLUS")
CREDIT_SCORE_BANDS = (
    {580: "POOR", 670: "FAIR", 740: "GOOD", 800: "VERY_GOOD"},
    "EXCELLENT",
)


def clean(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse profiles into typed columns and mask the address. Implausible values are not filtered out."""
    return parse_fields(raw, FIELDS, keep)


def derive(users: DataFrame) -> DataFrame:
    """Add the debt-to-income ratio (null unless income is positive), age group and credit score band."""
    income = col("yearly_income")
    debt_ratio = try_divide("total_debt", when(income > 0, income))
    return users.withColumns(
        {
            "debt_to_income_ratio": debt_ratio.cast("decimal(23,4)"),
            "age_group": band(col("current_age"), *AGE_GROUPS),
            "credit_score_band": band(col("credit_score"), *CREDIT_SCORE_BANDS),
        }
    )
