"""Merchant categories, delivered as JSON objects mapping codes to descriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardlake.functions.json_text import (
    parsed_content,
    is_valid_object,
    parse_object,
    strip_bom,
)
from cardlake.functions.parsing import read_integer

SCHEMA = "mcc int, mcc_description string"


def clean(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each valid JSON object in `file_text` into one row per entry. Unparseable codes become null.

    Parsing each object as a map avoids schema inference and produces no rows for codes missing from a file.
    """
    parse_expr = parse_object(strip_bom("file_text"), "map<string,string>")
    return (
        documents.selectExpr(f"{parse_expr} AS parsed", *keep)
        .selectExpr(
            f"explode(CASE WHEN {is_valid_object('parsed')} THEN {parsed_content('parsed')} END)",
            *keep,
        )
        .select(
            read_integer("key").alias("mcc"),
            col("value").alias("mcc_description"),
            *keep,
        )
    )
