"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def keep_least(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, ordered by the SQL expressions in `order` (default: all non-key columns).

    Nulls sort first, and null keys are grouped like any other value. Spark also applies the rank limit
    before the shuffle, so even a heavily skewed key shuffles only one row per input partition.
    """
    order = order or [name for name in rows.columns if name not in keys]
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return (
        rows.selectExpr("*", f"{row_number_sql} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
