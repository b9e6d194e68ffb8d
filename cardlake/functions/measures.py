"""Aggregates shared across reports. Monetary values stay decimal, so sums are exact in any row order.

String arguments are SQL expressions, such as column names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

MONEY_TOTAL_TYPE = "decimal(28,2)"


def _money_sum_sql(amount: str, where: str | None = None) -> str:
    filtered_amount = f"CASE WHEN {where} THEN {amount} END" if where else amount
    return f"cast(coalesce(sum({filtered_amount}), 0) AS {MONEY_TOTAL_TYPE})"


def money_sum(amount: str, where: str | None = None) -> Column:
    """Sum the amounts, optionally filtered by `where`. Returns 0 if there are none."""
    return expr(_money_sum_sql(amount, where))


def _as_double(value: Column | str) -> Column:
    return expr(f"double({value})") if isinstance(value, str) else value.cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def mean_to_cents(total: str, count: str) -> Column:
    """Divide a non-negative total by a positive count, rounding half up to cents.

    Integer division avoids double rounding. `round(avg(...), 2)` rounds to six places first, so
    a mean just under half a cent would be rounded up incorrectly.
    """
    cents = f"cast(({total} * 200 + {count}) div ({count} * 2) AS decimal(19,0))"
    return expr(f"cast({cents} / 100 AS decimal(19,2))")


def purchases_and_refunds() -> list[Column]:
    """Return a group's totals for purchases (positive amounts) and refunds (negative amounts), both as positive values."""
    return [
        money_sum("amount", where="amount > 0").alias("purchase_value"),
        money_sum("-amount", where="amount < 0").alias("refund_value"),
    ]


def _fraud_measure_columns(
    transaction_count: str, total_value: str, labelled_count: str, fraud_count: str
) -> list[Column]:
    return [
        expr(f"{transaction_count} AS transaction_count"),
        expr(f"{total_value} AS total_value"),
        expr(f"{labelled_count} AS labelled_count"),
        expr(f"{fraud_count} AS fraud_count"),
        expr(f"try_divide({fraud_count}, {labelled_count}) AS fraud_rate"),
    ]


def fraud_measures() -> list[Column]:
    """Return volume and fraud aggregates over `amount` and `is_fraud`. The fraud rate covers labelled rows only."""
    return _fraud_measure_columns(
        "count(*)",
        _money_sum_sql("abs(amount)"),
        "count(is_fraud)",
        "count_if(is_fraud)",
    )


def rollup_fraud_measures() -> list[Column]:
    """Roll up `fraud_measures` from a finer grain. Counts and total value default to 0."""
    transaction_count, labelled_count, fraud_count = (
        f"coalesce(sum({prefix}_count), 0)"
        for prefix in ("transaction", "labelled", "fraud")
    )
    return _fraud_measure_columns(
        transaction_count, _money_sum_sql("total_value"), labelled_count, fraud_count
    )
