"""Compare sketch estimates with exact results on edge-case rows and on groups that exceed sketch capacity."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cardlake.sketches.distinct import (
    approx_merchant_reach,
    approx_rolling_active_clients,
    merchant_reach,
)
from cardlake.sketches.frequent import (
    approx_heavy_merchants,
    find_heavy_hitter_merchants,
)
from cardlake.sketches.quantiles import (
    QUANTILES,
    amount_quantiles,
    approx_amount_quantiles,
)
from tests.support import collect_rows


def group_rows(rows: list[dict], key_func) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return dict(groups)


def approx_distinct_count(rows: list[dict], column: str):
    return pytest.approx(len({row[column] for row in rows}), rel=0.05, abs=2)


@pytest.fixture(scope="module")
def with_merchant(odd_transactions):
    return [row for row in odd_transactions if row["merchant_id"] is not None]


def test_merchant_reach(spark, odd_snapshot, with_merchant):
    assert collect_rows(approx_merchant_reach(spark, odd_snapshot)) == [
        (
            merchant_id,
            len(rows),
            approx_distinct_count(rows, "card_id"),
            approx_distinct_count(rows, "client_id"),
        )
        for merchant_id, rows in sorted(
            group_rows(with_merchant, lambda row: row["merchant_id"]).items()
        )
    ]


def test_merchant_reach_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "1 AS merchant_id", "id div 2 AS card_id", "id % 40000 AS client_id"
    )
    assert collect_rows(merchant_reach(df)) == [
        (1, 300_000, pytest.approx(150_000, 0.05), pytest.approx(40_000, 0.05))
    ]


def test_rolling_active_clients(spark, odd_snapshot, odd_transactions):
    rows_by_day = group_rows(odd_transactions, lambda row: row["transaction_date"])
    expected = []
    for day, rows in sorted(rows_by_day.items()):
        window_rows = [
            row
            for offset in range(30)
            for row in rows_by_day.get(day - timedelta(days=offset), ())
        ]
        expected.append(
            (
                day,
                len(rows),
                approx_distinct_count(rows, "client_id"),
                approx_distinct_count(window_rows, "client_id"),
            )
        )
    assert collect_rows(approx_rolling_active_clients(spark, odd_snapshot)) == expected


def test_amount_quantiles_are_observed_values_within_rank_error(
    spark, odd_snapshot, odd_transactions
):
    groups = group_rows(
        odd_transactions, lambda row: (row["mcc"], row["transaction_method"])
    )
    actual = collect_rows(approx_amount_quantiles(spark, odd_snapshot))
    assert [row[:2] for row in actual] == sorted(groups)
    for mcc, method, count, *estimates, max_amount in actual:
        amounts = sorted(abs(row["amount"]) for row in groups[mcc, method])
        assert (count, max_amount) == (len(amounts), amounts[-1])
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            ranks = [
                rank
                for rank, amount in enumerate(amounts, start=1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_amount_quantiles_for_large_group(spark):
    amount_expr = "cast(-(id * 7919 % 300000 + 1) AS decimal(18,2)) AS amount"
    df = spark.range(300_000).selectExpr(
        "1 AS mcc", "'any' AS transaction_method", amount_expr
    )
    [estimates] = collect_rows(
        amount_quantiles(df), *[f"double({name})" for name in QUANTILES]
    )
    assert estimates == pytest.approx(
        [quantile * 300_000 for quantile in QUANTILES.values()], abs=600
    )


def test_heavy_hitter_merchants(spark, odd_snapshot, with_merchant):
    counts = Counter(
        (row["transaction_date"].replace(day=1), row["merchant_id"])
        for row in with_merchant
    )
    monthly_totals = Counter(month for month, _ in counts.elements())
    actual = collect_rows(approx_heavy_merchants(spark, odd_snapshot))
    assert {row[:2] for row in actual} >= {
        key for key, count in counts.items() if count >= 0.01 * monthly_totals[key[0]]
    }
    for month, merchant_id, estimate, total in actual:
        assert total == monthly_totals[month]
        assert counts[month, merchant_id] >= 0.008 * total
        assert abs(estimate - counts[month, merchant_id]) <= 0.002 * total


def test_detects_heavy_hitter_at_threshold_in_long_tailed_data(spark):
    merchant_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 130 = 1 THEN -2 ELSE id END AS merchant_id"
    df = spark.range(300_000).selectExpr(
        "date'2023' AS transaction_date", merchant_expr
    )
    assert collect_rows(
        find_heavy_hitter_merchants(df), "merchant_id", "count_estimate"
    ) == [(-1, pytest.approx(3000, abs=600))]
