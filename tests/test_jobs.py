"""Tests for the batch jobs, from bronze files to the published report, and their CLI."""

from decimal import Decimal
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardlake.cli import main
from cardlake.plans.masking import salted_tokens
from cardlake.queries import QUERIES
from tests.samples import (
    card,
    raw,
    user,
)
from tests.support import (
    final_plan,
    collect_rows,
)

EXPECTED_REPORT = [
    (None, None, 1, Decimal("25.00"), Decimal("25.00"), 0, 0),
    ("Amex", "Credit", 1, Decimal("25.00"), Decimal("25.00"), 0, 0),
    ("Visa", "Debit", 2, Decimal("35.01"), Decimal("17.51"), 1, 1),
]


def test_salt_is_not_exposed_in_query_plan(spark):
    # The salt is a dummy test value.
    tokens_df = salted_tokens(
        raw(spark, "cards", card()), raw(spark, "users", user()), "made-up-salt"
    )
    assert "made-up-salt" not in final_plan(tokens_df)


def test_score_command_reproduces_scores_from_saved_model(
    spark, odd_snapshot, lake, tmp_path
):
    assert main(["score", lake.root], spark) == 1
    expected = collect_rows(
        QUERIES["fraud_model_scores"](spark, odd_snapshot),
        "transaction_id",
        "fraud_score",
    )
    assert (
        main(
            [
                "score",
                odd_snapshot,
                "--since",
                "2023-07-01",
                "--output",
                str(tmp_path / "scores"),
            ],
            spark,
        )
        == 0
    )
    assert (
        collect_rows(
            spark.read.parquet(str(tmp_path / "scores")),
            "transaction_id",
            "fraud_score",
        )
        == expected
    )
