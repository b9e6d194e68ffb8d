"""Salted tokenisation for data exported from the lake.

The space of card numbers is small enough to brute-force, so the unsalted silver hashes must not be shared.
"""

from pyspark.sql import DataFrame, SparkSession

from cardlake.dataset import open_dataset
from cardlake.functions.masking import mask
from cardlake.functions.parsing import read_id
from cardlake.layers.feeds import CARDS, USERS
from cardlake.sources.literals import create_local_df


def salted_tokens(raw_cards: DataFrame, raw_users: DataFrame, salt: str) -> DataFrame:
    """Tokenise card numbers and client addresses, returning one row per entity and distinct token."""
    pii_df = raw_cards.selectExpr(
        "'card' AS entity", "id", "card_number AS secret"
    ).union(raw_users.selectExpr("'client' AS entity", "id", "address AS secret"))
    # Pass the salt as data, because a literal would be exposed in query plans and event logs.
    salt_subquery = create_local_df(
        raw_cards.sparkSession, [(salt,)], "salt string"
    ).scalar()
    tokens = pii_df.select(
        "entity",
        read_id("id").alias("entity_id"),
        mask("secret", salt_subquery).alias("token"),
    )
    return tokens.filter("entity_id IS NOT NULL").distinct()


def salted_identifier_masking(
    spark: SparkSession, folder: str, salt: str = "example-salt"
) -> DataFrame:
    """Return tokens for all card numbers and addresses. Pass your own secret salt before sharing them."""
    dataset = open_dataset(spark, folder)
    return salted_tokens(dataset.raw(CARDS), dataset.raw(USERS), salt)
