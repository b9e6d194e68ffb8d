"""Connected components of cards or clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from cardlake.dataset import open_dataset
from cardlake.functions.measures import money_sum
from cardlake.layers.feeds import CARDS, USERS
from cardlake.operators.components import linked_groups
from cardlake.operators.joins import join_dimension
from cardlake.workspace import materialise


def find_fraud_rings(transactions: DataFrame) -> DataFrame:
    """Assign each defrauded card to a ring: a connected component of cards and merchants linked by fraud."""
    fraud_edges = materialise(
        transactions.filter("is_fraud AND merchant_id IS NOT NULL")
        .groupBy("card_id", "merchant_id")
        .agg(F.sum(F.abs("amount")).alias("fraud_value"))
    )
    members = linked_groups(
        fraud_edges, "card_id", via=["merchant_id"]
    ).withColumnRenamed("group_id", "ring_id")
    ring_stats = (
        join_dimension(fraud_edges, members, ["card_id"])
        .groupBy("ring_id")
        .agg(
            count_distinct("card_id").alias("ring_cards"),
            count_distinct("merchant_id").alias("ring_merchants"),
            money_sum("fraud_value").alias("ring_fraud_value"),
        )
    )
    return join_dimension(members, ring_stats, ["ring_id"]).select(
        "card_id", *ring_stats.columns
    )


def find_client_groups(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Assign each client to a group connected by shared addresses or card numbers, using only their hashes."""
    addresses = users.selectExpr(
        "client_id", "'address' AS kind", "address_hash AS token"
    )
    card_numbers = cards.selectExpr(
        "client_id", "'card' AS kind", "card_number_hash AS token"
    )
    tokens = materialise(
        addresses.union(card_numbers).filter("client_id IS NOT NULL").distinct()
    )
    members = linked_groups(tokens, "client_id", via=["kind", "token"])
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_dimension(members, group_sizes, ["group_id"]).select(
        "client_id", "group_id", "group_size"
    )


def fraud_ring_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group cards and merchants connected by fraudulent transactions into fraud rings."""
    return find_fraud_rings(
        open_dataset(spark, folder).labelled("card_id", "amount", "merchant_id")
    )


def linked_client_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group clients who share an address or a card number."""
    dataset = open_dataset(spark, folder)
    return find_client_groups(dataset.silver(USERS), dataset.silver(CARDS))
