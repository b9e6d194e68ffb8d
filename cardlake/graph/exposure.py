"""Shortest-path distance from each card to a defrauded card through shared merchant visits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, when

from cardlake.dataset import open_dataset
from cardlake.operators.joins import join_dimension, broadcast_if_small
from cardlake.workspace import materialise

_VISIT_KEY = ("merchant_id", "transaction_date")


def exposure_distances(transactions: DataFrame) -> DataFrame:
    """Return each card's nearest defrauded card (lowest id on ties) and its distance, or nulls if none is reachable.

    Cards are neighbours if they have card-present transactions at the same merchant on the same day. The
    breadth-first search alternates between cards and visits to avoid generating every pair of cards at a busy
    merchant. Visits are materialised once, and each iteration writes only the newly reached cards.
    """
    is_in_store = expr("is_card_present AND merchant_id IS NOT NULL")
    visits = materialise(
        transactions.groupBy(
            "card_id",
            *[when(is_in_store, col(name)).alias(name) for name in _VISIT_KEY],
        ).agg(bool_or("is_fraud").alias("is_fraud"))
    )
    store_visits = visits.filter("merchant_id IS NOT NULL").drop("is_fraud")
    levels = [
        materialise(
            visits.filter("is_fraud")
            .selectExpr("card_id", "card_id AS source")
            .distinct()
        )
    ]
    while frontier_size := levels[-1].count():
        frontier_visits = join_dimension(
            store_visits,
            broadcast_if_small(levels[-1], frontier_size),
            ["card_id"],
            "inner",
        )
        exposed_visits = frontier_visits.groupBy(*_VISIT_KEY).agg(
            F.min("source").alias("source")
        )
        neighbours = (
            join_dimension(store_visits, exposed_visits, _VISIT_KEY, "inner")
            .groupBy("card_id")
            .agg(F.min("source").alias("source"))
        )
        # Any neighbour already visited is in one of the last two levels, so the anti-join needs only those.
        levels.append(
            materialise(
                neighbours.join(
                    reduce(DataFrame.union, levels[-2:]), "card_id", "left_anti"
                )
            )
        )
    distances = reduce(
        DataFrame.union,
        [
            level.withColumn("distance", lit(depth))
            for depth, level in enumerate(levels)
        ],
    )
    cards = visits.select("card_id").distinct()
    return cards.join(distances, "card_id", "left").selectExpr(
        "card_id", "distance", "source AS nearest_fraud_card_id"
    )


def fraud_exposure_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's distance to the nearest defrauded card, to prioritise cards for monitoring."""
    return exposure_distances(
        open_dataset(spark, folder).labelled("card_id", "is_card_present", *_VISIT_KEY)
    )
