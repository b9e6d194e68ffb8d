"""Fraud risk scoring with personalised PageRank over the card-merchant graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cardlake.graph.links import load_links
from cardlake.operators.joins import join_dimension
from cardlake.workspace import materialise

# Columns holding a node's scores from two consecutive iterations.
_SCORES = ("earlier", "later")


def propagate_risk(
    edges: DataFrame, num_rounds: int = 5, damping: float = 0.85
) -> DataFrame:
    """Return each node's personalised PageRank, seeded with a total score of 1 split equally among defrauded cards.

    In each iteration, a node distributes its score to its neighbours in proportion to edge weight. Its new score
    is `damping` times the incoming score plus `1 - damping` times its initial score. A round is two iterations.

    Card scores depend only on the previous merchant scores, and vice versa. Computing two consecutive iterations
    together therefore lets each step traverse the edges in one direction only. The steps form a single query,
    in which Spark shuffles the edges once per direction and reuses the exchange.
    """
    edges = edges.withColumn("start", expr("double(card_frauds > 0)"))
    card_scores = edges.selectExpr(
        "card_id", "start AS earlier", f"{1 - damping}D * start AS later"
    ).distinct()

    def propagate(scores: DataFrame, src_type: str, dst_type: str) -> DataFrame:
        restart = (1 - damping) * F.max("start") if dst_type == "card" else lit(0.0)
        incoming_scores = {
            name: expr(f"sum({name} * weight / {src_type}_strength)")
            for name in _SCORES
        }
        grouped_by_dst = join_dimension(edges, scores, [f"{src_type}_id"]).groupBy(
            f"{dst_type}_id"
        )
        return grouped_by_dst.agg(
            *[
                (restart + damping * incoming_scores[name]).alias(name)
                for name in _SCORES
            ]
        )

    merchant_scores = propagate(card_scores, "card", "merchant")
    for _ in range(num_rounds - 1):
        merchant_scores = propagate(
            propagate(merchant_scores, "merchant", "card"), "card", "merchant"
        )
    merchant_scores = materialise(merchant_scores)
    seed_count = max(card_scores.filter("earlier > 0").count(), 1)
    return (
        propagate(merchant_scores, "merchant", "card")
        .selectExpr(
            "'card' AS node_type",
            "card_id AS node_id",
            f"earlier / {seed_count} AS risk_score",
        )
        .union(
            merchant_scores.selectExpr(
                "'merchant'", "merchant_id", f"later / {seed_count}"
            )
        )
    )


def merchant_risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Score cards and merchants by their proximity to fraud."""
    return propagate_risk(load_links(spark, folder))
