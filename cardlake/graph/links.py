"""The bipartite card-merchant graph, with one edge (link) per pair that has transacted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from cardlake.dataset import open_dataset
from cardlake.operators.joins import join_dimension
from cardlake.workspace import materialise

SIDES = ("card", "merchant")


def card_merchant_links(transactions: DataFrame) -> DataFrame:
    """Build one edge per card-merchant pair with its transaction count (`weight`), labelled count and fraud count.

    The `_strength` and `_frauds` columns are each endpoint's totals over all its edges. The result is
    materialised because iterative algorithms read it many times.
    """
    edges = pair_counts = materialise(
        transactions.filter("merchant_id IS NOT NULL")
        .groupBy("card_id", "merchant_id")
        .agg(
            count("*").alias("weight"),
            count("is_fraud").alias("labelled_count"),
            count_if("is_fraud").alias("fraud_count"),
        )
    )
    for node_type in SIDES:
        agg_exprs = [
            F.sum("weight").alias(f"{node_type}_strength"),
            F.sum("fraud_count").alias(f"{node_type}_frauds"),
        ]
        edges = join_dimension(
            edges,
            pair_counts.groupBy(f"{node_type}_id").agg(*agg_exprs),
            [f"{node_type}_id"],
        )
    return materialise(edges)


def load_links(spark: SparkSession, folder: str) -> DataFrame:
    """Load a dataset and build its card-merchant edges."""
    return card_merchant_links(
        open_dataset(spark, folder).labelled("card_id", "merchant_id")
    )
