"""Unsupervised anomaly scores: the total surprisal of a transaction's features under their observed frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from cardlake.dataset import open_dataset
from cardlake.functions.dates import utc_hour
from cardlake.models.features import ABROAD
from cardlake.operators.joins import join_dimension
from cardlake.operators.ranking import ceil_percent, with_rank
from cardlake.workspace import materialise

# Maps each transaction feature to the column that its frequency is conditioned on.
TRAIT_CONTEXTS = {
    "channel": "card_id",
    "size": "mcc",
    "hour": "transaction_method",
    "has_transaction_error": "transaction_method",
}


def anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Return `transaction_id`, `card_id` and `anomaly_score`, the negative log-likelihood of the row's features."""
    features = materialise(
        transactions.select(
            *(
                "transaction_id",
                "card_id",
                "mcc",
                "transaction_method",
                "has_transaction_error",
            ),
            expr(
                f"CASE WHEN NOT is_card_present THEN 0 WHEN {ABROAD} THEN 1 ELSE 2 END AS channel"
            ),
            expr("int(log2(1 + abs(amount))) AS size"),
            utc_hour("transaction_timestamp").alias("hour"),
        )
    )
    scored = features.withColumn("anomaly_score", lit(0.0))
    for feature, context in TRAIT_CONTEXTS.items():
        scored = join_dimension(
            scored, _compute_surprisal(features, feature, context), [context, feature]
        )
        scored = scored.withColumn(
            "anomaly_score", expr("anomaly_score + surprise")
        ).drop("surprise")
    return scored.select("transaction_id", "card_id", "anomaly_score")


def _compute_surprisal(df: DataFrame, feature: str, context: str) -> DataFrame:
    """Compute each value's surprisal within its context, discounting the row's own count so one-offs score higher.

    A feature has at most a few dozen distinct values, which bounds the window partition size.
    """
    counts = df.groupBy(context, feature).agg(F.count("*").alias("seen"))
    return counts.selectExpr(
        context,
        feature,
        f"ln(sum(seen) OVER (PARTITION BY {context}) / (seen - 0.5D)) AS surprise",
    )


def flag_top_scores(scored: DataFrame, percent: int = 1) -> DataFrame:
    """Add `flagged`, true for exactly the top `percent` of rows by score, rounded up; ties go to the lower id."""
    ranked, count = with_rank(scored, [desc("anomaly_score"), "transaction_id"])
    return ranked.withColumn(
        "flagged", col("rank") <= ceil_percent(count, percent)
    ).drop("rank")


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for every transaction, including unlabelled ones."""
    transactions = open_dataset(spark, folder).transactions(
        *(
            "transaction_id",
            "transaction_timestamp",
            "card_id",
            "amount",
            "transaction_method",
        ),
        *("merchant_state", "mcc", "has_transaction_error", "is_card_present"),
    )
    return flag_top_scores(anomaly_scores(transactions))
