"""Segment clients with k-means on transaction count, average amount and online share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, lit

from cardlake.dataset import open_dataset
from cardlake.functions.measures import ratio
from cardlake.layers.transactions import ONLINE
from cardlake.workspace import materialise

_CLUSTER_FEATURES = (
    "ln(1 + transaction_count)",
    "ln(1 + average_value)",
    "online_share",
)


def compute_spending_features(transactions: DataFrame) -> DataFrame:
    """Compute each client's transaction count, mean absolute amount and online share."""
    count = F.count("*")
    return transactions.groupBy("client_id").agg(
        count.alias("transaction_count"),
        ratio(F.sum(F.abs("amount")), count).alias("average_value"),
        ratio(count_if(col("transaction_method") == ONLINE), count).alias(
            "online_share"
        ),
    )


def _standardise_features(features: DataFrame) -> Column:
    """Return a vector of the features scaled to zero mean and unit variance; constant features become 0."""
    stat_exprs = [
        f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), NULL))"
        for expr in _CLUSTER_FEATURES
    ]
    [stats] = features.selectExpr(*stat_exprs).collect()
    scaled = [
        (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
        for expr, (mean, stddev) in zip(_CLUSTER_FEATURES, stats)
    ]
    return array_to_vector(array(*scaled))


def cluster_clients(
    features: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add `cluster_id`. Clusters are numbered from 0, from the least to the most active."""
    features = materialise(features)
    if features.isEmpty():
        return features.withColumn("cluster_id", lit(0))
    vectors = features.withColumn("features", _standardise_features(features))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01).fit(vectors)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(vectors).select(
        *features.columns, get(cluster_ids, "prediction").alias("cluster_id")
    )


def customer_spend_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each client to one of five clusters by spending behaviour."""
    transactions = open_dataset(spark, folder).transactions(
        "client_id", "amount", "transaction_method"
    )
    return cluster_clients(compute_spending_features(transactions))
