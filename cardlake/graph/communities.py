"""Community detection for cards and merchants by maximising bipartite modularity (Barber, 2007).

Each merchant starts in its own community. An iteration assigns each card to the community where its edge
weight most exceeds the weight expected by chance, does the same for each merchant, and then merges
communities by the same rule. Subtracting the expected weight prevents a hub merchant from collapsing
the whole graph into one community. Every step is deterministic.

Edges are partitioned once by card and once by merchant. Each step joins the source nodes' communities
onto the edges, and each edge then sends one weighted message to its destination node.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, zeroifnull

from cardlake.functions.measures import ratio
from cardlake.graph.links import SIDES, load_links
from cardlake.operators.joins import join_dimension
from cardlake.workspace import cached, materialise

# Skew threshold: the edges of a node whose total weight exceeds this are split across tasks.
_TASK_WEIGHT = 100_000
_LINKS_PER_PARTITION = 1_000_000


class _CommunityWeights(NamedTuple):
    """Node-to-community edge weights. All rows for a `light` (non-skewed) node are in one partition."""

    light: DataFrame
    heavy: DataFrame


def find_communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return `node_type`, `node_id` and `community_id` for every card and merchant.

    Stops when an iteration improves the modularity, which is at most 1, by no more than `tolerance`.
    """
    [(total_weight, edge_count)] = edges.agg(F.sum("weight"), count("*")).collect()
    total_weight = total_weight or 1
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edge_count // _LINKS_PER_PARTITION,
    )
    initial_assignments = edges.selectExpr(
        "merchant_id AS node_id",
        "merchant_strength AS strength",
        "merchant_id AS community_id",
    )
    assignments = materialise(initial_assignments.distinct())
    best_assignments = None
    best_modularity = -1.0
    card_edges, merchant_edges = (
        _outgoing_links(edges, *node_types, num_partitions)
        for node_types in (SIDES, SIDES[::-1])
    )
    with cached(card_edges, merchant_edges):
        # Populate the cache now, as Spark only knows the partitioning of cached data once it is materialised.
        card_edges.union(merchant_edges).count()
        while True:
            cards = materialise(
                _select_best_community(
                    _aggregate_community_weights(
                        _join_source_communities(
                            merchant_edges, assignments, num_partitions
                        ),
                        num_partitions,
                    ),
                    total_weight,
                )
            )
            weights = _aggregate_community_weights(
                _join_source_communities(card_edges, cards, num_partitions),
                num_partitions,
            )
            with cached(weights.light):
                merchants = materialise(_select_best_community(weights, total_weight))
                [(modularity,)] = merchants.agg(
                    F.round(zeroifnull(F.sum("excess")) / total_weight, 9)
                ).collect()
                improvement = modularity - best_modularity
                if improvement > 0:
                    best_assignments, best_modularity = (
                        _with_node_type(cards, "card").union(
                            _with_node_type(merchants, "merchant")
                        ),
                        modularity,
                    )
                if improvement <= max(tolerance, 0):
                    return best_assignments
                assignments = _merged(weights, merchants, total_weight, num_partitions)


def _with_node_type(assignments: DataFrame, node_type: str) -> DataFrame:
    return assignments.select(
        lit(node_type).alias("node_type"), "node_id", "community_id"
    )


def _with_community(
    edges: DataFrame,
    assignments: DataFrame,
    node_type: str,
    output_col: str = "community_id",
) -> DataFrame:
    join_key = f"{node_type}_id"
    return join_dimension(
        edges,
        assignments.selectExpr(
            f"node_id AS {join_key}", f"community_id AS {output_col}"
        ),
        [join_key],
    )


def _volumes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("community_id").agg(F.sum("strength").alias("volume"))


def _with_volume(assignments: DataFrame) -> DataFrame:
    return join_dimension(
        assignments, _volumes(assignments).hint("shuffle_hash"), ["community_id"]
    )


def _outgoing_links(
    edges: DataFrame, src_type: str, dst_type: str, num_partitions: int
) -> DataFrame:
    """Return edges directed from `src_type` to `dst_type`, partitioned by `source`. Skewed sources are salted."""
    salt_expr = f"pmod(xxhash64({dst_type}_id), {src_type}_strength div {_TASK_WEIGHT} + 1) AS part"
    dst_exprs = (f"{dst_type}_id AS node_id", f"{dst_type}_strength AS strength")
    return edges.selectExpr(
        f"{src_type}_id AS source", salt_expr, *dst_exprs, "weight"
    ).repartition(num_partitions, "source", "part")


def _join_source_communities(
    outgoing_edges: DataFrame, src_assignments: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each edge to its source node's community and that community's volume."""
    salt_expr = f"explode(sequence(0L, strength div {_TASK_WEIGHT})) AS part"
    salted_sources = _with_volume(src_assignments).selectExpr(
        "node_id AS source", salt_expr, "community_id", "volume"
    )
    return outgoing_edges.join(
        salted_sources.repartition(num_partitions, "source", "part").hint(
            "shuffle_hash"
        ),
        ["source", "part"],
    )


def _aggregate_community_weights(
    messages: DataFrame, num_partitions: int
) -> _CommunityWeights:
    group_keys = ("node_id", "strength", "community_id", "volume")
    is_skewed = col("strength") > _TASK_WEIGHT
    splits = messages.filter(~is_skewed).repartition(
        num_partitions, "node_id"
    ), messages.filter(is_skewed)
    return _CommunityWeights(
        *[df.groupBy(*group_keys).agg(F.sum("weight").alias("weight")) for df in splits]
    )


def _select_best_community(weights: _CommunityWeights, total_weight: int) -> DataFrame:
    """Select, for each node, the community with the largest `excess` of observed over expected weight."""
    argmax_expr = expr(
        f"max(struct(weight - strength / {total_weight} * volume AS excess, community_id)) AS choice"
    )
    best_per_split = [
        df.groupBy("node_id", "strength").agg(argmax_expr) for df in weights
    ]
    return DataFrame.union(*best_per_split).select("node_id", "strength", "choice.*")


def _merged(
    weights: _CommunityWeights,
    merchants: DataFrame,
    total_weight: int,
    num_partitions: int,
) -> DataFrame:
    """Merge each community's merchants into the other community whose cards have the most excess weight with them."""
    volumes = _volumes(merchants)
    current_communities = _with_volume(merchants).selectExpr(
        "node_id", "community_id AS home", "volume AS size"
    )
    messages = (
        weights.light.join(
            current_communities.repartition(num_partitions, "node_id").hint(
                "shuffle_hash"
            ),
            "node_id",
        )
        .unionByName(
            join_dimension(
                weights.heavy, current_communities.hint("shuffle_hash"), ["node_id"]
            )
        )
        .filter("home != community_id")
        .selectExpr(
            "home AS node_id", "size AS strength", "community_id", "volume", "weight"
        )
    )
    candidates = _select_best_community(
        _aggregate_community_weights(messages, num_partitions), total_weight
    )
    # Only merge the smaller community into the larger, otherwise the two would just swap ids.
    merges = candidates.join(volumes, "community_id").filter(
        "excess > 0 AND (strength, node_id) < (volume, community_id)"
    )
    reassigned = join_dimension(
        merchants,
        merges.selectExpr("node_id AS community_id", "community_id AS target"),
        ["community_id"],
    )
    return materialise(
        reassigned.selectExpr(
            "node_id", "strength", "coalesce(target, community_id) AS community_id"
        )
    )


def compare_communities(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each community's size, with volume and fraud metrics for its cards' transactions.

    `internal_share` is the fraction of those transactions made at the community's own merchants.
    `fraud_lift` is the community's fraud rate divided by that of the whole graph.
    """
    cards = assignments.filter("node_type = 'card'")
    merchants = assignments.filter("node_type = 'merchant'")
    fraud_rate = ratio(F.sum("fraud_count"), F.sum("labelled_count"))
    activity = (
        _with_community(
            _with_community(edges, cards, "card"), merchants, "merchant", "visited"
        )
        .groupBy("community_id")
        .agg(
            F.sum("weight").alias("transaction_count"),
            ratio(
                expr("sum(if(visited = community_id, weight, 0))"), F.sum("weight")
            ).alias("internal_share"),
            F.sum("labelled_count").alias("labelled_count"),
            F.sum("fraud_count").alias("fraud_count"),
            fraud_rate.alias("fraud_rate"),
        )
    )
    sizes = assignments.groupBy("community_id").agg(
        *[
            count_if(col("node_type") == node_type).alias(f"{node_type}_count")
            for node_type in SIDES
        ]
    )
    return (
        sizes.join(activity, "community_id", "left")
        .fillna(0, ["transaction_count", "labelled_count", "fraud_count"])
        .withColumn("fraud_lift", ratio("fraud_rate", edges.agg(fraud_rate).scalar()))
    )


def card_merchant_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return every card and merchant with its community and that community's size, cohesion and fraud rate."""
    edges = load_links(spark, folder)
    assignments = find_communities(edges)
    community_stats = compare_communities(edges, assignments)
    return join_dimension(assignments, community_stats, ["community_id"]).select(
        "node_type", "node_id", *community_stats.columns
    )
