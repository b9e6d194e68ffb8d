"""Cluster similar texts from candidate buckets without enumerating all pairs in a bucket.

1. Compare each node exactly with one other: the most central node it shares a bucket with. This merges a
   group of near-duplicates of any size into one cluster (`class`) and fully resolves most buckets.
2. Pool the buckets that still contain multiple clusters by their largest cluster (`centre`). Nodes outside
   that cluster are the query nodes.
3. Split pools that are too large for one task into blocks. Match the query nodes against one block first, which
   finds most true matches, then use an overlap bound to prune members that cannot match any other cluster.
4. Look up the remaining query nodes in an index of every block in their pool.

This preserves connectivity between similar nodes that share a bucket, while emitting only edges that merge clusters.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cardlake.llm.dedup.block_search import min_required_overlap, find_spanning_links
from cardlake.llm.dedup.components import connected_components
from cardlake.llm.support.steps import stored
from cardlake.operators.joins import join_dimension

BLOCK_ELEMENTS = 1_000_000


def cluster_by_similarity(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the `node` and `class` (cluster ID) of all nodes transitively connected by similar pairs.

    `members` has bucket, node and centrality columns. `sets` has each node's distinct `elements` and their `weight`.
    """
    edges = _star_links(members, sets, threshold)
    pools = _build_candidate_pools(members, connected_components(edges), sets)
    if not (large_pools := pools.filter("blocks > 1")).isEmpty():
        edges = edges.union(
            _block_links(
                _meetings(large_pools).filter("meeting[1] = 0"), sets, threshold
            )
        )
        pools = _build_candidate_pools(members, connected_components(edges), sets)
        pools = pools.filter("blocks = 1").unionByName(
            _prune_candidates(pools.filter("blocks > 1"), sets, threshold)
        )
    return connected_components(
        edges.union(_block_links(_meetings(pools), sets, threshold))
    )


def _star_links(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    hubs = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("hub")
    )
    hubs_by_node = join_dimension(members, hubs, ["bucket"]).groupBy(
        col("node").alias("a")
    )
    pairs = hubs_by_node.agg(F.max("hub")["node"].alias("b")).filter("a != b")
    for side in "ab":
        pairs = join_dimension(
            pairs, sets.selectExpr(f"node AS {side}", f"elements AS of_{side}"), [side]
        )
    min_overlap = min_required_overlap(size("of_a") + size("of_b"), threshold)
    return stored(
        pairs.filter(size(array_intersect("of_a", "of_b")) >= min_overlap).select(
            "a", "b"
        )
    )


def _build_candidate_pools(
    members: DataFrame, clusters: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return centre, node, class, weight and pool totals for members of buckets that contain multiple clusters."""
    labeled_members = members.join(clusters, "node", "left").withColumn(
        "class", coalesce("class", "node")
    )
    cluster_stats = labeled_members.groupBy("bucket", "class").agg(
        count("*").alias("size"), F.max("centrality").alias("best")
    )
    largest_cluster = F.max(struct("size", "best", "class"))["class"].alias("centre")
    mixed_buckets = (
        cluster_stats.groupBy("bucket")
        .agg(largest_cluster, count("*").alias("classes"))
        .filter("classes > 1")
    )
    pool_members = (
        join_dimension(labeled_members, mixed_buckets, ["bucket"], "inner")
        .select("centre", "node", "class")
        .distinct()
    )
    return _with_pool_totals(pool_members.join(sets.select("node", "weight"), "node"))


def _with_pool_totals(pools: DataFrame) -> DataFrame:
    pools = stored(pools.select("centre", "node", "class", "weight"))
    totals = pools.groupBy("centre").agg(
        ceil(F.sum("weight") / BLOCK_ELEMENTS).alias("blocks"),
        ceil(expr("sum(if(class != centre, weight, 0))") / BLOCK_ELEMENTS).alias(
            "outsider_blocks"
        ),
        F.min("weight").alias("lightest"),
    )
    return stored(
        join_dimension(pools, totals.filter("outsider_blocks > 0"), ["centre"], "inner")
    )


def _prune_candidates(pools: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Drop members whose cluster shares too few elements with all other clusters to reach the threshold.

    This removes, in linear time, texts that only share boilerplate or fall just short of matching a large cluster.
    """
    nodes = pools.select("node", "class").distinct().join(sets, "node")
    cluster_elements = nodes.select(
        "class", explode("elements").alias("element")
    ).distinct()
    element_stats = cluster_elements.groupBy("element").agg(
        F.min("class").alias("class"), count("*").alias("classes")
    )
    count_deltas = cluster_elements.selectExpr("class", "1 AS shared").union(
        element_stats.filter("classes = 1").selectExpr("class", "-1")
    )
    shared_counts = count_deltas.groupBy("class").agg(F.sum("shared").alias("shared"))
    min_match_weight = greatest("lightest", col("weight") * threshold)
    can_match = col("shared") >= min_required_overlap(
        col("weight") + min_match_weight, threshold
    )
    return _with_pool_totals(
        join_dimension(pools, shared_counts, ["class"]).filter(can_match)
    )


def _meetings(pools: DataFrame) -> DataFrame:
    """Return one row per node and assigned block pair, with `meeting` set to [query block ID, index block ID]."""
    query_block = when(
        col("class") != col("centre"), pmod(xxhash64("node"), "outsider_blocks")
    )
    index_block = pmod(xxhash64("node"), "blocks")

    def build_block_pairs(
        count_col: str, make_pair: Callable[[Column], Column]
    ) -> Column:
        return transform(sequence(lit(0), col(count_col) - 1), make_pair)

    index_pairs = build_block_pairs(
        "outsider_blocks", lambda block_id: array(block_id, index_block)
    )
    query_pairs = build_block_pairs(
        "blocks", lambda block_id: array(query_block, block_id)
    )
    block_pairs = when(query_block.isNull(), index_pairs).otherwise(
        array_union(index_pairs, query_pairs)
    )
    is_query = query_block.eqNullSafe(get("meeting", 0)).alias("searches")
    return pools.withColumn("meeting", explode(block_pairs)).select(
        "centre", "meeting", "node", "class", is_query
    )


def _block_links(
    block_assignments: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        return find_spanning_links(block, threshold)

    blocks = block_assignments.join(sets.drop("weight"), "node").groupBy(
        "centre", "meeting"
    )
    return stored(blocks.applyInArrow(search_block, "a bigint, b bigint"))
