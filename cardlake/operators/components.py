"""Connected components by iterative graph contraction (based on Bögeholz, Brand and Todor, 2020).

Each node is mapped to the lowest-hash node among itself and its neighbours, and the edges are relabelled.
The graph shrinks by a constant factor per step, so even a long chain takes only a logarithmic number
of steps, each cheaper than the last. A high-degree node costs one aggregation; no adjacency list is built.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from cardlake.operators.joins import join_dimension
from cardlake.workspace import latest_only, materialise

# Reusing a hash seed for a few steps lets a star collapse into its centre; reseeding breaks up slow-contracting chains.
_STEPS_PER_HASH = 4


def linked_groups(links: DataFrame, node_col: str, via: Sequence[str]) -> DataFrame:
    """Find the connected components of nodes linked by shared `via` values. Nulls never match.

    Returns one row per distinct `node_col` value, with the smallest node in its component as `group_id`.
    """
    # Linking each node to one representative per shared value gives the same components as linking all pairs.
    representatives = links.groupBy(*via).agg(F.min(node_col).alias("b"))
    edges = _normalise_edges(
        join_dimension(links, representatives, via).select(
            col(node_col).alias("a"), "b"
        )
    )
    mappings = []
    with latest_only() as checkpoint:
        while not (edges := checkpoint(edges)).isEmpty():
            mapping = _choose_contraction_targets(
                edges, seed=len(mappings) // _STEPS_PER_HASH
            )
            edges = _normalise_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
            mappings.append(mapping)

    nodes = links.select(node_col, col(node_col).alias("target")).distinct()
    if mappings:
        # Compose the mappings in reverse order, so that only the final join is as large as the graph.
        composed_mapping = mappings.pop()
        for mapping in reversed(mappings):
            composed_mapping = _relabel_nodes(mapping, "target", composed_mapping)
        nodes = materialise(_relabel_nodes(nodes, "target", composed_mapping))
    group_ids = nodes.groupBy("target").agg(F.min(node_col).alias("group_id"))
    return join_dimension(nodes, group_ids, ["target"]).select(node_col, "group_id")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = (
        f"if(xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b) AS target"
    )
    candidates = edges.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
    return materialise(
        candidates.groupBy("node").agg(
            expr(f"min_by(target, xxhash64(target, {seed})) AS target")
        )
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = join_dimension(
        df, mapping.selectExpr(f"node AS {column}", "target AS _moved"), [column]
    )
    return joined.withColumn(column, coalesce("_moved", column)).drop("_moved")
