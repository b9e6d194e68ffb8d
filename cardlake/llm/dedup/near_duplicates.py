"""Cluster near-duplicate documents using DartMinHash signatures and LSH banding.

Exact duplicates are first collapsed into one node. Nodes that share a band are compared exactly, so there are no
false-positive edges, and each cluster (`class`) is a connected component. Shingles are only materialized for
texts that have a candidate match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from cardlake.llm.dedup.classes import cluster_by_similarity
from cardlake.llm.dedup.shingles import Similarity
from cardlake.llm.support.steps import (
    row_key,
    stored,
    sanitize_text,
    unique_column_name,
)
from cardlake.llm.support.tasks import apply_text_udf
from cardlake.operators.joins import join_dimension


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return doc_id, class_id (minimum doc_id in the cluster) and class_size (cluster row count) per document.

    Null text is treated as empty, and all texts without words form one cluster. Returns one row per input row,
    even if its ID is null or duplicated; `class_id` is null only if every ID in the cluster is null. Other columns
    are ignored, and empty input produces empty output.
    """
    assignments = stored(_assign_classes(docs, similarity))
    cluster_stats = assignments.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    return join_dimension(assignments, cluster_stats, ["class"]).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one full row per `near_duplicate_classes` cluster: the one with the minimum ID, nulls last.

    Ties are broken by hashes of the row values, so the result does not depend on input order.
    """
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_place")
    canonical_key = F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"].alias(
        key_col
    )
    keys_to_keep = stored(
        _assign_classes(docs, similarity)
        .groupBy("class")
        .agg(canonical_key)
        .select(key_col)
    )
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    keyed_docs = docs.select(
        "*",
        row_key().alias(key_col),
        xxhash64(struct("*").cast("string")).alias(rank_col),
    )
    deduplicated_docs = keyed_docs.withColumn(
        rank_col, row_number().over(dedup_window)
    ).filter(col(rank_col) == 1)
    return deduplicated_docs.join(keys_to_keep, key_col, "left_semi").drop(
        key_col, rank_col
    )


def _assign_classes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the doc_id, row key and internal cluster ID of every row."""
    spark = docs.sparkSession
    key = row_key().alias("key")
    digest = unhex(sha2(sanitize_text(), 256)).alias("digest")
    buckets = apply_text_udf(
        spark, sanitize_text(), similarity.buckets, "array<bigint>"
    ).alias("buckets")
    hashed_docs = stored(
        docs.select("doc_id", key, digest, buckets).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    # The first row for each text represents all of its exact duplicates.
    nodes = stored(hashed_docs.groupBy("digest").agg(F.min("row").alias("node")))
    representatives = hashed_docs.withColumnRenamed("row", "node").join(
        nodes, "node", "left_semi"
    )

    members = _filter_shared_buckets(
        representatives.select("node", explode("buckets").alias("bucket"))
    )
    candidates = stored(
        hashed_docs.selectExpr("row AS node", "key").join(members, "node", "left_semi")
    )
    # Candidates and shared buckets grow with the corpus, so use sort-merge joins instead of broadcasting them.
    texts = join_dimension(
        docs.select(key, sanitize_text().alias("text")),
        candidates.hint("merge"),
        ["key"],
        "inner",
    )
    elements = apply_text_udf(
        spark, col("text"), similarity.elements, "array<bigint>"
    ).alias("elements")
    shingle_sets = (
        texts.dropDuplicates(["node"])
        .select("node", elements)
        .withColumn("weight", size("elements"))
    )
    clusters = cluster_by_similarity(
        members, stored(shingle_sets), similarity.threshold
    )

    clusters_by_digest = nodes.join(clusters, "node", "left").select(
        "digest", coalesce("class", "node").alias("class")
    )
    return join_dimension(hashed_docs, clusters_by_digest, ["digest"]).select(
        "doc_id", "key", "class"
    )


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries in buckets with multiple nodes and add `centrality`, the total size of a node's shared buckets."""
    shared_buckets = stored(entries.groupBy("bucket").count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return stored(
        join_dimension(
            entries, shared_buckets.hint("merge"), ["bucket"], "inner"
        ).select("bucket", "node", centrality)
    )
