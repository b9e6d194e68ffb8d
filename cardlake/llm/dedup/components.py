"""Connected components for graphs that consist mostly of small star subgraphs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardlake.llm.support.steps import stored
from cardlake.llm.support.tasks import map_batches
from cardlake.operators.components import linked_groups

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each `node` in the edge list (a, b), with the minimum node ID of its component as `class`.

    Components are first computed within size-bounded partitions. With multiple partitions, shuffles merge the results.
    """
    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    components = stored(
        map_batches(
            edges.repartition(n_partitions),
            _local_components,
            "node bigint, class bigint",
        )
    )
    if n_partitions == 1:
        return components
    return stored(
        linked_groups(components, "node", ["class"]).withColumnRenamed(
            "group_id", "class"
        )
    )


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.concatenate(
        [
            np.zeros((2, 0), np.int64),
            *(np.stack([batch["a"], batch["b"]]) for batch in batches),
        ],
        axis=1,
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    yield pa.record_batch({"node": nodes, "class": nodes[parent]})
