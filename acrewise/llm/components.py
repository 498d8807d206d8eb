"""Connected components of an edge list, computed entirely in Spark.

Every edge points from a node to a smaller one, its parent. Two steps alternate until the edges
form stars (Kiveris et al., 2014). In local contraction, edges are partitioned by node and each
task points the nodes of its local components at their smallest member. In pointer jumping, every
edge is redirected to its parent's parent. No task has to hold a whole component, or all the
children of one node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewise.llm.tables import build_lookup_table, store
from acrewise.operators.lookup import LookupTable

EDGES_AT_ONCE = 2**21

_EDGE_SCHEMA = "node long, parent long"


def connected_components(pairs: DataFrame) -> LookupTable:
    """Map each `node` of a two-column edge list to `component`, the smallest id connected to it.

    The root (smallest id) of each component is omitted from the result.
    """
    edges = pairs.toDF("node", "parent")
    while True:
        edges = store(_contract_edges(edges))
        parent_aggs = [
            F.min("parent").alias("component"),
            F.max("parent").alias("rival"),
        ]
        parents = build_lookup_table(edges.groupBy("node").agg(*parent_aggs), ["node"])
        two_hop = parents.attach(edges.toDF("child", "node"))
        multi_parent = parents.rows.filter(F.col("component") != F.col("rival")).select(
            "node"
        )
        if multi_parent.union(
            two_hop.filter("component IS NOT NULL").select("node")
        ).isEmpty():
            return parents.select("component")
        next_edges = two_hop.select("child", F.coalesce("component", "node")).toDF(
            "node", "parent"
        )
        edges = next_edges.repartition("node").sortWithinPartitions("node")


def with_component(rows: DataFrame, components: LookupTable, key: str) -> DataFrame:
    """Add a `component` column by looking up `key`. Unmatched keys are their own component."""
    joined = components.attach(rows.withColumn("node", F.col(key)))
    return joined.withColumn("component", F.coalesce("component", key)).drop("node")


def _contract_edges(edges: DataFrame) -> DataFrame:
    flush_threshold = EDGES_AT_ONCE

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((0, 2), np.int64)]
        n_buffered = 0
        for batch in batches:
            buffer.append(np.column_stack([batch["node"], batch["parent"]]))
            n_buffered += len(batch)
            if n_buffered >= flush_threshold:
                yield _to_star_edges(np.concatenate(buffer))
                # Carry the last edge over to connect a node's edges across flushes.
                buffer, n_buffered = [buffer[-1][-1:]], 0
        yield _to_star_edges(np.concatenate(buffer))

    return edges.mapInArrow(contract_partition, _EDGE_SCHEMA)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node of its component in `edges`."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    root, (src, dst) = np.arange(len(nodes)), (endpoints[::2], endpoints[1::2])
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})
