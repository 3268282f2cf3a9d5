"""Connected components of a graph of any size and diameter."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from shoalmark.operators.joins import join_skewed
from shoalmark.sources.scratch import materialize

MAX_EDGES_PER_TASK = 2_000_000


def label_small_graph(edges: pa.Table) -> pa.Table:
    """Label each node with the smallest node id in its component, using a vectorized in-memory union-find."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "component": nodes[parent]})


def _label(edges: DataFrame, max_edges: int, seed: int) -> DataFrame:
    if edges.groupBy("share").count().filter(col("count") > max_edges).isEmpty():
        return materialize(
            edges.groupBy("share").applyInArrow(
                label_small_graph, "node bigint, component bigint"
            )
        )

    def hash_node(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    min_hash_node = when(hash_node("src") < hash_node("dst"), col("src")).otherwise(
        col("dst")
    )
    candidates = edges.select(
        explode(array("src", "dst")).alias("node"), min_hash_node.alias("offer")
    )
    leaders = materialize(
        candidates.groupBy("node").agg(
            min_by("offer", hash_node("offer")).alias("leader"),
            count("*").alias("degree"),
        )
    )
    for endpoint in ("src", "dst"):
        edges = join_skewed(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint], "degree"
        )
        edges = edges.drop(endpoint, "degree").withColumnRenamed("leader", endpoint)
    contracted = materialize(edges.filter(col("src") != col("dst")).distinct())
    # A leader with no remaining edges represents a fully contracted component.
    labelled_leaders = materialize(
        leaders.groupBy("leader")
        .count()
        .join(
            _label(contracted, max_edges, seed + 1).withColumnRenamed("node", "leader"),
            "leader",
            "left",
        )
        .withColumn("component", coalesce("component", "leader"))
    )
    return materialize(
        join_skewed(leaders, labelled_leaders, ["leader"], "count").select(
            "node", "component"
        )
    )


def connected_components(
    edges: DataFrame,
    by: Sequence[str] = (),
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Assign each ``node`` in the edge list (``src``, ``dst``) a ``component``, identified by one of its node ids.

    Node ids must be globally unique integers, and a component must not span multiple ``by`` groups. The groups are
    hashed into buckets. While any bucket has more than ``max_edges_per_task`` edges, the graph is contracted with
    joins: each node merges into the neighbour with the lowest hash, which removes a constant fraction of the nodes
    per iteration regardless of diameter (Bögeholz, Brand and Todor, 2020). Each bucket is then labelled in one task.
    """
    bucket = pmod(
        xxhash64(lit(0), *by),
        lit(4 * edges.sparkSession.sparkContext.defaultParallelism),
    )
    return _label(
        materialize(edges.select(bucket.alias("share"), "src", "dst")),
        max_edges_per_task,
        seed=0,
    )
