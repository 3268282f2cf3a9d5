"""Partition the candidate pairs of MinHash buckets into size-bounded tiles, without enumerating the pairs.

Nodes are grouped into *blocks* by their largest bucket, so a small group of similar texts forms one block and a large
bucket is split into many. Two blocks that share a bucket form a *tile*, as does each block paired with itself. Every
candidate pair belongs to exactly one tile, regardless of how many bands it matches in.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shoalmark.llm.lookups import skew_aware_join
from shoalmark.sources.scratch import materialize

# Fixed overhead added to each node's n-gram count, so blocks are bounded in both text count and total length.
NODE_WEIGHT = 1024
STRIPE_NODES = 4096


def filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Filter (``node``, ``bucket``) rows to buckets with multiple members, and add the bucket ``size``.

    The optional ``crowd`` column is a component ID for nodes already known to be connected. ``in_crowd`` flags the
    members of the component with the highest ID in each bucket.
    """
    if "crowd" not in members.columns:
        members = members.withColumn("crowd", lit(None).cast("long"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.max("crowd").alias("greatest")
    )
    shared = skew_aware_join(
        members, materialize(buckets.filter("size > 1")), "bucket", "size"
    )
    return materialize(
        shared.withColumn("in_crowd", expr("(crowd = greatest) IS TRUE")).drop(
            "greatest"
        )
    )


def count_required_blocks(block_nodes: int) -> Column:
    """Return an aggregate expression for ``n_blocks``, the number of blocks needed for the nodes' total ``weight``."""
    return ceil(F.sum("weight") / (block_nodes * NODE_WEIGHT)).alias("n_blocks")


def group_into_blocks(
    members: DataFrame, nodes: DataFrame, block_nodes: int
) -> DataFrame:
    """Assign nodes to blocks sized by ``weight``, and collect the ``nodes`` of each ``block`` in each shared bucket.

    Each known component (``crowd``) gets its own blocks. ``is_first`` flags the first of the blocks that a bucket or
    component is split into.
    """
    group_key = coalesce("crowd", F.max(struct("size", "bucket")).bucket).alias("home")
    node_groups = materialize(
        members.groupBy("node", "crowd")
        .agg(group_key)
        .join(nodes.select("node", "weight"), "node")
    )
    n_blocks = count_required_blocks(block_nodes)
    large_groups = materialize(
        node_groups.groupBy("home")
        .agg(n_blocks, count("*").alias("size"))
        .filter("n_blocks > 1")
    )
    block_index = coalesce(pmod(xxhash64("node"), "n_blocks"), lit(0))
    blocks = skew_aware_join(node_groups, large_groups, "home", "size", "left").select(
        "node",
        xxhash64("home", block_index).alias("block"),
        (block_index == 0).alias("is_first"),
    )
    grouped = members.join(blocks, "node").groupBy(
        "bucket", "size", "block", "is_first", "in_crowd"
    )
    return materialize(grouped.agg(collect_list("node").alias("nodes")))


def _join_block_pairs(
    left: DataFrame, right: DataFrame, salted_sides: Sequence[str] = ("left", "right")
) -> DataFrame:
    """Pair each left block with every right block (``other``) in the same bucket.

    Salting spreads large buckets over many join keys: each side in ``salted_sides`` is split by salt, and the opposite
    side is replicated for every salt value. Do not salt a side that may have few blocks, as that needlessly replicates
    the larger side.
    """
    n_salts = ceil(col("size") / STRIPE_NODES)
    block_salt = pmod("block", n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))

    def build_salt_cols(side: str) -> list[Column]:
        return [
            (block_salt if name == side else all_salts).alias(name)
            for name in salted_sides
        ]

    salted_right = right.select(
        "bucket", col("block").alias("other"), *build_salt_cols("right")
    )
    return left.select("bucket", "block", "nodes", *build_salt_cols("left")).join(
        salted_right, ["bucket", *salted_sides]
    )


def visit_tiles(blocks: DataFrame, with_one: str | None = None) -> DataFrame:
    """Return one row per ``node`` and ``tile`` in which it has a candidate, with flags for its side of the tile.

    ``with_one`` is an optional SQL predicate on blocks. If set, only tiles with at least one matching block are built.
    """
    if with_one is None:
        block_pairs = _join_block_pairs(blocks, blocks)
    else:
        matched = blocks.filter(with_one)
        unmatched = blocks.filter(f"NOT ({with_one})")
        block_pairs = _join_block_pairs(matched, blocks, ["right"]).union(
            _join_block_pairs(unmatched, matched, ["left"])
        )
    sides = block_pairs.groupBy("block", "other").agg(
        array_distinct(flatten(collect_list("nodes"))).alias("nodes")
    )
    return sides.select(
        explode("nodes").alias("node"),
        array(least("block", "other"), greatest("block", "other")).alias("tile"),
        (col("block") <= col("other")).alias("is_left"),
        (col("block") >= col("other")).alias("is_right"),
    )
