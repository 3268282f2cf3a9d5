"""Find mutual near-duplicates in large groups using a Jaccard lower bound instead of pairwise comparisons.

A majority vote over a small sample of the group gives a *consensus* set of c n-grams. Two texts that are missing m1 and
m2 of these, and have e1 and e2 extra n-grams, have an intersection of at least c - m1 - m2 and a union of at most
c + e1 + e2. All texts for which (c - 2m) / (c + 2e) meets the threshold therefore form a clique, the group's *core*.
The sample only affects how many texts the bound covers: all other pairs are still compared.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shoalmark.llm.lookups import skew_aware_join
from shoalmark.llm.minhash import ngram_sets, shingle_words
from shoalmark.llm.tiles import count_required_blocks
from shoalmark.operators.joins import repartition_across_cores
from shoalmark.sources.scratch import materialize

CONSENSUS_SAMPLE_SIZE = 15


def is_near_consensus(
    texts: pa.Array, in_sample: np.ndarray, n: int, threshold: float
) -> np.ndarray:
    """Return a mask of the texts whose full n-gram set is close enough to the sample consensus to be in the core."""
    ngram_ids, text_indices = ngram_sets(shingle_words(texts, n), n)
    in_consensus = 2 * np.bincount(ngram_ids, in_sample[text_indices]) > in_sample.sum()
    consensus_size = in_consensus.sum()
    n_shared = np.bincount(text_indices, in_consensus[ngram_ids])
    n_missing = consensus_size - n_shared
    n_extra = np.bincount(text_indices) - n_shared
    return (consensus_size - 2 * n_missing) / (
        consensus_size + 2 * n_extra
    ) >= threshold


def _filter_core_rows(n: int, threshold: float, block: pa.Table) -> pa.Table:
    in_sample = block["on_panel"].to_numpy()
    in_core = is_near_consensus(block["text"].combine_chunks(), in_sample, n, threshold)
    return block.select(["node", "group", "copies"]).filter(in_core & ~in_sample)


def _assign_groups(members: DataFrame) -> DataFrame:
    """Assign each node a ``group``. Near-duplicates share a hot bucket in every band and are grouped by the largest."""
    largest = F.max(struct("size", "bucket")).alias("largest")
    nodes = materialize(
        members.groupBy("node").agg(largest, collect_list("bucket").alias("buckets"))
    )
    buckets = nodes.select("largest", explode("buckets").alias("bucket")).groupBy(
        "bucket"
    )
    buckets = materialize(
        buckets.agg(F.max("largest").bucket.alias("group"), count("*").alias("size"))
    )
    return skew_aware_join(
        nodes.select("node", "largest.bucket"), buckets, "bucket", "size"
    ).select("node", "group")


def _build_blocks_with_samples(grouped: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each group's nodes into blocks of bounded size, and replicate its sample to every block."""
    sizes = materialize(
        grouped.groupBy("group").agg(
            count_required_blocks(block_size), count("*").alias("size")
        )
    )
    assignments = skew_aware_join(grouped, sizes, "group", "size").select(
        "node",
        "group",
        pmod(xxhash64("node"), "n_blocks").alias("block"),
        lit(False).alias("on_panel"),
    )
    sample_buckets = grouped.groupBy(
        "group", pmod(xxhash64("digest"), lit(CONSENSUS_SAMPLE_SIZE))
    )
    samples = sample_buckets.agg(min_by("node", "digest").alias("node")).join(
        sizes, "group"
    )
    block_ids = explode(sequence(lit(0), col("n_blocks") - 1))
    return assignments.union(samples.select("node", "group", block_ids, lit(True)))


def find_cores(
    members: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    n: int,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return one row per hot-bucket ``node`` in a core, with ``n_links`` counting its links to the core's other rows.

    ``core`` is the minimum node id in the core. Each text is shuffled once, so the cost is linear in the group size.
    """
    grouped = materialize(
        _assign_groups(members).join(nodes.select("node", "digest", "weight"), "node")
    )
    blocks = _build_blocks_with_samples(grouped, block_size).join(
        texts.select("node", "copies", "text"), "node"
    )
    blocks = repartition_across_cores(blocks, "group", "block").groupBy(
        "group", "block"
    )
    filter_core = partial(_filter_core_rows, n, threshold)
    core_df = materialize(
        blocks.applyInArrow(
            lambda block: filter_core(block), "node long, group long, copies long"
        )
    )
    agg_exprs = [
        F.min("node").alias("core"),
        F.sum("copies").alias("n_rows"),
        count("*").alias("size"),
    ]
    cores = skew_aware_join(
        core_df, materialize(core_df.groupBy("group").agg(*agg_exprs)), "group", "size"
    )
    return materialize(
        cores.select("node", "core", (col("n_rows") - col("copies")).alias("n_links"))
    )
