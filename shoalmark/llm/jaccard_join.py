"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed into one *node*.
2. Nodes are shuffled on their band hashes. Those that share a *bucket* are candidates. Texts that land in a hot bucket
   only because of a common passage are filtered out of it (see ``prefix_filter``).
3. Candidates are partitioned into tiles of bounded size (see ``tiles``). Each tile verifies its pairs on their full
   n-gram sets with a matrix product, and returns one row per node rather than per pair.
4. The connected components of the tiles are merged into clusters.

Bucket size is never capped. In a large group of near-duplicates, links among texts close to the group's consensus are
proved and counted without pairwise comparisons (see ``cores``); each remaining text is compared with the whole group,
in balanced tiles. When only the clusters are needed, texts that are already connected are not compared with each other.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    sha2,
    shiftleft,
    struct,
    unhex,
)

from shoalmark.llm.arrays import to_list_array
from shoalmark.llm.cores import find_cores
from shoalmark.llm.lookups import skew_aware_join
from shoalmark.llm.minhash import Banding, band_hashes, jaccard_matrix, shingle_words
from shoalmark.llm.prefix_filter import split_hot_buckets
from shoalmark.llm.texts import null_to_empty, apply_text_udf, sanitize_utf8
from shoalmark.llm.tiles import (
    NODE_WEIGHT,
    group_into_blocks,
    filter_shared_buckets,
    visit_tiles,
)
from shoalmark.operators.components import connected_components, label_small_graph
from shoalmark.operators.joins import repartition_across_cores
from shoalmark.operators.ranking import first_per_group
from shoalmark.sources.scratch import materialize

# At this many blocks or more, counting a bucket's n-grams is cheaper than replicating each text to all its tiles.
HOT_BUCKET_BLOCKS = 8


def _digest(text: str) -> Column:
    return unhex(F.left(sha2(null_to_empty(text), 256), lit(32)))


def _verify_candidates(n: int, threshold: float, tile: pa.Table) -> pa.Table:
    """Return each linked node in the tile with the smallest node of its local component and its linked row count.

    Links within a ``core`` are already known, so they are excluded.
    """
    nodes, copies, cores = (
        tile[name].to_numpy() for name in ("node", "copies", "core")
    )
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    is_candidate = (bands[left, None] == bands[right]).any(axis=2) & (
        cores[left, None] != cores[right]
    )
    if len(left) == len(tile):
        is_candidate = np.triu(is_candidate, 1)
    similarity = jaccard_matrix(
        shingle_words(tile["text"].combine_chunks(), n), n, left, right
    )
    rows, columns = np.nonzero(is_candidate & (similarity >= threshold))

    src, dst = left[rows], right[columns]
    n_links = np.bincount(
        np.concatenate([src, dst]),
        np.concatenate([copies[dst], copies[src]]),
        len(tile),
    )
    counts_by_node = n_links[np.argsort(nodes)].astype(np.int64)
    labels = label_small_graph(pa.table({"src": nodes[src], "dst": nodes[dst]}))
    return pa.table(
        [*labels.columns, counts_by_node[counts_by_node > 0]],
        ["node", "root", "n_links"],
    )


def _build_nodes(hashed: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct text, with its row count (``copies``) and smallest ``id``."""
    distinct = hashed.groupBy("digest", "weight", "bands").agg(
        count("*").alias("copies"), F.min("id").alias("id")
    )
    return materialize(distinct.withColumn("node", monotonically_increasing_id()))


def _filter_by_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    return rows.join(nodes.select("node").distinct(), "node", "left_semi")


def _assign_clusters(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each linked ``node`` with ``n_links`` and its cluster's ``leader`` (smallest id, nulls last) and size."""
    linked = links.groupBy("node").agg(
        F.min("root").alias("root"), F.sum("n_links").alias("n_links")
    )
    linked = materialize(linked.join(nodes.select("node", "digest", "id"), "node"))

    # A node with different roots in different tiles connects those roots.
    root_edges = links.selectExpr("node", "root AS src").join(
        linked.selectExpr("node", "root AS dst"), "node"
    )
    components = connected_components(
        root_edges.filter("src != dst").select("src", "dst").distinct()
    )
    first = F.min(struct(isnull("id"), "id", "digest", "node")).alias("first")
    roots = linked.groupBy("root").agg(first, count("*").alias("n_nodes"))
    roots = roots.join(components.withColumnRenamed("node", "root"), "root", "left")
    roots = materialize(roots.withColumn("component", coalesce("component", "root")))

    aggs = [
        F.min("first").alias("leader"),
        F.sum("n_nodes").alias("class_nodes"),
        count("*").alias("n_roots"),
    ]
    roots = materialize(
        skew_aware_join(
            roots,
            materialize(roots.groupBy("component").agg(*aggs)),
            "component",
            "n_roots",
        )
    )
    return skew_aware_join(linked, roots, "root", "n_nodes").select(
        "node", "n_links", "leader", "class_nodes"
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    A pair at the threshold is found with probability ``recall``, and a more similar pair with higher probability; there
    are no false positives. Text is lowercased and split on whitespace. A text with fewer than ``n`` words is a single
    shingle, so it is linked only to texts with the same words, and null, empty and blank texts are linked to each
    other. A cluster (``class_id``) is a connected component of the link graph.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_nodes: int = 256
    id_column: str = "doc_id"
    text: str = "text"

    @property
    def banding(self) -> Banding:
        """The number of LSH bands and rows per band needed to reach the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``class_id`` and ``n_links`` of each input row. Other columns are dropped.

        ``class_id`` is the smallest id in the cluster, and is null only if all its ids are null. ``n_links`` counts the
        other rows that the row is linked to, including exact duplicates and repeated rows.
        """
        hashed = self._sign(docs)
        nodes = _build_nodes(hashed)
        linked = _assign_clusters(self._all_links(docs, nodes), nodes)
        grouped = nodes.select("node", "digest", "id", "copies").join(
            linked, "node", "left"
        )
        grouped = grouped.filter("copies > 1 OR n_links > 0").select(
            "digest",
            "copies",
            coalesce("leader.id", "id").alias("class_id"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        labeled = skew_aware_join(
            hashed.select("id", "digest"),
            materialize(grouped),
            "digest",
            "copies",
            "left",
        )
        return labeled.select(
            col("id").alias(self.id_column),
            coalesce("class_id", "id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per cluster, keeping a row with the smallest id and all its columns."""
        nodes = _build_nodes(self._sign(docs))
        duplicates = _assign_clusters(self._spanning_links(docs, nodes), nodes).filter(
            col("node") != col("leader.node")
        )
        digests_to_drop = nodes.join(duplicates, "node", "left_semi").select("digest")
        rows = docs.select(struct("*").alias("row"), _digest(self.text).alias("digest"))
        exact_deduped = first_per_group(
            rows, ["digest"], [col("row")[self.id_column].asc_nulls_last()]
        )
        return exact_deduped.join(digests_to_drop, "digest", "left_anti").select(
            "row.*"
        )

    @property
    def _max_uncrowded(self) -> int:
        return HOT_BUCKET_BLOCKS * self.block_nodes

    def _sign(self, docs: DataFrame) -> DataFrame:
        n, banding = self.n, self.banding

        def compute_signatures(texts: pa.Array) -> pa.Array:
            words = shingle_words(texts, n)
            bands = to_list_array(
                band_hashes(words, n, banding).ravel(),
                np.arange(len(texts) + 1) * banding.bands,
            )
            return pa.StructArray.from_arrays(
                [words.ngram_counts(n) + NODE_WEIGHT, bands], ["weight", "bands"]
            )

        signature = apply_text_udf(
            compute_signatures, "weight bigint, bands array<bigint>", self.text
        ).alias("signature")
        rows = docs.select(
            col(self.id_column).alias("id"),
            _digest(self.text).alias("digest"),
            signature,
        )
        return materialize(rows.select("id", "digest", "signature.*"))

    def _candidates(
        self, docs: DataFrame, nodes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the members of shared buckets and their texts, each in its own core. Other texts are not needed."""
        members = filter_shared_buckets(
            nodes.select("node", explode("bands").alias("bucket"))
        )
        texts = docs.select(
            _digest(self.text).alias("digest"), sanitize_utf8(self.text).alias("text")
        )
        texts = _filter_by_nodes(nodes, members).join(
            texts.dropDuplicates(["digest"]), "digest"
        )
        texts = materialize(texts.select("node", "copies", "bands", "text")).withColumn(
            "core", col("node")
        )

        limit = self._max_uncrowded
        hot_members = members.filter(col("size") > limit)
        other_members = members.filter(col("size") <= limit)
        if hot_members.isEmpty():
            return members, texts
        filtered = split_hot_buckets(
            hot_members,
            _filter_by_nodes(texts, hot_members),
            self.n,
            self.threshold,
            limit,
        )
        return (
            filter_shared_buckets(
                other_members.select("node", "bucket").union(filtered)
            ),
            texts,
        )

    def _links(self, texts: DataFrame, visits: DataFrame) -> DataFrame:
        tiles = repartition_across_cores(visits.join(texts, "node"), "tile").groupBy(
            "tile"
        )
        verify = partial(_verify_candidates, self.n, self.threshold)
        return materialize(
            tiles.applyInArrow(
                lambda tile: verify(tile), "node long, root long, n_links long"
            )
        )

    def _all_links(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Find all links, counting each once: in a core if both endpoints belong to it, otherwise in a tile."""
        members, texts = self._candidates(docs, nodes)
        hot_members = members.filter(col("size") > self._max_uncrowded)
        if hot_members.isEmpty():
            return self._links(
                texts, visit_tiles(group_into_blocks(members, nodes, self.block_nodes))
            )

        cores = find_cores(
            hot_members, nodes, texts, self.n, self.threshold, self.block_nodes
        )
        core_labels = cores.select("node", col("core").alias("crowd"))
        members = filter_shared_buckets(
            materialize(
                members.select("node", "bucket").join(core_labels, "node", "left")
            )
        )
        texts = (
            texts.join(core_labels, "node", "left")
            .withColumn("core", coalesce("crowd", "core"))
            .drop("crowd")
        )
        visits = visit_tiles(
            group_into_blocks(members, nodes, self.block_nodes), with_one="NOT in_crowd"
        )
        return self._links(texts, visits).unionByName(
            cores.withColumnRenamed("core", "root")
        )

    def _spanning_links(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Find a subset of links that yields the same clusters as the full set.

        A hot bucket is first compared with just one of its blocks, which connects nearly all of a group of similar
        texts at a cost linear in its size. Remaining pairs that fall within the resulting cluster are then skipped.
        """
        members, texts = self._candidates(docs, nodes)
        blocks = group_into_blocks(members, nodes, self.block_nodes)
        links = self._links(texts, visit_tiles(blocks, with_one="is_first"))
        pending = blocks.filter("NOT is_first").select(explode("nodes").alias("node"))
        if pending.isEmpty():
            return links

        # Pack the size into the bits above the leader's node id, so that a bucket's largest cluster is the one skipped.
        cluster_key = (
            shiftleft(floor(log2("class_nodes")), 57) + col("leader.node")
        ).alias("crowd")
        clusters = (
            _assign_clusters(links, nodes)
            .filter(col("class_nodes") > self.block_nodes)
            .select("node", cluster_key)
        )
        rest = materialize(
            _filter_by_nodes(members.select("node", "bucket"), pending).join(
                clusters, "node", "left"
            )
        )
        blocks = group_into_blocks(filter_shared_buckets(rest), nodes, self.block_nodes)
        return links.union(
            self._links(texts, visit_tiles(blocks, with_one="NOT in_crowd"))
        )
