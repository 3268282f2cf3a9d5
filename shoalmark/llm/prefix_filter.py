"""Prefix filtering to remove texts that share only boilerplate from hot buckets, without losing similar pairs.

A very common passage can put many dissimilar texts into one bucket. With n-grams sorted by ascending frequency, two
similar texts must share an n-gram in their *prefixes*, whose length is the number of n-grams allowed to differ plus one
(Bayardo, Ma and Srikant, 2007). A text with a rare prefix therefore finds all its matches through those few n-grams.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from shoalmark.llm.arrays import to_list_array, lengths_to_offsets
from shoalmark.llm.lookups import skew_aware_join
from shoalmark.llm.minhash import shingle_words
from shoalmark.llm.texts import apply_text_udf
from shoalmark.sources.scratch import materialize


def _find_shared_prefix_ngrams(texts: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return each node's prefix n-gram hashes that also occur in other nodes, with their node ``count``."""

    def hash_ngrams(batch: pa.Array) -> pa.Array:
        words = shingle_words(batch, n)
        return to_list_array(
            words.ngram_hashes(n).view("int64"),
            lengths_to_offsets(words.ngram_counts(n)),
        )

    ngram_sets = materialize(
        texts.select(
            "node",
            array_distinct(apply_text_udf(hash_ngrams, "array<bigint>", "text")).alias(
                "grams"
            ),
        )
    )
    ngrams = ngram_sets.select(
        "node", size("grams").alias("n_grams"), explode("grams").alias("gram")
    )
    shared_ngrams = skew_aware_join(
        ngrams,
        materialize(ngrams.groupBy("gram").count().filter("count > 1")),
        "gram",
        "count",
    )
    rarest_first = sort_array(collect_list(struct("count", "gram")))
    ranked_ngrams = shared_ngrams.groupBy("node", "n_grams").agg(
        rarest_first.alias("grams")
    )
    # N-grams unique to a node sort first, so they already count towards its prefix length.
    prefix_length = greatest(
        size("grams") - floor(threshold * col("n_grams")) + 1, lit(0)
    )
    return ranked_ngrams.select(
        "node", inline(F.slice("grams", 1, prefix_length.cast("int")))
    )


def split_hot_buckets(
    members: DataFrame, texts: DataFrame, n: int, threshold: float, max_nodes: int
) -> DataFrame:
    """Return new (``node``, ``bucket``) assignments for the members of hot buckets, given their ``texts``.

    Each prefix n-gram that occurs in at most ``max_nodes`` nodes becomes a small bucket. A node stays in its hot
    buckets only if its prefix also contains a more frequent n-gram, as in a large cluster of near-duplicates.
    """
    prefixes = materialize(_find_shared_prefix_ngrams(texts, n, threshold))
    is_rare = col("count") <= max_nodes
    retained_members = members.join(
        prefixes.filter(~is_rare).select("node").distinct(), "node", "left_semi"
    )
    return retained_members.select("node", "bucket").union(
        prefixes.filter(is_rare).select("node", "gram")
    )
