"""Pairwise intersection sizes between owners' item sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from shoalmark.operators.joins import join_skewed, repartition_across_cores
from shoalmark.sources.scratch import materialize

BLOCK_SIZE = 128


def count_shared_items(
    owner_items: DataFrame,
    item_keys: Sequence[str],
    owner_column: str,
    by: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``n_shared`` for each pair ``owner_a`` < ``owner_b`` with an item in common, per ``by`` group.

    ``owner_items`` must be materialized and have one row per item and owner. No self-join is used: single-owner
    items are dropped, and items with the same owners are aggregated into one row with a count, so a pair is emitted
    once per distinct owner set rather than once per item. To limit skew, large owner sets are split into blocks of
    about ``block_size``, and each pair of blocks is processed independently.
    """
    keys = [*by, *item_keys]
    shared_items = materialize(
        owner_items.groupBy(*keys)
        .agg(count("*").alias("n_owners"))
        .filter(col("n_owners") > 1)
    )
    n_blocks = ceil(col("n_owners") / block_size)
    block_assignments = (
        join_skewed(owner_items, shared_items, keys, "n_owners")
        .withColumn("block", pmod(xxhash64(owner_column), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
    )

    def collect_owners(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col(owner_column))))

    block = col("block")
    partner_block = col("partner")
    block_pairs = block_assignments.groupBy(
        *keys, least(block, partner_block), greatest(block, partner_block)
    ).agg(
        collect_owners(block <= partner_block).alias("firsts"),
        collect_owners(block >= partner_block).alias("seconds"),
    )
    item_counts = block_pairs.groupBy(*by, "firsts", "seconds").agg(
        count("*").alias("n_items")
    )
    return (
        repartition_across_cores(item_counts, "firsts", "seconds")
        .withColumn("same_block", col("firsts") == col("seconds"))
        .withColumn("first", explode("firsts"))
        .withColumn("second", explode("seconds"))
        .filter(~col("same_block") | (col("first") < col("second")))
        .groupBy(
            *by,
            least("first", "second").alias("owner_a"),
            greatest("first", "second").alias("owner_b"),
        )
        .agg(F.sum("n_items").alias("n_shared"))
    )


def join_owner_attributes(pairs: DataFrame, owner_attributes: DataFrame) -> DataFrame:
    """Join ``owner_attributes``, keyed by its first column, to both owners of each pair, suffixed ``_a`` and ``_b``."""
    for side in ("a", "b"):
        suffixed_names = [
            f"{name}_{side}" for name in ("owner", *owner_attributes.columns[1:])
        ]
        pairs = pairs.join(owner_attributes.toDF(*suffixed_names), f"owner_{side}")
    return pairs
