"""Join strategies for large lookup tables and skewed keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    getbit,
    lit,
    octet_length,
    shiftright,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from shoalmark.functions.columns import all_of, prevent_inlining

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000

# Each Bloom filter block is a row of four 64-bit words. This limit keeps the filter small enough to broadcast.
MAX_FILTER_BLOCKS = 2**19
# The false positive rate is about 0.3% at the target load and over 50% at the maximum load.
_TARGET_KEYS_PER_BLOCK = 16
_MAX_KEYS_PER_BLOCK = 128


def _estimate_total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that estimates the in-memory size of ``rows``. Nested values are sized by their JSON length."""
    row_bytes = lit(8 * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += coalesce(octet_length(to_json(field.name)), lit(0))
    return coalesce(F.sum(row_bytes), lit(0))


def size_metrics(rows: DataFrame) -> list[Column]:
    """Return the ``n_rows`` and ``n_bytes`` aggregates. Observing them during a write avoids an extra scan."""
    return [count("*").alias("n_rows"), _estimate_total_bytes(rows).alias("n_bytes")]


class SizedLookup(NamedTuple):
    """A lookup table with the size metrics used to choose a join strategy."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return self.n_bytes <= MAX_BROADCAST_BYTES


def measured(lookup: DataFrame, figures: Mapping | None = None) -> SizedLookup:
    """Wrap a lookup with its ``size_metrics``. The lookup is evaluated only if ``figures`` does not supply them."""
    figures = figures or lookup.agg(*size_metrics(lookup)).first()
    return SizedLookup(lookup, figures["n_rows"], figures["n_bytes"])


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup fits in ``max_bytes``; otherwise return it unchanged for a shuffle join.

    Estimating the size evaluates the lookup, so materialize it first if it is expensive to compute.
    """
    (n_bytes,) = lookup.agg(_estimate_total_bytes(lookup)).first()
    return broadcast(lookup) if n_bytes <= max_bytes else lookup


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a small but compute-intensive DataFrame by ``keys`` so that it uses all cores.

    Spark sizes tasks by bytes and would coalesce the data into one partition; an explicit count prevents that.
    """
    spark = rows.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(n_partitions, *keys)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _bloom_filter_position(
    key_hash: Column, n_blocks: int
) -> tuple[Column, dict[str, Column]]:
    """Return a key's block index and its bit position in each word of the block. ``n_blocks`` must be a power of two."""
    bits = {
        f"_word_{word}": shiftright(key_hash, 40 + 6 * word).bitwiseAND(63).cast("int")
        for word in range(4)
    }
    return key_hash.bitwiseAND(n_blocks - 1), bits


def _split_by_bloom_filter(
    rows: DataFrame, lookup_keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a broadcast Bloom filter of ``lookup_keys``."""
    keys = lookup_keys.columns
    n_blocks = min(
        2 ** (n_keys // _TARGET_KEYS_PER_BLOCK).bit_length(), MAX_FILTER_BLOCKS
    )
    # Cast to the probe side's types, because equal values of different types can hash differently.
    lookup_hash = xxhash64(
        *(col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    block, bits = _bloom_filter_position(lookup_hash, n_blocks)
    one = lit(1).cast("long")
    words = [
        bit_or(call_function("shiftleft", one, bit)).alias(word)
        for word, bit in bits.items()
    ]
    bloom_filter = lookup_keys.groupBy(block.alias("_block")).agg(*words)

    block, bits = _bloom_filter_position(col("_hash"), n_blocks)
    probed = rows.withColumn("_hash", xxhash64(*keys)).join(
        broadcast(bloom_filter), block == col("_block"), "left"
    )
    may_match = all_of(getbit(word, bit).eqNullSafe(1) for word, bit in bits.items())
    return probed.filter(may_match).select(*rows.columns), probed.filter(
        ~may_match
    ).select(*rows.columns)


def can_share_bloom_filter(*lookups: SizedLookup) -> bool:
    """Return whether a single Bloom filter for all the lookups would keep the false positive rate under 3%."""
    return (
        sum(lookup.n_rows for lookup in lookups)
        <= 2 * _TARGET_KEYS_PER_BLOCK * MAX_FILTER_BLOCKS
    )


def join_with_bloom_filter(
    rows: DataFrame,
    lookup: DataFrame | SizedLookup,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe ``inner``, ``left``, ``left_semi`` or ``left_anti`` join that avoids shuffling unmatched rows.

    A small lookup is broadcast. For a large one, a size-bounded Bloom filter is broadcast instead, and only rows that
    pass it go through the exact join. The filter is skipped if the keys would saturate it. The lookup is evaluated up
    to twice, plus once more unless it is a ``SizedLookup``, so materialize it first if it is expensive to compute.
    """
    lookup, n_keys, n_bytes = (
        lookup if isinstance(lookup, SizedLookup) else measured(lookup)
    )
    if n_bytes <= MAX_BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(lookup), keys, how)
    if n_keys > _MAX_KEYS_PER_BLOCK * MAX_FILTER_BLOCKS:
        return join_null_safe(rows, lookup, keys, how)
    candidates, unmatched = _split_by_bloom_filter(rows, lookup.select(*keys), n_keys)
    # Stop the optimizer from pushing a semi or anti join below the Bloom filter, which would shuffle every row.
    candidates = candidates.withColumn(keys[0], prevent_inlining(col(keys[0])))
    joined = join_null_safe(candidates, lookup, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_count_col: str,
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner- or left-join to a materialized lookup with one row per key, without shuffling the rows of hot keys.

    A small lookup is broadcast. For a large one, only the hottest keys according to its ``row_count_col`` column are
    broadcast, up to ``MAX_HOT_KEYS``. All other keys go through a regular join.
    """
    keys = list(keys)
    n_bytes, n_hot_keys = lookup.agg(
        _estimate_total_bytes(lookup), count_if(col(row_count_col) >= hot_key_rows)
    ).first()
    if n_bytes <= max_bytes:
        return rows.join(broadcast(lookup), keys, how)
    if not n_hot_keys:
        return rows.join(lookup, keys, how)
    hot_lookup = lookup.orderBy(desc(row_count_col), *keys).limit(
        min(n_hot_keys, MAX_HOT_KEYS)
    )
    non_skewed = rows.join(broadcast(hot_lookup.select(*keys)), keys, "left_anti").join(
        lookup, keys, how
    )
    return non_skewed.unionByName(rows.join(broadcast(hot_lookup), keys))
