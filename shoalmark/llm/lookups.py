"""Join rows to per-group lookup tables when group sizes may be heavily skewed."""

from pyspark.sql import DataFrame

from shoalmark.operators.joins import join_skewed

HOT_GROUP_ROWS = 128
MAX_FULL_BROADCAST_BYTES = 1 << 20


def skew_aware_join(
    df: DataFrame, groups: DataFrame, join_key: str, size_col: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized table with one row per group. Rows in the largest groups are never shuffled."""
    return join_skewed(
        df, groups, [join_key], size_col, how, HOT_GROUP_ROWS, MAX_FULL_BROADCAST_BYTES
    )
