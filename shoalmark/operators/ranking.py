"""Ranking, running totals and quantiles for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    floor,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from shoalmark.functions.columns import ColumnOrName
from shoalmark.operators.joins import join_null_safe
from shoalmark.sources.scratch import materialize


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row of each group.

    Spark also applies the ``row_number`` limit before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def _window_sums(
    by: Sequence[str], order_by: Sequence[ColumnOrName], sum_columns: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(*order_by)
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{column}_{suffix}": coalesce(F.sum(column).over(frame), lit(0))
        for column in sum_columns
        for suffix, frame in frames.items()
    }


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sum_columns: Sequence[str],
) -> DataFrame:
    """For each ``c`` in ``sum_columns``, add per-group sums ``c_before`` (preceding rows) and ``c_total`` (all rows).

    ``order_by`` must be unique within a group. A plain window would sort each group in a single task. Instead, rows
    are split into range partitions of similar size, each partition is summed independently, and groups that span
    partitions are offset by the sums from their other partitions. Only a partition's first and last group can span
    partitions, so the broadcast table has at most two rows per partition.
    """
    if not by:
        return with_running_totals(
            df.withColumn("_all", lit(0)), ["_all"], order_by, sum_columns
        ).drop("_all")

    # Range boundaries are sampled, so materialize to ensure both uses below see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*by, "_slice"]
    offset_exprs = _window_sums(by, ["_slice"], sum_columns)
    for column in sum_columns:
        offset_exprs[f"{column}_total"] -= col(column)
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(column).alias(column) for column in sum_columns))
        .select(
            *partition_keys,
            struct(
                *(offset.alias(name) for name, offset in offset_exprs.items())
            ).alias("_carried"),
        )
        .filter(exists(array("_carried.*"), lambda offset: offset != 0))
    )
    return (
        join_null_safe(
            partitioned.withColumns(
                _window_sums(partition_keys, order_by, sum_columns)
            ),
            broadcast(offsets),
            partition_keys,
            "left",
        )
        .withColumns(
            {
                name: col(name) + coalesce(f"_carried.{name}", lit(0))
                for name in offset_exprs
            }
        )
        .drop("_slice", "_carried")
    )


def with_row_numbers(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers within each group, without moving a whole group into a single task."""
    running_counts = with_running_totals(
        df.withColumn("_row", lit(1)), by, order_by, ["_row"]
    )
    return running_counts.select(
        *df.columns, (col("_row_before") + 1).alias(output_column)
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_column: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of the non-null values, with one row per group and one column per named level.

    Level ``p`` is the value at rank ``p * (n - 1)``, linearly interpolated for fractional ranks. Unlike
    ``percentile``, this never holds a group's values in memory.
    """
    counts = (
        df.filter(isnotnull(value_column))
        .groupBy(*by, value_column)
        .agg(count("*").alias("_n"))
    )
    running_counts = with_running_totals(counts, by, [value_column], ["_n"])

    def get_value_at(rank: Column) -> Column:
        return F.max(
            when(
                (col("_n_before") <= rank) & (rank < col("_n_before") + col("_n")),
                col(value_column),
            )
        )

    def compute_quantile(level: float) -> Column:
        rank = level * (col("_n_total") - 1)
        lower = get_value_at(floor(rank))
        upper = get_value_at(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return running_counts.groupBy(*by).agg(
        *(compute_quantile(level).alias(name) for name, level in levels.items())
    )
