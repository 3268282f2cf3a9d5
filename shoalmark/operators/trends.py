"""Trend estimation and level shift detection for monthly time series."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, min_by, struct, try_divide
from pyspark.sql.types import StructType

from shoalmark.functions.dates import month_start
from shoalmark.operators.series import fill_gaps, filter_by_min_history
from shoalmark.schemas import SERIES_KEY


def _slope_frequencies(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted per-year slopes of same-month pairs in a gap-filled series, and their frequencies."""
    slopes, frequencies = [], []
    for lag_years in range(1, (len(counts) - 1) // 12 + 1):
        diffs = counts[12 * lag_years :] - counts[: -12 * lag_years]
        unique_diffs, diff_counts = np.unique(diffs[diffs != 0], return_counts=True)
        slopes += [unique_diffs / lag_years, [0.0]]
        frequencies += [diff_counts, [len(diffs) - diff_counts.sum()]]
    order = np.argsort(np.concatenate(slopes))
    return np.concatenate(slopes)[order], np.concatenate(frequencies)[order]


def compute_seasonal_trends(
    series_df: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute the seasonal Kendall statistic and median slope for each series with at least 24 observed months.

    Each month is compared only with the same calendar month in other years (Hirsch, Slack and Smith, 1982), and
    missing months count as 0. Pairs are never materialized as rows: a task processes a series one yearly lag at a
    time and accumulates slope frequencies.
    """
    stats_schema = StructType.fromDDL(
        "n_pairs bigint, kendall_s bigint, slope_per_year double"
    )

    def compute_trend(group: pa.Table) -> pa.Table:
        months = group["year"].to_numpy() * 12 + group["month"].to_numpy()
        counts = np.zeros(np.ptp(months) + 1, dtype=np.int64)
        counts[months - months.min()] = group["sighting_count"].to_numpy()
        slopes, frequencies = _slope_frequencies(counts)
        n_pairs = frequencies.sum()
        median_indices = np.searchsorted(
            frequencies.cumsum(), [(n_pairs - 1) // 2, n_pairs // 2], side="right"
        )
        kendall_s = frequencies[slopes > 0].sum() - frequencies[slopes < 0].sum()
        result = group.select(list(keys)).slice(0, 1)
        for name, value in zip(
            stats_schema.names, (n_pairs, kendall_s, slopes[median_indices].mean())
        ):
            result = result.append_column(name, pa.array([value]))
        return result

    output_schema = StructType([*series_df.select(*keys).schema, *stats_schema])
    return (
        filter_by_min_history(series_df, keys)
        .groupBy(*keys)
        .applyInArrow(compute_trend, output_schema)
    )


def find_level_shifts(
    series_df: DataFrame, keys: Sequence[str] = SERIES_KEY, min_segment_months: int = 12
) -> DataFrame:
    """Find the change point in each series that minimizes the squared error of a two-segment constant fit.

    Each segment spans at least ``min_segment_months``. Missing months count as 0, and ties resolve to the earliest
    change point.
    """
    series_window = Window.partitionBy(*keys).orderBy("year", "month")
    # Integer arithmetic keeps the squared error exact, so perfect fits tie at exactly 0.
    count = col("sighting_count").cast("decimal(14, 0)")

    def window_sums(frame_end: int) -> list[Column]:
        frame = series_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return [
            F.count("*").over(frame),
            F.sum(count).over(frame),
            F.sum(count * count).over(frame),
        ]

    def fit(n: Column, total: Column, sum_squares: Column) -> Column:
        sse = try_divide((n * sum_squares - total * total).cast("double"), n)
        return struct(
            n.alias("n"),
            try_divide(total.cast("double"), n).alias("mean"),
            sse.alias("error"),
        )

    before = window_sums(-1)
    after = [
        total - prefix
        for total, prefix in zip(window_sums(Window.unboundedFollowing), before)
    ]
    candidates_df = (
        fill_gaps(filter_by_min_history(series_df, keys, 2 * min_segment_months), keys)
        .select(
            *keys,
            month_start().alias("shift_month"),
            fit(*before).alias("early"),
            fit(*after).alias("late")
        )
        .filter(least("early.n", "late.n") >= min_segment_months)
        .withColumn("error", col("early.error") + col("late.error"))
        .withColumn("least_error", F.min("error").over(Window.partitionBy(*keys)))
    )
    return (
        candidates_df.filter(col("error") <= col("least_error") * (1 + 1e-9))
        .groupBy(*keys)
        .agg(
            F.min("shift_month").alias("shift_month"),
            min_by("early.mean", "shift_month").alias("mean_before"),
            min_by("late.mean", "shift_month").alias("mean_after"),
        )
    )
