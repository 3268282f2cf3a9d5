"""Robust seasonal-trend decomposition (STL) of many series in parallel.

Implements Cleveland, Cleveland, McRae and Terpenning, "STL: A Seasonal-Trend Decomposition Procedure Based on
Loess", Journal of Official Statistics 6(1), 1990. Spark aggregates the facts to monthly counts and distributes the
series across tasks. Each series has at most one row per month, so it is small enough to smooth with NumPy.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# A median absolute residual below this is rounding error and must not be used to compute robustness weights.
PERFECT_FIT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class StlSettings:
    """STL parameters: the seasonal period, the three smoothing spans (which must be odd) and the iteration counts."""

    period: int = 12
    seasonal_span: int = 7
    trend_span: int = 23
    low_pass_span: int = 13
    inner_passes: int = 2
    reweightings: int = 15

    @property
    def min_months(self) -> int:
        """The minimum series length for decomposition: two full periods."""
        return 2 * self.period


def _kernel_weights(
    distance: np.ndarray, bandwidth: np.ndarray | float, power: int
) -> np.ndarray:
    """Compute bisquare (power 2) or tricube (power 3) weights, set to 1 near zero distance and 0 near the bandwidth."""
    weight = (1 - (np.minimum(distance, bandwidth) / bandwidth) ** power) ** power
    return np.where(
        distance <= 0.001 * bandwidth,
        1.0,
        np.where(distance <= 0.999 * bandwidth, weight, 0.0),
    )


class _Loess:
    """Local linear (LOESS) smoother for ``length`` values, split into ``stride`` interleaved subseries.

    The fit is extrapolated by ``margin`` positions at each end of the series.
    """

    def __init__(self, length: int, span: int, stride: int = 1, margin: int = 0):
        position, phase = np.divmod(
            np.arange(-margin, length + margin)[:, None], stride
        )
        subseries_length = (length - phase + stride - 1) // stride
        window_start = np.clip(
            position - span // 2, 0, np.maximum(subseries_length - span, 0)
        )
        window_positions = window_start + np.arange(span)
        neighbours = np.minimum(window_positions, subseries_length - 1)
        self.index = neighbours * stride + phase
        self.offset = (neighbours - position).astype(float)
        bandwidth = (
            np.abs(self.offset).max(axis=1, keepdims=True)
            + np.maximum(span - subseries_length, 0) // 2
        )
        self.nearness = _kernel_weights(np.abs(self.offset), bandwidth, 3) * (
            window_positions < subseries_length
        )
        self.min_spread = 0.001 * (subseries_length - 1)

    def weighted(
        self, robustness_weights: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a smoothing function for the given weights. It yields NaN where all neighbours have zero weight."""
        weight = self.nearness * robustness_weights[self.index]
        with np.errstate(divide="ignore", invalid="ignore"):
            weight /= weight.sum(axis=1, keepdims=True)
            mean_offset = (weight * self.offset).sum(axis=1, keepdims=True)
            variance = (weight * (self.offset - mean_offset) ** 2).sum(
                axis=1, keepdims=True
            )
            slope_factor = np.where(
                np.sqrt(variance) > self.min_spread, -mean_offset / variance, 0.0
            )
        weight *= 1 + slope_factor * (self.offset - mean_offset)
        return lambda values: (weight * values[self.index]).sum(axis=1)


def _fill_nan(fitted: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(fitted), fallback, fitted)


def fit_stl(
    values: np.ndarray, settings: StlSettings, robust: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components of a series that spans at least two periods."""
    length, period = len(values), settings.period
    robustness_weights = np.ones(length)
    trend = np.zeros(length)
    cycle_loess = _Loess(length, settings.seasonal_span, stride=period, margin=period)
    trend_loess = _Loess(length, settings.trend_span)
    smooth_level = _Loess(length, settings.low_pass_span).weighted(robustness_weights)
    low_pass = np.convolve(
        np.convolve(np.ones(period), np.ones(period)), np.ones(3)
    ) / (3 * period**2)

    for _ in range(1 + (settings.reweightings if robust else 0)):
        smooth_cycles = cycle_loess.weighted(robustness_weights)
        smooth_trend = trend_loess.weighted(robustness_weights)
        for _ in range(settings.inner_passes):
            fitted = smooth_cycles(values - trend)
            cycle = _fill_nan(fitted[period:-period], values - trend)
            before = _fill_nan(fitted[:period], cycle[:period])
            after = _fill_nan(fitted[-period:], cycle[-period:])
            seasonal = cycle - smooth_level(
                np.convolve(np.concatenate([before, cycle, after]), low_pass, "valid")
            )
            trend = _fill_nan(smooth_trend(values - seasonal), values - seasonal)
        abs_residuals = np.abs(values - trend - seasonal)
        median_abs_residual = np.median(abs_residuals)
        if median_abs_residual < PERFECT_FIT_TOLERANCE:
            break
        robustness_weights = _kernel_weights(abs_residuals, 6 * median_abs_residual, 2)
    return trend, seasonal


def decompose(
    series: DataFrame,
    keys: Sequence[str],
    settings: StlSettings = StlSettings(),
    robust: Column | bool = True,
) -> DataFrame:
    """Decompose each ``sighting_count`` series, adding ``month_no``, ``trend``, ``seasonal`` and ``residual``.

    Rows are treated as consecutive months, so an unfilled gap shifts the seasonal phase.
    ``robust`` controls, per series, whether outliers are downweighted.
    """
    stl_schema = StructType.fromDDL(
        "month_no bigint, trend double, seasonal double, residual double"
    )

    def decompose_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("year", "ascending"), ("month", "ascending")])
        counts = table["sighting_count"].to_numpy().astype(float)
        trend, seasonal = fit_stl(counts, settings, table["_robust"][0].as_py())
        stl_columns = (
            np.arange(1, len(counts) + 1),
            trend,
            seasonal,
            counts - trend - seasonal,
        )
        for name, values in zip(stl_schema.names, stl_columns):
            table = table.append_column(name, pa.array(values))
        return table.drop_columns("_robust")

    grouped = series.withColumn("_robust", lit(robust)).groupBy(*keys)
    return grouped.applyInArrow(
        decompose_group, StructType([*series.schema, *stl_schema])
    )
