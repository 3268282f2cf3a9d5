"""Forecast a year of monthly sightings per series using robust Poisson regression on trend and seasonality."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from shoalmark.operators.series import MIN_MONTHS
from shoalmark.schemas import SERIES_KEY

HALF_LIFE_YEARS = 2.0
SPIKE_FACTOR = 3.0

_HARMONICS = np.arange(1, 7)
_ITERATIONS = 25

# Allow level shifts for the last year and the last three years, e.g. when a dataset starts or ends.
_STEP_MONTHS = np.array([-12, -36])

# Ridge penalties for the intercept, trend, level shifts, and the sine and cosine of each harmonic. They shrink a sparse
# series to an intercept and smooth seasonality, while a series with enough data can use every term.
_PENALTIES = np.concatenate(
    [[1e-3, 100.0], [100.0] * len(_STEP_MONTHS), np.tile(10.0 * _HARMONICS**3, 2)]
)


def _build_design_matrix(month_offsets: np.ndarray) -> np.ndarray:
    """Build the design matrix for month offsets relative to the first forecast month."""
    angles = np.outer(month_offsets, _HARMONICS) * (2 * np.pi / 12)
    steps = month_offsets[:, None] >= _STEP_MONTHS
    return np.column_stack(
        [
            np.ones(len(month_offsets)),
            month_offsets / 12,
            steps,
            np.sin(angles),
            np.cos(angles),
        ]
    )


def _clip_spikes(history: np.ndarray, factor: float) -> np.ndarray:
    """Cap each month at ``factor`` times the maximum of its neighbours and the 95th percentile of nonzero counts.

    A single bulk upload could otherwise skew the initial estimate so much that normal months are treated as outliers.
    Increases that last two months or more are preserved.
    """
    padded = np.pad(history, 1)
    nonzero_p95 = np.quantile(history[history > 0], 0.95, method="lower")
    return np.minimum(
        history, factor * np.maximum(np.maximum(padded[:-2], padded[2:]), nonzero_p95)
    )


def _forecast_next_year(history: np.ndarray) -> np.ndarray:
    """Forecast median counts for the 12 months after a gap-free history, downweighting older months and outliers."""
    month_offsets = np.arange(-len(history), 0)
    design = _build_design_matrix(month_offsets)
    recency = 0.5 ** (-month_offsets / (12 * HALF_LIFE_YEARS))
    log_range = (-10.0, np.log(2 * history.max()))
    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(np.average(history, weights=recency) + 0.01)
    for _ in range(_ITERATIONS):
        expected = np.exp(np.clip(design @ coefficients, *log_range))
        abs_residual = np.abs(history - expected) / np.sqrt(expected + 1)
        scale = max(
            1.0,
            1.25
            * np.average(
                np.minimum(abs_residual, np.quantile(abs_residual, 0.95)),
                weights=recency,
            ),
        )
        sample_weights = (
            recency / np.maximum(1.0, abs_residual / (1.345 * scale)) / scale**2
        )
        gradient = (
            design.T @ (sample_weights * (history - expected))
            - _PENALTIES * coefficients
        )
        hessian = (design.T * (sample_weights * expected)) @ design + np.diag(
            _PENALTIES
        )
        coefficients += np.clip(np.linalg.solve(hessian, gradient), -1.0, 1.0)
    # The median minimizes absolute error, and the Poisson median is approximately floor(mean + 1/3).
    return np.floor(
        np.exp(np.clip(_build_design_matrix(np.arange(12)) @ coefficients, *log_range))
        + 1 / 3
    )


def forecast_year(
    series: DataFrame,
    year: int,
    keys: Sequence[str] = SERIES_KEY,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Forecast each month of ``year`` from earlier data only, for series with at least two years of observed months.

    Each row has the ``forecast``, the ``actual_count`` and ``count_year_before`` as a seasonal naive baseline. Isolated
    spikes in the history are capped at ``spike_factor`` times the maximum of their neighbours and the 95th percentile
    of nonzero counts; pass infinity to disable capping.
    """
    forecast_schema = StructType.fromDDL(
        "month bigint, actual_count bigint, forecast double, count_year_before bigint"
    )

    def forecast_group(group: pa.Table) -> pa.Table:
        month_offsets = (
            (group["year"].to_numpy() - year) * 12 + group["month"].to_numpy() - 1
        )
        counts = np.zeros(12 - month_offsets.min(), dtype=np.int64)
        counts[month_offsets - month_offsets.min()] = group["sighting_count"].to_numpy()
        predicted = _forecast_next_year(_clip_spikes(counts[:-12], spike_factor))
        columns = (np.arange(1, 13), counts[-12:], predicted, counts[-24:-12])
        result = group.select(list(keys)).take([0] * 12)
        for name, values in zip(forecast_schema.names, columns):
            result = result.append_column(name, pa.array(values))
        return result

    n_history_months = count_if(col("year") < year).over(Window.partitionBy(*keys))
    candidates = series.filter(col("year") <= year).withColumn(
        "n_observed", n_history_months
    )
    grouped = candidates.filter(col("n_observed") >= MIN_MONTHS).groupBy(*keys)
    return grouped.applyInArrow(
        forecast_group, StructType([*series.select(*keys).schema, *forecast_schema])
    )


def forecast_metrics(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecasts and of the seasonal naive baseline."""
    return forecasts.agg(
        count_if(col("month") == 1).alias("n_series"),
        F.sum("actual_count").alias("actual_total"),
        F.sum(F.abs(col("forecast") - col("actual_count"))).alias("absolute_error"),
        F.sum(F.abs(col("count_year_before") - col("actual_count"))).alias(
            "naive_absolute_error"
        ),
    )
