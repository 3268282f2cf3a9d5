"""Tests for STL decomposition of a single series and residual-based anomaly detection."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoalmark.operators.anomalies import flag_residuals, score_months, summarize_series
from shoalmark.operators.decomposition import StlSettings, fit_stl
from tests import naive_stl
from tests.support import rows

SEASONAL_PATTERN = np.array([-9, -6, -2, 3, 8, 12, 10, 4, -1, -4, -7, -8], dtype=float)


def make_noisy_series(length: int, seed: int = 0) -> np.ndarray:
    return (
        50
        + 0.3 * np.arange(length)
        + np.resize(SEASONAL_PATTERN, length)
        + np.random.default_rng(seed).normal(size=length)
    )


def make_mart(spark, counts_by_species: dict, step: int = 1):
    data = [
        ("Indian Ocean", name, 2000 + i * step // 12, i * step % 12 + 1, int(count))
        for name, counts in counts_by_species.items()
        for i, count in enumerate(counts)
    ]
    schema = "ocean_basin string, scientific_name string, year long, month long, sighting_count long"
    return spark.createDataFrame(data[::-1], schema)


@pytest.mark.parametrize("length", [24, 25, 37, 120])
def test_stl_recovers_linear_trend_and_seasonality(length):
    expected_trend = 20 + 0.5 * np.arange(length)
    expected_seasonal = np.resize(SEASONAL_PATTERN, length)
    trend, seasonal = fit_stl(expected_trend + expected_seasonal, StlSettings())
    np.testing.assert_allclose(trend, expected_trend, atol=1e-9)
    np.testing.assert_allclose(seasonal, expected_seasonal, atol=1e-9)


def test_stl_recovers_seasonality_with_custom_period():
    expected_seasonal = np.resize([3.0, -1.0, -4.0, 2.0], 30)
    _, seasonal = fit_stl(
        7 + expected_seasonal, StlSettings(period=4, trend_span=9, low_pass_span=5)
    )
    np.testing.assert_allclose(seasonal, expected_seasonal, atol=1e-9)


@settings(max_examples=30, deadline=None, derandomize=True, database=None)
@given(st.integers(24, 130), st.integers(0, 10_000), st.booleans())
def test_stl_matches_reference_implementation(length, seed, robust):
    counts = np.random.default_rng(seed).negative_binomial(2, 0.1, length).astype(float)
    expected_trend, expected_seasonal, _ = naive_stl.stl(
        counts.tolist(), 15 if robust else 0
    )
    trend, seasonal = fit_stl(counts, StlSettings(), robust)
    np.testing.assert_allclose(trend, expected_trend, atol=1e-6)
    np.testing.assert_allclose(seasonal, expected_seasonal, atol=1e-6)


def test_stl_is_shift_and_scale_equivariant():
    values = make_noisy_series(96)
    trend, seasonal = fit_stl(values, StlSettings())
    transformed_trend, transformed_seasonal = fit_stl(3 * values + 100, StlSettings())
    np.testing.assert_allclose(transformed_trend, 3 * trend + 100, atol=1e-7)
    np.testing.assert_allclose(transformed_seasonal, 3 * seasonal, atol=1e-7)


def test_only_injected_anomaly_is_flagged(spark):
    counts = make_noisy_series(120)
    counts[59] += 100
    assert rows(
        score_months(make_mart(spark, {"a": counts})).filter("is_anomaly"), "month_no"
    ) == [(60,)]


def test_scoring_requires_species_name_and_24_observed_months_allowing_gaps(spark):
    mart_df = make_mart(
        spark,
        {
            "short": make_noisy_series(23),
            "enough": make_noisy_series(24),
            None: make_noisy_series(36),
        },
        step=3,
    )
    assert rows(summarize_series(score_months(mart_df))) == [
        ("Indian Ocean", "enough", 24, 0, 0.0, 0.0)
    ]


@pytest.mark.parametrize(
    ("residuals", "flagged"),
    [
        ([0, 0, 0, 0, 5], []),
        ([5, 0, 0, 0, 0], []),
        ([0, 0, 0, 0, 1, 5], [5]),
        ([9, 9, 9, 9, 8, 4], [4]),
    ],
)
def test_anomaly_threshold_is_exclusive_mean_centred_and_uses_population_stddev(
    spark, residuals, flagged
):
    components_df = spark.createDataFrame(
        [("s", float(value)) for value in residuals], "series string, residual double"
    )
    assert [
        row.residual
        for row in flag_residuals(components_df, ["series"])
        .filter("is_anomaly")
        .collect()
    ] == flagged
