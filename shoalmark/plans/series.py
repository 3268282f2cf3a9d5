"""Queries that describe the monthly series: coverage, seasonality, trends and level shifts."""

from pyspark.sql import DataFrame, SparkSession

from shoalmark.operators import series, trends
from shoalmark.plans import inputs


def eligible_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' date range and gaps, and whether it has enough history to be scored."""
    return series.describe_coverage(inputs.series(spark, data_dir))


def calendar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap-filled series with its prior-year count and rolling 12-month sum."""
    return series.year_on_year(inputs.series(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sightings and temperature by species, basin and calendar month, and flag the peak month."""
    return series.profile_seasons(inputs.facts(spark, data_dir))


def sighting_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' long-term trend with a method that is robust to seasonality and outliers."""
    return trends.compute_seasonal_trends(inputs.series(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month of each series' strongest level shift, such as when a monitoring programme starts or ends."""
    return trends.find_level_shifts(inputs.series(spark, data_dir))


def sst_count_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly sighting counts with sea surface temperature at lags of zero to three months."""
    return series.correlate_with_temperature(inputs.facts(spark, data_dir))


def season_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season's centre day per species, basin and year, and its offset from the all-years centre."""
    return series.compute_season_timing(inputs.facts(spark, data_dir))


def detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute effort-corrected monthly rates: the fraction of a basin's dataset-days on which each species was seen."""
    return series.compute_detection_rates(inputs.facts(spark, data_dir))
