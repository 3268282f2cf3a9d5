"""Approximate queries that trade some accuracy for a single low-cost pass over the data."""

from pyspark.sql import DataFrame, SparkSession

from shoalmark.lake import RANGE_SKETCHES, Lake
from shoalmark.operators import sketches
from shoalmark.plans import inputs


def approx_distinct_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of IDs, datasets and locations, per common name and overall."""
    return sketches.estimate_distincts(inputs.sightings(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, salinity and depth quantiles per species and basin."""
    return sketches.estimate_quantiles(inputs.facts(spark, data_dir))


def approx_range_growth(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store a compact sketch per species and month, then estimate yearly and cumulative counts of occupied cells."""
    sketches_df = sketches.sketch_monthly_cells(inputs.facts(spark, data_dir))
    return sketches.estimate_range_growth(
        Lake.at(spark, lake_dir).store(sketches_df, RANGE_SKETCHES)
    )


def frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinate pairs with over 0.2% of all sightings, such as fixed stations and placeholder coordinates."""
    return sketches.find_frequent_places(inputs.sightings(spark, data_dir))
