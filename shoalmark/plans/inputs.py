"""Shared base views over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from shoalmark.functions.geo import has_valid_coordinates
from shoalmark.operators.cleaning import standardize_columns
from shoalmark.operators.explore import label_sightings
from shoalmark.operators.models import facts_of, to_monthly_mart
from shoalmark.operators.series import select_series
from shoalmark.sources.tables import read_table


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw snapshots with columns renamed to match the silver schema."""
    return standardize_columns(read_table(spark, data_dir, "bronze_records"))


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled occurrences with a finite latitude and longitude, without validating ranges or dates."""
    return label_sightings(read_table(spark, data_dir, "occurrences"))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occurrences with in-range coordinates, with or without an event date."""
    return read_table(spark, data_dir, "occurrences").filter(has_valid_coordinates())


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occurrences with in-range coordinates and a ``yyyy-M-d`` date, enriched with their ocean basin."""
    return facts_of(read_table(spark, data_dir, "occurrences"))


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the facts into the monthly mart."""
    return to_monthly_mart(facts(spark, data_dir))


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts per basin and non-null scientific name."""
    return select_series(mart(spark, data_dir))
