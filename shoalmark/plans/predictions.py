"""Queries that train a model on the warehouse table and apply it."""

from pyspark.sql import DataFrame, SparkSession

from shoalmark.jobs import training
from shoalmark.lake import Lake
from shoalmark.learning.plausibility import score_implausibility
from shoalmark.learning.suitability import map_suitability
from shoalmark.plans import inputs
from shoalmark.sources.tables import read_table


def sighting_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025, lake_dir: str | None = None
) -> DataFrame:
    """Forecast each series' monthly sightings for ``year`` from prior years and return them with the actuals."""
    series = inputs.series(spark, data_dir)
    return training.run_forecast(Lake.at(spark, lake_dir), series, year).drop(
        "count_year_before"
    )


def sst_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict each fact's temperature from location and date, to impute missing values and detect incorrect ones."""
    return training.train_temperature_model(
        Lake.at(spark, lake_dir), inputs.facts(spark, data_dir)
    )


def life_stage_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict a life stage for every fact, since the field is often missing."""
    return training.train_life_stage_model(
        Lake.at(spark, lake_dir), inputs.facts(spark, data_dir)
    )


def species_mix_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict per-species probabilities for each recent fact from its location, season and sea conditions."""
    return training.train_species_mix_model(
        Lake.at(spark, lake_dir), inputs.facts(spark, data_dir)
    )


def habitat_clusters(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cluster sightings into six habitat types by temperature, salinity and depth."""
    occurrences = read_table(spark, data_dir, "occurrences")
    return training.train_habitat_clusters(Lake.at(spark, lake_dir), occurrences).drop(
        "squared_distance"
    )


def habitat_suitability_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score habitat suitability per species, surveyed one-degree cell and calendar month, corrected for effort."""
    return map_suitability(inputs.facts(spark, data_dir))


def implausible_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facts by how unusual their location, season, depth and sea conditions are, and give the main reason."""
    return score_implausibility(inputs.facts(spark, data_dir))
