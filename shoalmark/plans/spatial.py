"""Queries on the spatial distribution of sightings."""

from pyspark.sql import DataFrame, SparkSession

from shoalmark.operators import areas, grids, neighbourhoods
from shoalmark.operators.models import to_monthly_mart
from shoalmark.plans import inputs
from shoalmark.sources.tables import read_table


def custom_basin_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart for each user-defined rule set of basin bounding boxes."""
    facts = areas.assign_basins(
        inputs.facts(spark, data_dir), read_table(spark, data_dir, "basin_rules")
    )
    return to_monthly_mart(facts, by=["rule_set"])


def outline_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sighting, species and dataset counts and the mean temperature within each basin polygon."""
    return areas.summarize_polygons(
        inputs.points(spark, data_dir), read_table(spark, data_dir, "basin_outlines")
    )


def range_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latitude range and number of occupied cells per species, basin and year."""
    return grids.compute_yearly_ranges(inputs.facts(spark, data_dir))


def core_habitat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each species' half-degree cells by density and label those covering 50% and 95% of its sightings."""
    return grids.rank_habitat_cells(inputs.points(spark, data_dir))


def species_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of species occurs in the same one-degree cell and month, per year."""
    return grids.measure_cooccurrence(inputs.facts(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of high-density quarter-degree cells for each species."""
    return grids.find_hotspots(inputs.points(spark, data_dir))


def isolated_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations over 100 km from any other of their species, often due to swapped or sign-flipped coordinates."""
    return neighbourhoods.find_isolated_places(inputs.points(spark, data_dir))


def nearest_sst_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing temperature from the nearest measured fact within 50 km in the same month."""
    return neighbourhoods.impute_temperatures(inputs.facts(spark, data_dir))


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into density-connected clusters per species and year, labelling the rest as noise."""
    return neighbourhoods.cluster_by_density(inputs.facts(spark, data_dir))
