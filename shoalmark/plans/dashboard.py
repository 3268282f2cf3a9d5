"""Dashboard queries. Filters are lists of common names and life stages; None selects all values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoalmark.jobs.dashboard import refresh_dashboard
from shoalmark.lake import Lake
from shoalmark.operators import explore, grids
from shoalmark.plans import inputs
from shoalmark.sources.tables import read_table

FilterSelection = Sequence[str] | None


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    common_names: FilterSelection = None,
    life_stages: FilterSelection = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Write all dashboard feeds and return the headline KPIs."""
    occurrences_df = read_table(spark, data_dir, "occurrences")
    return refresh_dashboard(
        Lake.at(spark, lake_dir), occurrences_df, common_names, life_stages
    )["headline_figures"]


def filtered_sightings(
    spark: SparkSession,
    data_dir: str,
    common_names: FilterSelection = ("Leatherback", "Green Turtle", "Other"),
    life_stages: FilterSelection = ("adult", "juvenile", "Unknown"),
) -> DataFrame:
    """Return the sightings that match the filters, labelled with their common name and life stage."""
    return explore.select_facets(
        inputs.sightings(spark, data_dir), common_names, life_stages
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's life stage filter options in display order."""
    return explore.life_stage_choices(inputs.sightings(spark, data_dir))


def life_stage_counts(
    spark: SparkSession,
    data_dir: str,
    common_names: FilterSelection = None,
    life_stages: FilterSelection = None,
) -> DataFrame:
    """Count the filtered sightings by life stage, most frequent first."""
    return explore.count_life_stages(
        filtered_sightings(spark, data_dir, common_names, life_stages)
    )


def measure_histograms(
    spark: SparkSession,
    data_dir: str,
    common_names: FilterSelection = None,
    life_stages: FilterSelection = None,
) -> DataFrame:
    """Compute 40-bin temperature and depth histograms for the filtered sightings."""
    return explore.histograms(
        filtered_sightings(spark, data_dir, common_names, life_stages)
    )


def map_points(
    spark: SparkSession,
    data_dir: str,
    common_names: FilterSelection = None,
    life_stages: FilterSelection = None,
) -> DataFrame:
    """Return the coordinates of the filtered sightings."""
    return explore.positions(
        filtered_sightings(spark, data_dir, common_names, life_stages)
    )


def sst_depth_pairs(
    spark: SparkSession,
    data_dir: str,
    common_names: FilterSelection = None,
    life_stages: FilterSelection = None,
) -> DataFrame:
    """Return temperature and depth pairs with their common names for the scatter plot."""
    return explore.temperature_depth_pairs(
        filtered_sightings(spark, data_dir, common_names, life_stages)
    )


def basin_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's monthly counts in chronological order for the sightings-by-basin chart."""
    return explore.timeline(inputs.mart(spark, data_dir))


def facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate the KPIs as a cube over common name and life stage, including the grand total."""
    return explore.build_kpi_cube(inputs.sightings(spark, data_dir))


def map_grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings per grid cell at five zoom levels, for maps with too many points to render."""
    return grids.build_grid_pyramid(inputs.points(spark, data_dir))


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted stratified sample of points that keeps rare species and sparse areas visible."""
    return grids.stratified_sample(inputs.points(spark, data_dir))
