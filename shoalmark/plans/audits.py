"""Data quality and duplicate detection queries on the warehouse table."""

from pyspark.sql import DataFrame, SparkSession

from shoalmark.operators import audits, duplicates
from shoalmark.plans import inputs
from shoalmark.sources.tables import read_table
from shoalmark.sources.taxa import species_keys


def dataset_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable records and missing or invalid values for each source dataset."""
    return audits.score_datasets(read_table(spark, data_dir, "occurrences"))


def event_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event date into a date range, including timestamps, ranges and partial dates excluded from facts."""
    return audits.recover_dates(read_table(spark, data_dir, "occurrences"))


def id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs and classify their rows as identical, conflicting or cross-species."""
    return audits.find_id_conflicts(read_table(spark, data_dir, "occurrences"))


def species_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spelling variants that split a species' time series, and names that belong to another species."""
    known_species = species_keys(read_table(spark, data_dir, "taxa"))
    return audits.audit_names(read_table(spark, data_dir, "occurrences"), known_species)


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature, salinity and depth outliers per species and basin using the interquartile range."""
    return audits.find_outliers(inputs.facts(spark, data_dir))


def cross_dataset_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facts across datasets, keeping the dataset with the most records for each event."""
    return duplicates.deduplicate_across_datasets(inputs.facts(spark, data_dir))


def dataset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events shared by each pair of datasets to identify mirrored or republished data."""
    return duplicates.measure_overlap(inputs.facts(spark, data_dir))


def similar_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dataset pairs covering nearly the same species, locations and months, regardless of coordinate precision."""
    return duplicates.find_similar_datasets(inputs.facts(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate sightings from different datasets, matching on the same day and within 1 km."""
    return duplicates.cluster_near_duplicates(inputs.facts(spark, data_dir))


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for coordinates that likely have swapped axes, a flipped sign or a 0-360 longitude."""
    return audits.suggest_position_repairs(read_table(spark, data_dir, "occurrences"))
