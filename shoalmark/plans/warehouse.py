"""Queries on the warehouse table, its models and the weekly run that builds them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shoalmark.jobs import silver, warehouse, weekly
from shoalmark.lake import SPECIES_FOLDERS, SUMMARY, Lake
from shoalmark.operators import models
from shoalmark.operators.quality import check_facts_and_derived_mart
from shoalmark.operators.series import select_series
from shoalmark.plans import inputs
from shoalmark.schemas import SERIES_KEY
from shoalmark.sources.run_log import resolve_run_id
from shoalmark.sources.summary_csv import read_summary
from shoalmark.sources.tables import read_by_species, read_table, write_by_species
from shoalmark.sources.taxa import species_keys


def weekly_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from API pages to the anomaly report; return each series' totals and scores, if any."""
    lake = Lake.at(spark, lake_dir)
    weekly.run_weekly_refresh(spark, data_dir, lake.root, table=lake.table)
    totals = (
        select_series(warehouse.read_mart(lake))
        .groupBy(*SERIES_KEY)
        .agg(F.sum("sighting_count").alias("n_sightings"), count("*").alias("n_months"))
    )
    return totals.join(
        read_summary(spark, lake.path(SUMMARY)).drop("n_months"), SERIES_KEY, "left"
    )


def weekly_refresh_resume(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stop a weekly run after the landing step, resume it with the same run id, and return the published mart."""
    lake = Lake.at(spark, lake_dir)
    run_id = resolve_run_id()
    weekly.run_weekly_refresh(
        spark, data_dir, lake.root, run_id, until="land", table=lake.table
    )
    weekly.run_weekly_refresh(spark, data_dir, lake.root, run_id, table=lake.table)
    return warehouse.read_mart(lake)


def outage_safe_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weekly schedule in a new lake; an API failure aborts a run and preserves the last good results."""
    return weekly.replay_schedule(Lake.at(spark, None), data_dir)


def lasting_model_views(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the models once as persistent views, replay weekly loads, and count rows visible to other sessions."""
    lake = Lake.at(spark, lake_dir)
    return warehouse.replay_loads(
        lake, silver.refresh_snapshots(lake, inputs.raw_records(spark, data_dir))
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write occurrences partitioned by species, load the species in ``taxa`` into one table, and return its counts."""
    lake = Lake.at(spark, lake_dir)
    taxa = read_table(spark, data_dir, "taxa")
    write_by_species(
        read_table(spark, data_dir, "occurrences"), lake.path(SPECIES_FOLDERS)
    )
    loaded = warehouse.load_warehouse(
        lake, read_by_species(spark, lake.path(SPECIES_FOLDERS)), species_keys(taxa)
    )
    return warehouse.describe_load(loaded, taxa)


def warehouse_repair(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate the warehouse table to one valid row per species and id, reporting the number of copies found."""
    return warehouse.repair_warehouse(
        Lake.at(spark, lake_dir), read_table(spark, data_dir, "occurrences")
    )


def staging_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging model: records with coordinates, with the event date parsed if it is a plain date."""
    return models.to_staging(read_table(spark, data_dir, "occurrences")).select(
        *models.STAGING_COLUMNS
    )


def sighting_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact model: records with a date and valid coordinates, each assigned to an ocean basin."""
    return inputs.facts(spark, data_dir).select(*models.STAGING_COLUMNS, "ocean_basin")


def monthly_basin_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three models as views; return the mart of monthly sightings and conditions per basin and name."""
    return warehouse.publish_temp_models(read_table(spark, data_dir, "occurrences"))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven data quality checks that gate scoring. ``jobs.warehouse.enforce_quality`` acts on the results."""
    return check_facts_and_derived_mart(inputs.facts(spark, data_dir))


def mart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sightings, datasets and mean conditions by basin, species and year, with subtotals and a grand total."""
    return models.roll_up(inputs.facts(spark, data_dir))


def recovered_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's counts, including records whose date is a timestamp, a range within a month or a month."""
    return models.count_with_recovered_dates(read_table(spark, data_dir, "occurrences"))
