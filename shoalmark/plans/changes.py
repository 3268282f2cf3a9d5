"""Queries that track changes to records and counts between snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoalmark.jobs import incremental, silver
from shoalmark.lake import Lake
from shoalmark.operators import snapshots
from shoalmark.operators.joins import join_null_safe
from shoalmark.operators.merging import mart_from_totals
from shoalmark.plans import inputs
from shoalmark.schemas import MART_KEY
from shoalmark.sources.tables import read_table


def occurrence_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the latest raw record per ID into the warehouse table and return it with each row's merge action."""
    table = incremental.merged_table(Lake.at(spark, lake_dir))
    incremental.initialize_table(table, read_table(spark, data_dir, "occurrences"))
    incremental.merge_records(
        table, inputs.raw_records(spark, data_dir), latest="ingest_date"
    )
    return incremental.read_merged(table)


def mart_incremental_update(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the mart, upsert the raw records and update only the affected groups; return old and new counts."""
    lake = Lake.at(spark, lake_dir)
    table = incremental.merged_table(lake)
    mart = incremental.mart_totals_table(lake)
    incremental.initialize_table(table, read_table(spark, data_dir, "occurrences"))
    incremental.update_mart(mart, table)
    previous_df = mart.read().select(
        *MART_KEY, col("sighting_count").alias("previous_count")
    )
    replaced = incremental.merge_records(
        table, inputs.raw_records(spark, data_dir), latest="ingest_date"
    )
    incremental.update_mart(mart, table, replaced)
    return join_null_safe(
        mart_from_totals(mart.read()), previous_df, MART_KEY, "left"
    ).fillna(0, ["previous_count"])


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, removed or changed between consecutive snapshots of each species."""
    return snapshots.diff_snapshots(inputs.raw_records(spark, data_dir))


def occurrence_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of every record, from which any snapshot can be reconstructed."""
    return silver.update_history(
        Lake.at(spark, lake_dir), inputs.raw_records(spark, data_dir)
    ).read()


def mart_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly counts restated in each snapshot due to late-arriving, updated or deleted records."""
    return snapshots.find_count_revisions(inputs.raw_records(spark, data_dir))
