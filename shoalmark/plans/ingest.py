"""Queries for API fetches, bronze ingestion and silver cleaning."""

from pyspark.sql import DataFrame, SparkSession

from shoalmark.functions.json_records import field_count, record_id
from shoalmark.jobs import bronze, silver
from shoalmark.lake import BRONZE, CHUNKS, Lake
from shoalmark.operators import chunks, paging
from shoalmark.operators.cleaning import count_rows_by_stage
from shoalmark.operators.quality import RAW_RECORD_CHECKS, run_checks
from shoalmark.plans import inputs
from shoalmark.schemas import SNAPSHOT_KEY
from shoalmark.sources.chunk_files import unpack_files
from shoalmark.sources.fetchers import StoredPageFetcher
from shoalmark.sources.landing import read_landed
from shoalmark.sources.tables import read_table
from shoalmark.sources.taxa import species_keys


def bronze_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest records from successful fetches as raw JSON and read them back with their ID and field count."""
    lake = Lake.at(spark, lake_dir)
    bronze.ingest(
        lake,
        StoredPageFetcher(read_table(spark, data_dir, "api_pages")),
        read_table(spark, data_dir, "taxa"),
    )
    return read_landed(spark, lake.path(BRONZE)).select(
        *SNAPSHOT_KEY,
        record_id("record_json").alias("occurrence_id"),
        field_count("record_json").alias("n_fields"),
        "record_json",
    )


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetch's request, page and record counts and its outcome, to detect incomplete ingestion."""
    pages_df = read_table(spark, data_dir, "api_pages")
    taxa_df = read_table(spark, data_dir, "taxa")
    return paging.audit_fetches(
        paging.resolve_pagination(paging.count_response_records(pages_df, taxa_df))
    )


def capped_fetch(
    spark: SparkSession, data_dir: str, max_records: int = 25
) -> DataFrame:
    """Return the IDs from a dry run that stops each fetch after the page on which it reaches ``max_records``."""
    pages_df = read_table(spark, data_dir, "api_pages")
    taxa_df = read_table(spark, data_dir, "taxa")
    return paging.extract_fetched_ids(pages_df, taxa_df, max_records)


def silver_transform(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Unpack the archived chunk files and clean each species' latest snapshot into one typed row per ID."""
    lake = Lake.at(spark, lake_dir)
    unpack_files(read_table(spark, data_dir, "bronze_files"), lake.path(CHUNKS))
    return silver.clean_chunk_files(
        lake, lake.path(CHUNKS), species_keys(read_table(spark, data_dir, "taxa"))
    ).read()


def silver_atomic_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Atomically publish each raw snapshot to the silver table in date order and return the commit log."""
    return silver.refresh_snapshots(
        Lake.at(spark, lake_dir), inputs.raw_records(spark, data_dir)
    ).commit_log()


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining in each snapshot after each cleaning and modelling stage."""
    return count_rows_by_stage(inputs.raw_records(spark, data_dir))


def raw_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null and accepted-value checks on each raw snapshot, before cleaning hides the failures."""
    return run_checks(
        read_table(spark, data_dir, "bronze_records"),
        RAW_RECORD_CHECKS,
        by=SNAPSHOT_KEY,
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compact small chunk files into fewer JSON Lines files; return daily file, record, ID and field counts."""
    files_df = read_table(spark, data_dir, "bronze_files")
    taxa_df = read_table(spark, data_dir, "taxa")
    return bronze.compact(Lake.at(spark, lake_dir), files_df, taxa_df)


def bronze_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed files, and records without an ID or usable coordinates, with a rejection reason."""
    files_df = read_table(spark, data_dir, "bronze_files")
    taxa_df = read_table(spark, data_dir, "taxa")
    return bronze.quarantine(Lake.at(spark, lake_dir), files_df, taxa_df)


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each species' JSON fields and types across consecutive ingest dates."""
    files_df = read_table(spark, data_dir, "bronze_files")
    taxa_df = read_table(spark, data_dir, "taxa")
    return chunks.detect_schema_drift(chunks.filter_files_by_taxa(files_df, taxa_df))
