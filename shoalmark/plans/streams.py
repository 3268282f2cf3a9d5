"""Streaming queries that process all available data in an input table and return the result."""

from pyspark.sql import DataFrame, SparkSession

from shoalmark.lake import Lake
from shoalmark.sources.tables import read_table, stream_table
from shoalmark.streaming.landing import FileCleaning, PageLanding
from shoalmark.streaming.monitors import QualityWindows, SurgeAlerts
from shoalmark.streaming.records import MonthlyMart, NewOccurrences, SilverUpsert


def stream_page_landing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the records from each page's latest successful response, deduplicating repeated requests."""
    landing = PageLanding(Lake.at(spark, lake_dir), read_table(spark, data_dir, "taxa"))
    return landing.catch_up(stream_table(spark, data_dir, "api_pages"))


def stream_file_cleaning(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse chunk files into typed, valid records, each with its source file and position in that file."""
    cleaning = FileCleaning(
        Lake.at(spark, lake_dir), read_table(spark, data_dir, "taxa")
    )
    return cleaning.catch_up(stream_table(spark, data_dir, "bronze_files"))


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert records into silver, keeping the most recently fetched version of each."""
    return SilverUpsert(Lake.at(spark, lake_dir)).catch_up(
        stream_table(spark, data_dir, "bronze_records")
    )


def stream_new_occurrences(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Emit each species and occurrence id pair once, deduplicating repeated fetches."""
    return NewOccurrences(Lake.at(spark, lake_dir)).catch_up(
        stream_table(spark, data_dir, "bronze_records")
    )


def stream_monthly_mart(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the monthly mart from the most recently fetched version of each record."""
    return MonthlyMart(Lake.at(spark, lake_dir)).catch_up(
        stream_table(spark, data_dir, "bronze_records")
    )


def stream_quality_windows(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count raw, rejected, undated and missing-temperature records per species in one-hour sliding windows."""
    return QualityWindows(Lake.at(spark, lake_dir)).catch_up(
        stream_table(spark, data_dir, "bronze_records")
    )


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return months whose sighting counts far exceed the same month's baseline over the previous five years."""
    return SurgeAlerts(Lake.at(spark, lake_dir)).catch_up(
        stream_table(spark, data_dir, "occurrences")
    )
