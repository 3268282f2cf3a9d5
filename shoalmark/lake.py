"""The data lake's directory layout and helpers for reading and writing its tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoalmark.sources.filesystem import Folder
from shoalmark.sources.scratch import scratch_dir

WAREHOUSE_TABLE = "warehouse_occurrences"

BRONZE = "bronze/records"
CHUNKS = "bronze/chunks"
FETCH_AUDIT = "bronze/fetch_audit"
COMPACTED = "bronze/compacted"
BROKEN_FILES = "quarantine/broken_files"
REJECTS = "quarantine/rejects"
SILVER = "silver/current"
HISTORY = "silver/history"
SPECIES_FOLDERS = "warehouse/species"
WAREHOUSE = "warehouse/occurrences"
LOAD_METRICS = "warehouse/load_figures"
REPAIRED = "warehouse/repaired"
MERGED = "warehouse/merged"
MART = "marts/monthly_basin"
MART_TOTALS = "marts/monthly_basin_totals"
RANGE_SKETCHES = "marts/range_sketches"
CHECKS = "quality/checks"
SUMMARY = "scoring/summary"
REPORT = "scoring/report"
SCORING_RUNS = "scoring/runs"
SCORING_LOG = "scoring/run_log"
SCORING_HISTORY = "scoring/history"
ALERTS = "scoring/alerts"
FEEDS = "dashboard"
MODELS = "models"
STREAMS = "streams"
PROGRESS = "progress"


@dataclass(frozen=True)
class Lake:
    """A data lake, defined by a root directory on shared storage and the catalog name of its warehouse table.

    Jobs write only to the subdirectories defined in this module, never to the root itself.
    """

    spark: SparkSession
    root: str
    table: str = WAREHOUSE_TABLE

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at ``root`` or, if unset, a new temporary lake isolated from the real warehouse table."""
        return (
            cls(spark, root)
            if root
            else cls(spark, scratch_dir(spark, "lake"), table="trial_occurrences")
        )

    def path(self, *parts: str) -> str:
        """Join the path components onto the lake root."""
        return "/".join([str(self.root).rstrip("/"), *parts])

    def folder(self, *parts: str) -> Folder:
        """Return the ``Folder`` at the given path in the lake."""
        return Folder(self.spark, self.path(*parts))

    def store(self, df: DataFrame, *parts: str) -> DataFrame:
        """Overwrite a Parquet table in the lake and read it back."""
        df.write.mode("overwrite").parquet(self.path(*parts))
        return self.spark.read.schema(df.schema).parquet(self.path(*parts))

    def read(self, *parts: str) -> DataFrame:
        """Read a Parquet table from the lake."""
        return self.spark.read.parquet(self.path(*parts))
