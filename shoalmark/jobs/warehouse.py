"""Jobs that load and repair the warehouse table, publish its models and run data quality checks."""

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit
from pyspark.sql.types import StructType

from shoalmark.jobs.views import ModelViews, publish_views
from shoalmark.lake import (
    CHECKS,
    LOAD_METRICS,
    MART,
    REPAIRED,
    WAREHOUSE,
    WAREHOUSE_TABLE,
    Lake,
)
from shoalmark.operators.cleaning import deduplicate_with_counts
from shoalmark.operators.models import facts_of
from shoalmark.operators.quality import check_models
from shoalmark.schemas import MART_SCHEMA, OCCURRENCE_COLUMNS, OCCURRENCES_SCHEMA
from shoalmark.sources.species_table import SpeciesTable
from shoalmark.sources.tables import (
    read_by_species,
    read_if_present,
    overwrite_partitions,
    write_by_species,
)

SOURCE_VIEW = "occurrences"

_LOAD_METRICS_SCHEMA = (
    "load_date date, model string, n_rows bigint, n_names bigint, n_dated bigint"
)


class QualityGateFailed(RuntimeError):
    """Raised when a data quality check finds invalid rows."""


def load_warehouse(lake: Lake, cleaned: DataFrame, species: Sequence[str]) -> DataFrame:
    """Overwrite the warehouse table with the given species' cleaned rows, unmodified, and return the table."""
    df = cleaned.filter(col("species_key").isin(list(species))).select(
        *OCCURRENCE_COLUMNS
    )
    df.write.saveAsTable(
        lake.table,
        format="parquet",
        mode="overwrite",
        path=lake.folder(WAREHOUSE).uri(),
    )
    return lake.spark.table(lake.table)


def read_warehouse(lake: Lake) -> DataFrame:
    """Read the warehouse table by path, which works even if it is not registered in the session's catalog."""
    return lake.spark.read.schema(OCCURRENCES_SCHEMA).parquet(lake.path(WAREHOUSE))


def describe_load(occurrences: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return row and distinct ID counts for each species in ``taxa``, along with the table's total row count."""
    counts = occurrences.groupBy("species_key").agg(
        count("*").alias("n_rows"), count_distinct("occurrence_id").alias("n_ids")
    )
    taxa_counts = (
        taxa.select("species_key")
        .distinct()
        .join(counts, "species_key", "left")
        .fillna(0)
    )
    return taxa_counts.withColumn("total_rows", occurrences.agg(count("*")).scalar())


def model_views(lake: Lake) -> ModelViews:
    """Return the view names in the warehouse table's database, prefixed with the table name if it is non-default."""
    database, dot, table = lake.table.rpartition(".")
    prefix = database + dot + ("" if table == WAREHOUSE_TABLE else f"{table}_")
    return ModelViews(*(prefix + name for name in ModelViews()))


def publish_models(lake: Lake) -> ModelViews:
    """Publish staging, fact and mart as catalog views over the warehouse table. They reflect all subsequent loads.

    The table is registered first if it is missing from the catalog, as with a new in-memory catalog.
    """
    location = lake.folder(WAREHOUSE).uri()
    if lake.spark.catalog.tableExists(lake.table):
        lake.spark.sql(
            f"ALTER TABLE {lake.table} SET LOCATION {{location}}", location=location
        )
    else:
        lake.spark.catalog.createTable(
            lake.table, location, "parquet", StructType.fromDDL(OCCURRENCES_SCHEMA)
        )
    publish_views(lake.spark, lake.table, model_views(lake))
    return model_views(lake)


def publish_temp_models(occurrences: DataFrame) -> DataFrame:
    """Register ``occurrences`` and its models as temporary views, and return the mart."""
    occurrences.createOrReplaceTempView(SOURCE_VIEW)
    publish_views(occurrences.sparkSession, SOURCE_VIEW, temporary=True)
    return occurrences.sparkSession.table(ModelViews().mart)


def describe_models(spark: SparkSession, views: ModelViews) -> DataFrame:
    """Return one row per view with its counts of rows, distinct scientific names and underlying dated records."""

    def compute_view_metrics(model: str, view: str) -> DataFrame:
        n_dated = (
            coalesce(F.sum("sighting_count"), lit(0))
            if model == "mart"
            else count("year")
        )
        return spark.table(view).agg(
            lit(model).alias("model"),
            count("*").alias("n_rows"),
            count_distinct("scientific_name").alias("n_names"),
            n_dated.alias("n_dated"),
        )

    return reduce(
        DataFrame.unionByName, map(compute_view_metrics, views._fields, views)
    )


def replay_loads(lake: Lake, cleaned: SpeciesTable) -> DataFrame:
    """Load the silver table as of each snapshot date, publishing the views only after the first load.

    Returns the view metrics, queried from a new session after each load.
    """
    snapshots = cleaned.snapshots()
    days = sorted(
        {
            datetime.date.fromisoformat(entry["ingest_date"])
            for entries in snapshots.values()
            for entry in entries
        }
    )
    for day in days:
        load_warehouse(lake, cleaned.read_as_of(day), list(snapshots))
        if day == days[0]:
            publish_models(lake)
        metrics = describe_models(lake.spark.newSession(), model_views(lake))
        overwrite_partitions(
            metrics.withColumn("load_date", lit(day)),
            lake.path(LOAD_METRICS),
            ["load_date"],
        )
    return read_if_present(lake.spark, lake.path(LOAD_METRICS), _LOAD_METRICS_SCHEMA)


def build_mart(lake: Lake) -> DataFrame:
    """Publish the model views over the warehouse table and materialize the mart."""
    return lake.store(lake.spark.table(publish_models(lake).mart), MART)


def read_mart(lake: Lake) -> DataFrame:
    """Read the materialized monthly mart."""
    return lake.spark.read.schema(MART_SCHEMA).parquet(lake.path(MART))


def enforce_quality(lake: Lake, facts: DataFrame, mart: DataFrame) -> DataFrame:
    """Run the seven data quality checks, then store and return the results. Raises ``QualityGateFailed`` if any fail."""
    results = lake.store(check_models(facts, mart), CHECKS)
    failure_messages = [
        f"{check.model}.{check.column_name} {check.check_name}: {check.failures} of {check.n_rows} rows"
        for check in results.filter(~col("passed")).collect()
    ]
    if failure_messages:
        raise QualityGateFailed("; ".join(sorted(failure_messages)))
    return results


def check_warehouse(lake: Lake) -> DataFrame:
    """Enforce the data quality checks on the warehouse facts and the materialized mart."""
    return enforce_quality(lake, facts_of(read_warehouse(lake)), read_mart(lake))


def repair_warehouse(lake: Lake, occurrences: DataFrame) -> DataFrame:
    """Drop incomplete rows and stale duplicates, write the result partitioned by species, and return it."""
    repaired = deduplicate_with_counts(occurrences)
    write_by_species(repaired, lake.path(REPAIRED))
    return read_by_species(lake.spark, lake.path(REPAIRED), repaired.schema.toDDL())
