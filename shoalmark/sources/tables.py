"""The input tables, each stored as ``<data_dir>/<name>.parquet`` (a single file or a directory)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, spark_partition_id
from pyspark.sql.types import StructType

from shoalmark import schemas
from shoalmark.sources.filesystem import Folder

TABLE_SCHEMAS = {
    "api_pages": schemas.API_PAGES_SCHEMA,
    "basin_outlines": schemas.BASIN_OUTLINES_SCHEMA,
    "basin_rules": schemas.BASIN_RULES_SCHEMA,
    "bronze_files": schemas.BRONZE_FILES_SCHEMA,
    "bronze_records": schemas.BRONZE_RECORDS_SCHEMA,
    "occurrences": schemas.OCCURRENCES_SCHEMA,
    "taxa": schemas.TAXA_SCHEMA,
}

# Unique key column of each table that stores a whole JSON document per row.
_DOCUMENT_KEYS = {"api_pages": "request_id", "bronze_files": "file_path"}

_MEGABYTE = 1024 * 1024


def _read_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _repartition_documents(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a table of JSON documents across all cores if its scan would leave most of them idle.

    Each row group is read by a single task and can take minutes to parse. Large tables already have enough row groups.
    """
    spark = df.sparkSession
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        name in _DOCUMENT_KEYS
        and 1
        < Folder(spark, data_dir).size(f"{name}.parquet") / _MEGABYTE
        < 128 * num_cores
    ):
        num_nonempty_partitions = (
            _read_parquet(spark, data_dir, name)
            .select(spark_partition_id())
            .distinct()
            .count()
        )
        if 2 * num_nonempty_partitions <= num_cores:
            return df.repartition(num_cores, _DOCUMENT_KEYS[name])
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return _repartition_documents(_read_parquet(spark, data_dir, name), data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up files as they are added.

    A backlog is processed in micro-batches of ``files_per_batch`` files, or about one gigabyte per core by default.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            1024 * _MEGABYTE * spark.sparkContext.defaultParallelism,
        )
    # The streaming file source rejects a plain path to a single file, but accepts a glob that matches it.
    return _repartition_documents(
        reader.parquet(f"{data_dir}/{{{name}}}.parquet"), data_dir, name
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def read_if_present(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Read a job's output, or return an empty DataFrame if the path does not exist."""
    parsed_schema = StructType.fromDDL(schema)
    if not Folder(spark, path).exists():
        return empty_table(spark, parsed_schema)
    return spark.read.load(
        path, format=file_format, schema=parsed_schema, **options
    ).select(*parsed_schema.names)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    **options,
) -> None:
    """Write with dynamic partition overwrite, replacing only the partitions present in ``df``."""
    df.write.save(
        path,
        file_format,
        "overwrite",
        list(partition_by),
        partitionOverwriteMode="dynamic",
        **options,
    )


def append_new(df: DataFrame, path: str, key_columns: Sequence[str]) -> None:
    """Append the rows whose key is not already in the Parquet table, so that reruns are idempotent."""
    existing_keys = read_if_present(
        df.sparkSession, path, df.select(*key_columns).schema.toDDL()
    )
    df.join(existing_keys, list(key_columns), "left_anti").select(
        *df.columns
    ).write.mode("append").parquet(path)


def restore_species_key(df: DataFrame) -> DataFrame:
    """Restore empty species keys, which partition paths read back as null. The key itself is never null."""
    return df.withColumn("species_key", coalesce("species_key", lit("")))


def write_by_species(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet table partitioned by species."""
    df.write.mode("overwrite").partitionBy("species_key").parquet(path)


def read_by_species(
    spark: SparkSession, path: str, schema: str = schemas.OCCURRENCES_SCHEMA
) -> DataFrame:
    """Read a Parquet table partitioned by species. Filters on ``species_key`` use partition pruning."""
    return restore_species_key(read_if_present(spark, path, schema))
