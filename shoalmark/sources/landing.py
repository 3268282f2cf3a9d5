"""Raw (bronze) records stored as JSON Lines, partitioned by species and ingest date."""

import datetime
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoalmark.schemas import SNAPSHOT_KEY
from shoalmark.sources.filesystem import Folder, escape_glob
from shoalmark.sources.tables import (
    empty_table,
    overwrite_partitions,
    restore_species_key,
)

RECORDS_PER_FILE = 1_000

_SCHEMA = "species_key string, ingest_date date, record_json string"
_PARTITION_GLOB = "species_key=*/ingest_date=*"


def write_landed(
    records: DataFrame,
    path: str,
    emptied: Iterable[tuple[str, datetime.date]] = (),
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write ``record_json``, one record per line, overwriting the partitions present in ``records``.

    ``emptied`` lists the (species, date) partitions with no records. Those that already exist are overwritten with a
    file containing one blank line; the rest are not created. If ``records_per_file`` is 0, each task writes one file
    per partition directory.
    """
    spark = records.sparkSession
    lines = records.select(*SNAPSHOT_KEY, "record_json")
    existing = {
        (_parse_species_key(name), name.rpartition("=")[2])
        for name in Folder(spark, path).subfolders(_PARTITION_GLOB)
    }
    if placeholder_rows := [
        (species, day, "")
        for species, day in emptied
        if (species, str(day)) in existing
    ]:
        lines = lines.union(spark.createDataFrame(placeholder_rows, _SCHEMA))
    overwrite_partitions(
        lines, path, SNAPSHOT_KEY, "text", maxRecordsPerFile=records_per_file
    )


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read all landed records as ``species_key``, ``ingest_date`` and ``record_json``."""
    return _read_partitions(
        spark, path, Folder(spark, path).subfolders(_PARTITION_GLOB)
    )


def read_latest_landed(
    spark: SparkSession,
    path: str,
    species: Sequence[str],
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Read each species' ``run_date`` partition, or by default its latest non-empty one. Older files are not listed."""
    root = Folder(spark, path)
    pending_species = set(species)
    latest_partitions = []
    for partition in reversed(
        root.subfolders(f"species_key=*/ingest_date={run_date or '*'}")
    ):
        if _parse_species_key(partition) in pending_species and root.size(
            partition
        ) > len("\n"):
            pending_species.remove(_parse_species_key(partition))
            latest_partitions.append(partition)
    return _read_partitions(spark, path, latest_partitions)


def _parse_species_key(partition: str) -> str:
    """Extract the species key from a partition path, reversing Spark's partition value escaping."""
    escaped = partition.split("/")[0].removeprefix("species_key=")
    return "" if escaped == "__HIVE_DEFAULT_PARTITION__" else unquote(escaped)


def _read_partitions(
    spark: SparkSession, path: str, partitions: Sequence[str]
) -> DataFrame:
    if not partitions:
        return empty_table(spark, StructType.fromDDL(_SCHEMA))
    partition_paths = [escape_glob(f"{path}/{partition}") for partition in partitions]
    lines = spark.read.load(
        partition_paths, format="text", schema=_SCHEMA, basePath=path
    )
    return restore_species_key(
        lines.filter(col("record_json") != "").select(*SNAPSHOT_KEY, "record_json")
    )
