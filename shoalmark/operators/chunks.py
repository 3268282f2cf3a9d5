"""Parse chunk files: JSON arrays of raw records, stored under ``SPECIES_KEY/yyyy/MM/dd/*.json``.

The operators take a DataFrame with one row per file (``file_path``, ``file_text``). A file that is not a JSON array
of objects is treated as corrupt and yields no records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    translate,
    when,
)

from shoalmark.functions import json_records
from shoalmark.functions.columns import prevent_inlining
from shoalmark.functions.dates import parse_day
from shoalmark.functions.numbers import parse_number
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.snapshots import compare_snapshot_counts
from shoalmark.schemas import SNAPSHOT_KEY

_CHUNK_PATH_PATTERN = r"\A([^/]+)/(\d{4}/\d\d/\d\d)/[^/]*\.json\z"


def parse_file_paths(files: DataFrame) -> DataFrame:
    """Extract ``species_key`` and ``ingest_date`` from each path, dropping files without a species and a valid date."""
    species_key = regexp_extract("file_path", _CHUNK_PATH_PATTERN, 1)
    ingest_date = parse_day(
        translate(regexp_extract("file_path", _CHUNK_PATH_PATTERN, 2), "/", "-")
    )
    return files.withColumns(
        {"species_key": species_key, "ingest_date": ingest_date}
    ).filter(isnotnull("ingest_date"))


def filter_files_by_taxa(files: DataFrame, taxa: DataFrame) -> DataFrame:
    """Apply ``parse_file_paths`` and keep the files whose species is listed in ``taxa``."""
    return parse_file_paths(files).join(
        broadcast_if_small(taxa.select("species_key")), "species_key", "left_semi"
    )


def _explode_file_records(files: DataFrame, records: Column) -> DataFrame:
    """Return one row per record. A file without records keeps one row, with its text in ``broken_text`` if corrupt."""
    return (
        files.withColumn("records", records)
        .select(
            *SNAPSHOT_KEY,
            "file_path",
            when(isnull("records"), col("file_text")).alias("broken_text"),
            "records",
        )
        .select("*", posexplode_outer("records").alias("record_no", "record"))
        .withColumn("record_no", col("record_no").cast("long") + 1)
        .drop("records")
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into typed records with a 1-based ``record_no``.

    A file without records keeps one row with a null ``record_no``; if it is corrupt, ``broken_text`` holds its text.
    """
    exploded = _explode_file_records(
        files, json_records.parse_record_array("file_text")
    )
    return exploded.select(
        *json_records.typed_fields("record"),
        *SNAPSHOT_KEY,
        "file_path",
        "record_no",
        "broken_text",
    )


def split_json_records(files: DataFrame) -> DataFrame:
    """Like ``parse_files``, but keep each record, with all its fields, as a JSON string in ``record_json``."""
    return _explode_file_records(
        files, json_records.split_record_array("file_text")
    ).withColumnRenamed("record", "record_json")


def select_records(parsed: DataFrame) -> DataFrame:
    """Select the records from the output of ``parse_files`` or ``split_json_records``."""
    return parsed.filter(isnotnull("record_no")).drop("broken_text")


def select_corrupt_files(parsed: DataFrame) -> DataFrame:
    """Select the corrupt files from the output of ``parse_files`` or ``split_json_records``."""
    corrupt_files = parsed.filter(isnotnull("broken_text"))
    return corrupt_files.select(
        *SNAPSHOT_KEY, "file_path", col("broken_text").alias("file_text")
    )


def find_rejects(files: DataFrame) -> DataFrame:
    """Return corrupt files (as record 0) and records that cleaning would drop as invalid, with the rejection reason."""
    required_fields = ("id", "decimalLatitude", "decimalLongitude")
    record_id, *coordinates = (
        json_records.raw_field("record", name) for name in required_fields
    )
    reason = (
        when(isnotnull("broken_text"), "broken_file")
        .when(isnull("record_no"), None)
        .when(record_id.isNull(), "missing_id")
        .when(coordinates[0].isNull() | coordinates[1].isNull(), "missing_coordinate")
        .when(
            parse_number(coordinates[0]).isNull()
            | parse_number(coordinates[1]).isNull(),
            "bad_coordinate",
        )
    )
    return (
        split_json_records(files)
        .withColumn(
            "record", prevent_inlining(json_records.parse_record("record_json"))
        )
        .select(
            "file_path",
            coalesce("record_no", lit(0)).alias("record_no"),
            reason.alias("reason"),
            record_id.alias("occurrence_id"),
            coalesce("broken_text", "record_json").alias("raw_text"),
        )
        .filter(isnotnull("reason"))
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Count records per species, day, JSON field and type, alongside the count from the previous day with files."""
    group_keys = ["field_name", "json_type"]
    fields = split_json_records(files).select(
        *SNAPSHOT_KEY,
        inline(json_records.field_types("record_json")).alias(*group_keys),
    )
    comparison = compare_snapshot_counts(fields, group_keys, snapshots=files)
    return comparison.withColumnsRenamed(
        {"new_count": "n_records", "old_count": "previous_records"}
    )
