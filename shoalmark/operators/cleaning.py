"""Clean raw records: standardize column names, validate required fields and deduplicate by id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, when

from shoalmark.functions.columns import prevent_inlining, nulls_last, min_row_struct
from shoalmark.functions.dates import parse_day
from shoalmark.functions.geo import has_finite_coordinates, has_valid_coordinates
from shoalmark.functions.json_records import parse_record, typed_fields
from shoalmark.functions.numbers import finite
from shoalmark.operators.ranking import first_per_group
from shoalmark.schemas import (
    NUMERIC_COLUMNS,
    RECORD_FIELDS,
    RECORD_KEY,
    SNAPSHOT_KEY,
    VALUE_COLUMNS,
)


def standardize_columns(raw_records: DataFrame) -> DataFrame:
    """Rename raw columns to match the cleaned table's schema."""
    return raw_records.withColumnsRenamed(
        {field.raw_column: field.column for field in RECORD_FIELDS}
    )


def parse_json_records(records: DataFrame) -> DataFrame:
    """Replace ``record_json`` with the twelve typed columns, which are null if the record is not a JSON object."""
    passthrough_cols = [name for name in records.columns if name != "record_json"]
    parsed = records.withColumn(
        "_record", prevent_inlining(parse_record("record_json"))
    )
    return parsed.select(*typed_fields("_record"), *passthrough_cols)


def nullify_non_finite(records: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return records.withColumns({name: finite(name) for name in NUMERIC_COLUMNS})


def is_valid() -> Column:
    """Check that a record has the fields required downstream: an id and two finite coordinates."""
    return isnotnull("occurrence_id") & has_finite_coordinates()


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep the valid records and replace their non-finite values with null."""
    return nullify_non_finite(records.filter(is_valid()))


def deduplicate(
    records: DataFrame, keys: Sequence[str] = RECORD_KEY, latest: str | None = None
) -> DataFrame:
    """Keep the first full row per key, ordered by column ``latest`` descending (if given), then by values ascending.

    The result does not depend on row order or partitioning, so it is deterministic across reruns and task retries.
    """
    recency_order = [desc(latest)] if latest else []
    return first_per_group(records, keys, [*recency_order, *nulls_last(VALUE_COLUMNS)])


def clean_snapshots(records: DataFrame) -> DataFrame:
    """Validate and deduplicate each snapshot (the records of one species and ingest date) independently."""
    return deduplicate(filter_valid_records(records), [*RECORD_KEY, "ingest_date"])


def deduplicate_with_counts(occurrences: DataFrame) -> DataFrame:
    """Validate and deduplicate a table, adding ``n_copies``, the number of valid rows per key before deduplication."""
    return (
        filter_valid_records(occurrences)
        .groupBy(*RECORD_KEY)
        .agg(min_row_struct(VALUE_COLUMNS).alias("kept"), count("*").alias("n_copies"))
        .select(
            "occurrence_id",
            *(f"kept.{name}" for name in VALUE_COLUMNS),
            "species_key",
            "n_copies",
        )
    )


def count_rows_by_stage(records: DataFrame) -> DataFrame:
    """Count the raw, valid, clean, in-range and fact rows of each snapshot in a single pass."""
    # Duplicates that tie up to event_date get the same range and date results, so later columns need not be shuffled.
    sort_cols = VALUE_COLUMNS[: VALUE_COLUMNS.index("event_date") + 1]
    deduplicated = (
        records.groupBy(
            when(is_valid(), col("occurrence_id")).alias("valid_id"), *SNAPSHOT_KEY
        )
        .agg(count("*").alias("n_copies"), min_row_struct(sort_cols).alias("kept"))
        .select(*SNAPSHOT_KEY, "valid_id", "n_copies", "kept.*")
    )
    valid = isnotnull("valid_id")
    return deduplicated.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("n_copies").alias("n_raw"),
        F.sum(when(valid, col("n_copies")).otherwise(0)).alias("n_valid"),
        count_if(valid).alias("n_clean"),
        count_if(valid & has_valid_coordinates()).alias("n_in_range"),
        count_if(
            valid & has_valid_coordinates() & parse_day("event_date").isNotNull()
        ).alias("n_facts"),
    )
