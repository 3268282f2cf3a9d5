"""Snapshot comparison. A snapshot contains all records fetched for one species on one ingest date.

Each species has its own sequence of snapshot dates; a date without a snapshot is not treated as a change.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from shoalmark.operators.cleaning import clean_snapshots
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.models import facts_of
from shoalmark.operators.series import monthly_counts
from shoalmark.schemas import (
    MART_KEY,
    RECORD_FIELDS,
    RECORD_KEY,
    SERIES_KEY,
    SNAPSHOT_KEY,
    VALUE_COLUMNS,
)
from shoalmark.sources.scratch import materialize


def get_snapshot_dates_by_species(records: DataFrame) -> dict[str, list[str]]:
    """Return the sorted snapshot dates of each species as ISO strings."""
    dates = sort_array(collect_set(col("ingest_date").cast("string")))
    return dict(records.groupBy("species_key").agg(dates).collect())


def build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Build a lookup table with one row per snapshot and the ``previous_date`` and ``next_date`` for its species."""
    window = Window.partitionBy("species_key").orderBy("ingest_date")
    adjacent_dates = {
        "previous_date": lag("ingest_date").over(window),
        "next_date": lead("ingest_date").over(window),
    }
    return broadcast_if_small(
        materialize(
            snapshots.select(*SNAPSHOT_KEY).distinct().withColumns(adjacent_dates)
        )
    )


def _compare_adjacent_snapshots(cleaned: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the current ``fields``, the previous snapshot's ``old_fields`` and a ``stays`` flag to each cleaned row.

    ``old_fields`` is null if the id was not in the previous snapshot. ``stays`` is false if a next snapshot exists
    and does not contain the id. Each key has at most one cleaned row per day, which bounds the window size.
    """
    window = Window.partitionBy(*RECORD_KEY).orderBy("ingest_date")
    in_previous_snapshot = lag("ingest_date").over(window) == col("previous_date")
    return (
        cleaned.join(calendar, SNAPSHOT_KEY)
        .withColumn("fields", struct(*VALUE_COLUMNS))
        .withColumns(
            {
                "old_fields": when(in_previous_snapshot, lag("fields").over(window)),
                "stays": lead("ingest_date").over(window).eqNullSafe(col("next_date")),
            }
        )
    )


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Return the ids added, removed or changed between consecutive cleaned snapshots, listing the changed raw fields."""
    new, old = col("fields"), col("old_fields")
    changed_names = [
        when(~new[field.column].eqNullSafe(old[field.column]), field.raw_column)
        for field in RECORD_FIELDS[1:]
    ]
    changed_fields = concat_ws(",", *changed_names)

    def build_change(
        change_type: str,
        date_column: str,
        previous_date_column: str,
        fields: Column | None = None,
    ) -> Column:
        return struct(
            col(date_column).alias("ingest_date"),
            "occurrence_id",
            col(previous_date_column).alias("previous_date"),
            lit(change_type).alias("change_type"),
            lit(fields).cast("string").alias("changed_fields"),
        )

    changes = array(
        when(
            old.isNull() & isnotnull("previous_date"),
            build_change("added", "ingest_date", "previous_date"),
        ),
        when(
            old != new,
            build_change("changed", "ingest_date", "previous_date", changed_fields),
        ),
        when(~col("stays"), build_change("removed", "next_date", "ingest_date")),
    )
    compared = _compare_adjacent_snapshots(
        clean_snapshots(records), build_snapshot_calendar(records)
    )
    return compared.select("species_key", inline(changes)).filter(
        isnotnull("change_type")
    )


def build_record_history(cleaned: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of consecutive snapshots in which a record is present and unchanged.

    A version keeps the ``valid_from`` of its first row. ``valid_to`` is the date of the snapshot after its last row,
    or null if the version is still current.
    """
    compared = _compare_adjacent_snapshots(cleaned, calendar)
    version_boundaries = compared.withColumn(
        "starts", ~col("fields").eqNullSafe(col("old_fields"))
    ).filter(col("starts") | ~col("stays"))
    # A version ends when the record is removed or the next version starts, whichever comes first.
    removal_date = when(~col("stays"), col("next_date"))
    boundary_date = when(col("starts"), col("ingest_date")).otherwise(removal_date)
    next_boundary_date = lead(boundary_date).over(
        Window.partitionBy(*RECORD_KEY).orderBy("ingest_date")
    )
    return (
        version_boundaries.withColumn(
            "valid_to", coalesce(removal_date, next_boundary_date)
        )
        .filter("starts")
        .select("occurrence_id", "fields.*", "species_key", "valid_from", "valid_to")
    )


def compare_snapshot_counts(
    df: DataFrame, by: Sequence[str], snapshots: DataFrame
) -> DataFrame:
    """Count rows per snapshot and group as ``new_count``, with the previous snapshot's count as ``old_count``.

    A group missing from either snapshot counts as 0 there; ``old_count`` is null in a species' first snapshot.
    ``snapshots`` lists all existing snapshots, including any that have no rows in ``df``.
    """
    counts = df.groupBy(*SNAPSHOT_KEY, *by).agg(count("*").alias("n"))
    zero = lit(0).cast("long")

    def build_entry(date_column: str, new_count: Column, old_count: Column) -> Column:
        return struct(
            col(date_column).alias("ingest_date"),
            new_count.alias("new_count"),
            old_count.alias("old_count"),
        )

    current_entry = build_entry(
        "ingest_date", col("n"), when(isnotnull("previous_date"), zero)
    )
    return (
        counts.join(build_snapshot_calendar(snapshots), SNAPSHOT_KEY)
        .select(
            "species_key",
            *by,
            inline(array(current_entry, build_entry("next_date", zero, col("n"))))
        )
        .filter(isnotnull("ingest_date"))
        .groupBy(*SNAPSHOT_KEY, *by)
        .agg(
            F.sum("new_count").alias("new_count"), F.sum("old_count").alias("old_count")
        )
    )


def find_count_revisions(records: DataFrame) -> DataFrame:
    """Return the monthly basin counts revised by each snapshot, with their old and new values."""
    group_keys = ["ocean_basin", "year", "month"]
    compared = compare_snapshot_counts(
        facts_of(clean_snapshots(records)), group_keys, snapshots=records
    )
    return compared.filter(col("old_count") != col("new_count")).select(
        *SNAPSHOT_KEY, *group_keys, "old_count", "new_count"
    )


def counts_as_of(records: DataFrame, run_dates: Sequence[datetime.date]) -> DataFrame:
    """Return point-in-time mart counts, using the latest snapshot of each species on or before each ``run_date``.

    Each snapshot is cleaned and aggregated once; only its counts are replicated for the dates on which it was current.
    """
    snapshot_counts = monthly_counts(
        facts_of(clean_snapshots(records)), [*SNAPSHOT_KEY, *SERIES_KEY]
    )
    effective_dates = F.filter(
        lit(list(run_dates)),
        lambda run_date: (run_date >= col("ingest_date"))
        & (isnull("next_date") | (run_date < col("next_date"))),
    )
    return (
        snapshot_counts.join(build_snapshot_calendar(records), SNAPSHOT_KEY)
        .withColumn("run_date", explode(effective_dates))
        .groupBy("run_date", *MART_KEY)
        .agg(F.sum("sighting_count").alias("sighting_count"))
    )
