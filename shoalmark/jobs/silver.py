"""Jobs that populate the silver tables from chunk files, landed records and raw snapshot tables."""

import bisect
import datetime
import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    get,
    isnull,
    lit,
    size,
    struct,
    when,
)

from shoalmark.jobs.bronze import record_malformed_files
from shoalmark.lake import BROKEN_FILES, BRONZE, HISTORY, SILVER, Lake
from shoalmark.operators import chunks
from shoalmark.operators.cleaning import clean_snapshots, parse_json_records
from shoalmark.operators.joins import SizedLookup
from shoalmark.operators.snapshots import (
    get_snapshot_dates_by_species,
    build_record_history,
    build_snapshot_calendar,
)
from shoalmark.schemas import OCCURRENCES_SCHEMA, RECORD_KEY, SNAPSHOT_KEY
from shoalmark.sources.chunk_files import read_chunks
from shoalmark.sources.keyed_table import KeyedTable
from shoalmark.sources.landing import read_latest_landed
from shoalmark.sources.scratch import materialize
from shoalmark.sources.species_table import Snapshot, SpeciesTable
from shoalmark.sources.taxa import SEA_TURTLES

log = logging.getLogger(__name__)


class BrokenFiles(RuntimeError):
    """Raised in strict mode when input files are not JSON arrays of objects."""


def silver_table(lake: Lake) -> SpeciesTable:
    """Return the lake's silver table of cleaned records."""
    return SpeciesTable(lake.spark, lake.path(SILVER))


class HistoryTable(KeyedTable):
    """SCD Type 2 record history. A version invalidated by a late-arriving snapshot has ``valid_to == valid_from``."""

    def read(
        self, version: int | None = None, marks: SizedLookup | None = None
    ) -> DataFrame:
        """Read the record versions that have a non-empty validity interval."""
        return (
            super()
            .read(version, marks)
            .filter(~col("valid_to").eqNullSafe(col("valid_from")))
        )


def history_table(lake: Lake) -> HistoryTable:
    """Return the lake's record history table."""
    schema = f"{OCCURRENCES_SCHEMA}, valid_from date, valid_to date"
    return HistoryTable(
        lake.spark, lake.path(HISTORY), schema, [*RECORD_KEY, "valid_from"]
    )


def _collect_snapshots(df: DataFrame, counted: str = "*") -> list[Snapshot]:
    return [
        Snapshot(*row)
        for row in df.groupBy(*SNAPSHOT_KEY).agg(count(counted)).collect()
    ]


def _lookup_species_days(dates_by_species: Mapping[str, Sequence[str]]) -> Column:
    """Look up the dates for each row's species, defaulting to an empty array."""
    date_map = from_json(lit(json.dumps(dates_by_species)), "map<string, array<date>>")
    return coalesce(date_map[col("species_key")], array())


def _exclude_snapshots(
    records: DataFrame, dates_by_species: Mapping[str, Sequence[str]]
) -> DataFrame:
    return records.filter(
        ~array_contains(_lookup_species_days(dates_by_species), col("ingest_date"))
    )


def _publish(
    lake: Lake,
    records: DataFrame,
    snapshots: Sequence[Snapshot],
    in_date_order: bool = False,
) -> SpeciesTable:
    table = silver_table(lake)
    if snapshots:
        for entry in table.publish(
            clean_snapshots(records).select(*table.schema.names),
            snapshots,
            in_date_order,
        ):
            log.info(
                "%(species_key)s, %(ingest_date)s: %(rows_read)d raw records, %(rows_written)d clean",
                entry,
            )
    return table


def clean_chunk_files(
    lake: Lake,
    chunks_dir: str,
    species: Sequence[str] = tuple(SEA_TURTLES),
    run_day: datetime.date | None = None,
    strict: bool = False,
) -> SpeciesTable:
    """Overwrite each species' silver rows from its chunk files for ``run_day`` (default: its latest date).

    Species without files are left unchanged. Malformed files are quarantined; in strict mode they fail the run
    instead, before anything is modified.
    """
    files = chunks.parse_file_paths(
        read_chunks(lake.spark, chunks_dir, species, run_day, latest=True)
    )
    parsed = materialize(chunks.parse_files(files))
    malformed_files = chunks.select_corrupt_files(parsed)
    if n_malformed := malformed_files.count():
        if strict:
            raise BrokenFiles(
                f"{n_malformed} broken files, such as {malformed_files.first().file_path}"
            )
        record_malformed_files(lake, parsed)
        log.warning(
            "%d broken files gave no records; see %s",
            n_malformed,
            lake.path(BROKEN_FILES),
        )
    return _publish(
        lake,
        chunks.select_records(parsed),
        _collect_snapshots(parsed, counted="record_no"),
    )


def clean_landed(
    lake: Lake,
    species: Sequence[str] = tuple(SEA_TURTLES),
    run_day: datetime.date | None = None,
) -> SpeciesTable:
    """Overwrite each species' silver rows from its records landed on ``run_day`` (default: its latest date)."""
    parsed = materialize(
        parse_json_records(
            read_latest_landed(lake.spark, lake.path(BRONZE), species, run_day)
        )
    )
    return _publish(lake, parsed, _collect_snapshots(parsed))


def refresh_snapshots(lake: Lake, records: DataFrame) -> SpeciesTable:
    """Publish snapshots missing from the silver table, keeping its log in date order regardless of arrival order."""
    logs = silver_table(lake).snapshots()
    pending = _exclude_snapshots(
        records,
        {
            species: [entry["ingest_date"] for entry in logs[species]]
            for species in logs
        },
    )
    return _publish(lake, pending, _collect_snapshots(pending), in_date_order=True)


def update_history(lake: Lake, records: DataFrame) -> HistoryTable:
    """Merge unapplied snapshots, including late-arriving ones, into the history table.

    Each species is replayed from the last applied date before its earliest new snapshot. Applied snapshots from that
    date onward are reconstructed from the history, so their source data is not needed. Only changed versions are
    upserted.
    """
    history = history_table(lake)
    applied_dates = history.commit_info().get("days", {})
    pending = _exclude_snapshots(records, applied_dates)
    new_dates = get_snapshot_dates_by_species(pending)
    if not new_dates:
        return history

    replay_dates = {}
    for species, dates in new_dates.items():
        existing_dates = applied_dates.get(species, [])
        replay_dates[species] = existing_dates[
            max(bisect.bisect(existing_dates, dates[0]) - 1, 0) :
        ]
        applied_dates[species] = sorted(existing_dates + dates)
    valid_dates = F.filter(
        _lookup_species_days(replay_dates),
        lambda day: (day >= col("valid_from"))
        & (isnull("valid_to") | (day < col("valid_to"))),
    )
    stored = history.read().filter(
        col("species_key").isin(list(new_dates)) & (size(valid_dates) > 0)
    )
    # Only a version that is valid on the first replay date can have started before that date.
    is_first_date = col("ingest_date") == get(_lookup_species_days(replay_dates), 0)
    restored = stored.withColumn("ingest_date", explode(valid_dates)).drop("valid_to")
    valid_from = when(is_first_date, col("valid_from")).otherwise(col("ingest_date"))
    restored = restored.withColumn("valid_from", valid_from)
    incoming = (
        clean_snapshots(pending)
        .withColumn("valid_from", col("ingest_date"))
        .select(*restored.columns)
    )

    calendar = lake.spark.range(1).select(
        explode(lit(list(new_dates))).alias("species_key")
    )
    all_dates = concat(
        _lookup_species_days(replay_dates), _lookup_species_days(new_dates)
    )
    calendar = calendar.withColumn("ingest_date", explode(all_dates))
    versions = build_record_history(
        restored.unionByName(incoming), build_snapshot_calendar(calendar)
    )
    history.upsert(
        (
            _diff_versions(versions, stored, history.key)
            if history.version() >= 0
            else versions
        ),
        days=applied_dates,
    )
    return history


def _diff_versions(
    versions: DataFrame, stored: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return new and changed versions, plus obsolete stored versions invalidated with ``valid_to = valid_from``."""
    new, old = col("new"), col("old")
    joined = versions.select(*join_keys, struct("*").alias("new")).join(
        stored.select(*join_keys, struct("*").alias("old")), join_keys, "full"
    )
    upsert_row = coalesce(new, old.withField("valid_to", old.valid_from)).alias(
        "written"
    )
    return joined.filter(~new.eqNullSafe(old)).select(upsert_row).select("written.*")
