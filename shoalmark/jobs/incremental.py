"""Incremental updates to the warehouse table and the monthly mart."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from shoalmark.lake import MART_TOTALS, MERGED, Lake
from shoalmark.operators import merging
from shoalmark.operators.cleaning import deduplicate, filter_valid_records
from shoalmark.operators.joins import join_null_safe, measured, size_metrics
from shoalmark.schemas import (
    MART_KEY,
    OCCURRENCE_COLUMNS,
    OCCURRENCES_SCHEMA,
    RECORD_KEY,
)
from shoalmark.sources.keyed_table import KeyedTable
from shoalmark.sources.scratch import materialize
from shoalmark.sources.tables import read_if_present

log = logging.getLogger(__name__)


class ReplacedRows(NamedTuple):
    """Pre-images of the rows a merge overwrote. They live in scratch storage only until the application ends."""

    merge_no: int
    rows: DataFrame


def merged_table(lake: Lake) -> KeyedTable:
    """Return the warehouse merge target. Each row records the merge number and action that wrote it."""
    schema = f"{OCCURRENCES_SCHEMA}, merge_action string, merge_no int"
    return KeyedTable(
        lake.spark, lake.path(MERGED), schema, RECORD_KEY, partition_by=["species_key"]
    )


def mart_totals_table(lake: Lake) -> KeyedTable:
    """Return the mart totals table. ``merging.mart_from_totals`` derives counts and means from its rows."""
    return KeyedTable(
        lake.spark, lake.path(MART_TOTALS), merging.MART_TOTALS_SCHEMA, MART_KEY
    )


def _unchanged_path(table: KeyedTable, merge_no: int) -> str:
    return f"{table.path}/unchanged_keys/{merge_no}"


def _write_unchanged_keys(
    table: KeyedTable, merge_no: int, unchanged: DataFrame
) -> dict:
    """Write the unchanged keys and return size metrics. These include the action, as the ``read_merged`` join does."""
    key_actions = unchanged.select(*RECORD_KEY, "merge_action")
    size_observation = Observation()
    keys = key_actions.observe(size_observation, *size_metrics(key_actions)).select(
        *RECORD_KEY
    )
    keys.write.parquet(_unchanged_path(table, merge_no), "overwrite")
    return size_observation.get


def merge_records(
    table: KeyedTable, records: DataFrame, latest: str | None = None
) -> ReplacedRows | None:
    """Clean the records and upsert them by key, replacing whole rows. Keys are never deleted.

    Deduplication picks among each key's records with the greatest value in column ``latest``. Full rows are written
    only for inserts and updates; unchanged records have just their keys stored. The merge is a single commit, so it is
    safe to retry after any interruption. Return the replaced rows for ``update_mart``, or None if they are unknown.
    """
    incoming = deduplicate(filter_valid_records(records), latest=latest).select(
        *OCCURRENCE_COLUMNS
    )
    merge_no = table.version() + 1
    if merge_no == 0:
        table.upsert(
            incoming.withColumns(
                {"merge_action": lit("inserted"), "merge_no": lit(merge_no)}
            )
        )
        return None

    key_stats = Observation()
    n_without_species = count_if(isnull("species_key")).alias("n_without_species")
    incoming = materialize(
        incoming.observe(key_stats, *table.key_figures(incoming), n_without_species)
    )
    labelled = materialize(
        merging.label_merge_actions(
            incoming, table.lookup(incoming, figures=key_stats.get)
        )
    )
    action = col("merge_action")
    unchanged_size = _write_unchanged_keys(
        table, merge_no, labelled.filter(action == "unchanged")
    )
    changes = labelled.filter(action != "unchanged").drop("old")
    table.upsert(
        changes.withColumn("merge_no", lit(merge_no)), unchanged_size=unchanged_size
    )
    if key_stats.get["n_without_species"]:
        # A record with a null species is stored under the empty species key and may overwrite a row the lookup missed.
        return None
    return ReplacedRows(
        merge_no, labelled.filter(action == "updated").select(*RECORD_KEY, "old.*")
    )


def initialize_table(table: KeyedTable, occurrences: DataFrame) -> None:
    """Run the initial load. Skip it if the table has already been written, since it may hold newer records."""
    if table.version() < 0:
        merge_records(table, occurrences)
    else:
        log.warning(
            "%s is filled already, so the occurrences are not read again", table.path
        )


def read_merged(table: KeyedTable) -> DataFrame:
    """Read the table with each row's action in the latest merge: inserted, updated, unchanged or kept (untouched)."""
    commit = table.commit_info()
    merge_no = commit["version"]
    keys = read_if_present(
        table.spark,
        _unchanged_path(table, merge_no),
        "occurrence_id string, species_key string",
    )
    key_actions = measured(
        keys.withColumn("unchanged", lit("unchanged")), commit.get("unchanged_size")
    )
    rows = table.read(merge_no, key_actions)
    action = coalesce(
        when(col("merge_no") == merge_no, col("merge_action")), "unchanged", lit("kept")
    )
    return rows.select(*OCCURRENCE_COLUMNS, action.alias("merge_action"))


def compute_updated_totals(
    mart: KeyedTable, changes: DataFrame, records: KeyedTable
) -> DataFrame:
    """Compute new totals for the groups affected by the signed changes.

    ``records`` must already include the changes. It is read only to recompute groups whose sums have lost precision.
    """
    key_stats = Observation()
    precision_stats = Observation()
    deltas = merging.compute_mart_deltas(changes)
    deltas = materialize(deltas.observe(key_stats, *mart.key_figures(deltas)))
    totals = merging.apply_mart_deltas(
        mart.lookup(deltas, figures=key_stats.get), deltas
    )
    totals = materialize(
        totals.observe(precision_stats, count_if("is_inexact").alias("n_inexact"))
    )
    exact_totals = totals.filter(~col("is_inexact")).drop("is_inexact")
    if not precision_stats.get["n_inexact"]:
        return exact_totals
    inexact_keys = totals.filter("is_inexact").select(*MART_KEY)
    return exact_totals.unionByName(
        join_null_safe(
            merging.compute_mart_totals(records.read()),
            inexact_keys,
            MART_KEY,
            "left_semi",
        )
    )


def update_mart(
    mart: KeyedTable, records: KeyedTable, replaced: ReplacedRows | None = None
) -> None:
    """Incrementally update the mart to the current version of ``records``, upserting only the changed groups.

    The mart tracks the last applied version, so repeated updates are no-ops and missed updates are caught up.
    If ``replaced`` comes from the only unapplied merge into ``records``, its rows are used instead of looking up
    the previous versions again.
    """
    applied_version = mart.commit_info().get("records_version", -1)
    current_version = records.version()
    if applied_version == current_version:
        return
    if applied_version < 0:
        mart.upsert(
            merging.compute_mart_totals(records.read()), records_version=current_version
        )
        return

    new_rows = records.written_since(applied_version)
    is_only_pending_merge = (
        replaced is not None
        and applied_version + 1 == replaced.merge_no == current_version
    )
    old_rows = (
        replaced.rows
        if is_only_pending_merge
        else records.lookup(new_rows, applied_version)
    )
    changes = merging.to_signed_changes(merging.join_stored_records(new_rows, old_rows))
    mart.upsert(
        compute_updated_totals(mart, changes, records), records_version=current_version
    )
