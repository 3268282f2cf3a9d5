"""Bronze layer jobs: ingest raw records, compact chunk files and quarantine invalid data."""

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit

from shoalmark.functions.json_records import field_count, record_id
from shoalmark.lake import BROKEN_FILES, BRONZE, COMPACTED, FETCH_AUDIT, REJECTS, Lake
from shoalmark.operators import chunks, paging
from shoalmark.schemas import SNAPSHOT_KEY
from shoalmark.sources.fetchers import Fetcher
from shoalmark.sources.landing import read_landed, write_landed
from shoalmark.sources.scratch import materialize
from shoalmark.sources.tables import (
    append_new,
    read_if_present,
    overwrite_partitions,
    restore_species_key,
)

log = logging.getLogger(__name__)

_AUDIT_SCHEMA = (
    "fetch_id bigint, species_key string, run_date date, n_requests bigint, n_pages bigint, n_records bigint, "
    "outcome string"
)
_INCOMPLETE_FETCH_MESSAGES = {
    "failed": "failed and landed nothing",
    "capped": "were capped at {:,} records and may have more",
    "unfinished": "were unfinished: their pages ran out before the end of the listing",
}


class FetchFailed(RuntimeError):
    """Raised in strict mode when a fetch does not get a valid response from the service."""


def ingest(
    lake: Lake,
    fetcher: Fetcher,
    taxa: DataFrame,
    max_records: int = paging.MAX_RECORDS,
    strict: bool = False,
) -> DataFrame:
    """Fetch every listed taxon and land the raw records, partitioned by species and run date. Return the fetch audit.

    Each partition is fully overwritten, even by an empty result, unless all of its fetches failed. This keeps an
    outage from erasing previously landed data. In strict mode, if any fetch fails, only the audit is written and
    ``FetchFailed`` is raised.
    """
    responses = materialize(
        paging.parse_responses(fetcher(taxa, max_records), taxa).drop("response_body")
    )
    pagination = paging.resolve_pagination(responses, max_records)
    audit = paging.audit_fetches(pagination)
    overwrite_partitions(audit, lake.path(FETCH_AUDIT), ["run_date", "species_key"])

    outcome_counts = (
        audit.groupBy("species_key", "run_date", "outcome")
        .agg(F.count("*"), F.sum("n_records"))
        .collect()
    )
    n_fetches, n_records = Counter(), Counter()
    for species, run_date, outcome, fetch_count, record_count in outcome_counts:
        n_fetches[outcome] += fetch_count
        if outcome != "failed":
            n_records[species, run_date] += record_count
    for outcome, message in _INCOMPLETE_FETCH_MESSAGES.items():
        if count := n_fetches[outcome]:
            log.warning(
                "%d fetches %s; see %s",
                count,
                message.format(max_records),
                lake.path(FETCH_AUDIT),
            )
    if strict and n_fetches["failed"]:
        raise FetchFailed(
            f"{n_fetches['failed']} of {n_fetches.total()} fetches failed"
        )

    records = paging.extract_fetched_records(responses, pagination).withColumnRenamed(
        "run_date", "ingest_date"
    )
    write_landed(
        records,
        lake.path(BRONZE),
        emptied=[snapshot for snapshot, n in n_records.items() if not n],
    )
    return audit


def read_audit(lake: Lake) -> DataFrame:
    """Read the audit table of all fetches, including those from failed runs."""
    return restore_species_key(
        read_if_present(lake.spark, lake.path(FETCH_AUDIT), _AUDIT_SCHEMA)
    )


def record_malformed_files(lake: Lake, parsed_files: DataFrame) -> None:
    """Append malformed files to the ``BROKEN_FILES`` table, skipping paths that are already recorded."""
    append_new(
        chunks.select_corrupt_files(parsed_files),
        lake.path(BROKEN_FILES),
        ["file_path"],
    )


def compact(lake: Lake, files: DataFrame, taxa: DataFrame) -> DataFrame:
    """Compact chunk files into a few splittable JSON Lines files. Return counts per species and date.

    Record counts come from the written output, so they can be reconciled against the source.
    """
    lines = materialize(
        chunks.split_json_records(chunks.filter_files_by_taxa(files, taxa))
    )
    empty_snapshots = (
        lines.groupBy(*SNAPSHOT_KEY)
        .agg(F.count("record_no").alias("n"))
        .filter("n = 0")
        .drop("n")
        .collect()
    )
    # Rebalancing coalesces small partitions into one task and splits skewed ones across several.
    records = chunks.select_records(lines).hint("rebalance", *SNAPSHOT_KEY)
    write_landed(records, lake.path(COMPACTED), empty_snapshots, records_per_file=0)
    record_malformed_files(lake, lines)

    one_row_per_file = lines.filter(coalesce("record_no", lit(1)) == 1)
    input_counts = one_row_per_file.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("n_files"), F.count("broken_text").alias("n_broken")
    )
    output_counts = (
        read_landed(lake.spark, lake.path(COMPACTED))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("n_records"),
            count_distinct(record_id("record_json")).alias("n_ids"),
            F.sum(field_count("record_json")).alias("n_fields"),
        )
    )
    return input_counts.join(output_counts, SNAPSHOT_KEY, "left").fillna(0)


def quarantine(lake: Lake, files: DataFrame, taxa: DataFrame) -> DataFrame:
    """Quarantine the files and records that cleaning would drop, once each. Return the quarantine table."""
    rejects = chunks.find_rejects(chunks.filter_files_by_taxa(files, taxa))
    append_new(rejects, lake.path(REJECTS), ["file_path", "record_no"])
    return read_if_present(lake.spark, lake.path(REJECTS), rejects.schema.toDDL())
