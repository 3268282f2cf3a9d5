"""Tests for record cleaning, the silver table and its history. The malformed files are synthetic."""

import datetime
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from shoalmark.jobs import silver
from shoalmark.lake import BROKEN_FILES
from shoalmark.operators.cleaning import (
    deduplicate_with_counts,
    deduplicate,
    standardize_columns,
    filter_valid_records,
)
from shoalmark.plans import inputs
from shoalmark.plans.changes_sql import OCCURRENCE_HISTORY
from shoalmark.sources.chunk_files import read_chunks, unpack_files
from shoalmark.sources.species_table import Snapshot
from shoalmark.sources.tables import read_table
from shoalmark.sources.versioned import SchemaMismatch
from tests.support import (
    GREEN,
    LOGGERHEAD,
    WEEKS,
    assert_matches_sql,
    make_chunk_file,
    data_files,
    make_json_record,
    occurrence,
    raw_record,
    rows,
    table,
)


def make_standardized_records(spark, *records):
    return standardize_columns(table(spark, "bronze_records", list(records)))


@pytest.fixture
def chunks_dir(spark, tmp_path):
    files = [
        make_chunk_file(
            f"{GREEN}/2026/03/01/raw_page_001.json", [make_json_record("old")]
        ),
        make_chunk_file(
            f"{GREEN}/2026/03/08/raw_page_001.json",
            [make_json_record("new"), make_json_record("new"), make_json_record(None)],
        ),
        make_chunk_file(f"{GREEN}/2026/03/08/raw_page_002.json", ""),
        make_chunk_file(
            f"{GREEN}/2026/03/15/raw_page_001.json.tmp",
            [make_json_record("unfinished")],
        ),
        make_chunk_file(
            f"{LOGGERHEAD}/2026/03/01/raw_page_001.json", [make_json_record("other")]
        ),
    ]
    unpack_files(table(spark, "bronze_files", files), str(tmp_path / "chunks"))
    return str(tmp_path / "chunks")


def test_deduplication_keeps_smallest_valid_row_without_merging_columns(spark):
    duplicates = [
        occurrence(latitude=math.nan, scientific_name="A"),
        occurrence(latitude=5.0, scientific_name=None),
        occurrence(latitude=20.0, depth=1.0),
        occurrence(latitude=10.0, depth=math.nan),
        occurrence(latitude=30.0, species_key=LOGGERHEAD),
    ]
    deduplicated = deduplicate(
        filter_valid_records(table(spark, "occurrences", duplicates))
    )
    assert rows(deduplicated, "species_key", "latitude", "depth") == [
        (LOGGERHEAD, 30.0, None),
        (GREEN, 10.0, None),
    ]


def test_deduplication_is_idempotent_and_independent_of_partitioning(
    spark, awkward_dir
):
    occurrences = read_table(spark, awkward_dir, "occurrences")
    deduplicated = deduplicate(filter_valid_records(occurrences))
    assert rows(deduplicate(deduplicated)) == rows(deduplicated)
    assert rows(
        deduplicate(filter_valid_records(occurrences.repartition(7, "depth")))
    ) == rows(deduplicated)
    assert rows(deduplicate_with_counts(occurrences).drop("n_copies")) == rows(
        deduplicated
    )


def test_unpack_files_prevents_path_traversal(spark, tmp_path):
    paths = [
        "../2026/03/01/a.json",
        "/x/2026/03/01/b.json",
        "x/2026/03/01/..",
        "x/2026/03/01/c.json",
    ]
    unpack_files(
        table(spark, "bronze_files", [make_chunk_file(path, "[]") for path in paths]),
        str(tmp_path / "inner"),
    )
    assert data_files(tmp_path) == [tmp_path / "inner/x/2026/03/01/c.json"]


def test_read_chunks_includes_all_dates_and_empty_files(spark, chunks_dir):
    names = ["01/raw_page_001.json", "08/raw_page_001.json", "08/raw_page_002.json"]
    assert rows(read_chunks(spark, chunks_dir, [GREEN]), "file_path") == [
        (f"{GREEN}/2026/03/{n}",) for n in names
    ]


def test_cleans_latest_chunks_per_species_and_logs_row_counts(lake, chunks_dir):
    for _ in range(2):
        silver_table = silver.clean_chunk_files(lake, chunks_dir)
        assert rows(silver_table.read(), "occurrence_id") == [("new",), ("other",)]
    current_commits = silver_table.commit_log().filter("is_current")
    assert rows(current_commits, "species_key", "rows_read", "rows_written") == [
        (LOGGERHEAD, 1, 1),
        (GREEN, 3, 1),
    ]
    assert rows(lake.read(BROKEN_FILES), "file_path") == [
        (f"{GREEN}/2026/03/08/raw_page_002.json",)
    ]


def test_cleaning_selected_date_and_species_preserves_other_species(lake, chunks_dir):
    silver.clean_chunk_files(lake, chunks_dir)
    silver_table = silver.clean_chunk_files(
        lake, chunks_dir, [GREEN], datetime.date(2026, 3, 1), strict=True
    )
    assert rows(silver_table.read(), "occurrence_id") == [("old",), ("other",)]


def test_strict_mode_fails_on_malformed_files_before_committing(lake, chunks_dir):
    with pytest.raises(silver.BrokenFiles, match="raw_page_002.json"):
        silver.clean_chunk_files(lake, chunks_dir, strict=True)
    assert silver.silver_table(lake).version() == -1


def test_empty_snapshot_overwrites_species_partition(spark, lake):
    records = make_standardized_records(
        spark,
        raw_record("a"),
        raw_record("b", species_key=LOGGERHEAD),
        raw_record(None, week=1),
    )
    silver_table = silver.refresh_snapshots(lake, records)
    assert rows(silver_table.read(), "occurrence_id") == [("b",)]
    assert rows(silver_table.read(version=0), "occurrence_id") == [("a",), ("b",)]


def test_replaying_committed_snapshots_adds_no_commit(spark, lake):
    records = [raw_record("a"), raw_record("b", week=1), raw_record("c", week=1)]
    silver.refresh_snapshots(lake, make_standardized_records(spark, records[0]))
    for _ in range(2):
        log = silver.refresh_snapshots(
            lake, make_standardized_records(spark, *records)
        ).commit_log()
        assert rows(log) == [
            (GREEN, WEEKS[0], 0, 1, 1, 0, False),
            (GREEN, WEEKS[1], 1, 2, 2, 1, True),
        ]


def test_failed_write_preserves_previous_version(spark, lake):
    silver_table = silver.refresh_snapshots(
        lake, make_standardized_records(spark, raw_record("a"), raw_record("b"))
    )
    failing_expr = when(col("occurrence_id") == "b", raise_error("lost")).otherwise(
        "changed"
    )
    with pytest.raises(PySparkException):
        silver_table.publish(
            silver_table.read().withColumn("species", failing_expr),
            [Snapshot(GREEN, WEEKS[0], 2)],
        )
    assert rows(silver_table.read(), "occurrence_id", "species") == [
        ("a", None),
        ("b", None),
    ]
    assert len(silver_table.expired_folders()) == 1


def test_publish_rejects_schema_mismatch(spark, lake):
    silver_table = silver.refresh_snapshots(
        lake, make_standardized_records(spark, raw_record())
    )
    for mismatched in (
        silver_table.read().withColumn("depth", lit("deep")),
        silver_table.read().withColumn("sex", lit("f")),
    ):
        with pytest.raises(SchemaMismatch):
            silver_table.publish(mismatched, [Snapshot(GREEN, WEEKS[0], 1)])
    assert silver_table.version() == 0


def test_incremental_history_updates_match_full_rebuild(spark, lake, awkward_dir):
    records = inputs.raw_records(spark, awkward_dir)
    for weeks in (WEEKS[:1], WEEKS[1:3], WEEKS[2:4], WEEKS[4:]):
        history = silver.update_history(
            lake, records.filter(col("ingest_date").isin(weeks))
        )
    assert silver.update_history(lake, records).version() == 3
    assert_matches_sql(history.read(), OCCURRENCE_HISTORY, awkward_dir)


def test_commit_log_orders_late_arriving_snapshot_by_ingest_date(spark, lake):
    for week, ids in ((0, "a"), (2, "abc"), (1, "ab")):
        silver_table = silver.refresh_snapshots(
            lake,
            make_standardized_records(
                spark, *(raw_record(record_id, week) for record_id in ids)
            ),
        )
    assert rows(silver_table.commit_log().drop("species_key")) == [
        (WEEKS[0], 0, 1, 1, 0, False),
        (WEEKS[1], 1, 2, 2, 1, False),
        (WEEKS[2], 2, 3, 3, 2, True),
    ]
    assert [silver_table.read().count(), silver_table.read_as_of(WEEKS[1]).count()] == [
        3,
        2,
    ]


def test_out_of_order_history_updates_match_full_rebuild(spark, lake, awkward_dir):
    records = inputs.raw_records(spark, awkward_dir)
    for weeks in ([1, 4], [2], [5, 0, 3]):
        history = silver.update_history(
            lake, records.filter(col("ingest_date").isin([WEEKS[n] for n in weeks]))
        )
    assert_matches_sql(history.read(), OCCURRENCE_HISTORY, awkward_dir)
