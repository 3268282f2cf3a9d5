"""Streaming results match the reference SQL regardless of input order, batching, restarts and replays."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoalmark.plans import streams_sql
from shoalmark.sources.tables import read_table, stream_table
from shoalmark.streaming.landing import FileCleaning, PageLanding
from shoalmark.streaming.monitors import QualityWindows, SurgeAlerts
from shoalmark.streaming.records import MonthlyMart, NewOccurrences, SilverUpsert
from tests.support import (
    GREEN,
    TAXA,
    arrow_table,
    assert_matches_sql,
    make_chunk_file,
    make_json_record,
    occurrence,
    page,
    raw_record,
    rows,
    table,
)


class IncrementalSource:
    """A streaming file source where each added Parquet file becomes one micro-batch."""

    def __init__(self, spark, folder: Path, name: str):
        self.name = name
        self.files = folder / f"{name}.parquet"
        self.files.mkdir()
        self.source = stream_table(spark, str(folder), name, files_per_batch=1)

    def add(self, batch) -> None:
        batch = arrow_table(self.name, batch) if isinstance(batch, list) else batch
        pq.write_table(batch, self.files / "_draft")
        (self.files / "_draft").rename(
            self.files / f"{len(list(self.files.iterdir()))}.parquet"
        )


def simulate_crash_before_commit(stream) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the sink wrote a batch."""
    commits_dir = Path(stream.home.path("checkpoint", "commits"))
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("kind", "source", "sql"),
    [
        (PageLanding, "api_pages", streams_sql.LANDED_PAGES),
        (FileCleaning, "bronze_files", streams_sql.CLEANED_FILES),
        (SilverUpsert, "bronze_records", streams_sql.LATEST_RECORDS),
        (NewOccurrences, "bronze_records", streams_sql.NEW_OCCURRENCES),
        (MonthlyMart, "bronze_records", streams_sql.LATEST_MONTHLY_MART),
        (QualityWindows, "bronze_records", streams_sql.QUALITY_WINDOWS),
        (SurgeAlerts, "occurrences", streams_sql.SURGE_ALERTS),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_stream_matches_sql_after_reordering_restart_and_replay(
    spark, lake, tmp_path, awkward_dir, kind, source, sql
):
    def create_stream():
        return (
            kind(lake, read_table(spark, awkward_dir, "taxa"))
            if kind in (PageLanding, FileCleaning)
            else kind(lake)
        )

    all_rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    stream_input = IncrementalSource(spark, tmp_path, source)
    shuffled_indices = np.random.default_rng(0).permutation(len(all_rows))
    first_batch, second_batch, third_batch = map(
        all_rows.take, np.array_split(shuffled_indices, 3)
    )
    stream_input.add(first_batch)
    stream_input.add(second_batch)
    create_stream().catch_up(stream_input.source)
    simulate_crash_before_commit(create_stream())
    stream_input.add(third_batch)
    assert_matches_sql(create_stream().catch_up(stream_input.source), sql, awkward_dir)


def test_empty_page_supersedes_late_arriving_older_page(spark, lake, tmp_path):
    landing = PageLanding(lake, table(spark, "taxa", TAXA))
    stream_input = IncrementalSource(spark, tmp_path, "api_pages")
    stream_input.add([page(2, 0, []), page(3, 2, [make_json_record("kept")])])
    stream_input.add(
        [page(1, 0, [make_json_record("stale")]), page(4, 2, [], http_status=503)]
    )
    assert rows(landing.catch_up(stream_input.source), "occurrence_id") == [("kept",)]
    assert rows(landing.bad_responses(), "request_id", "http_status") == [(4, 503)]


def test_malformed_file_is_quarantined_without_stopping_stream(spark, lake, tmp_path):
    cleaning = FileCleaning(lake, table(spark, "taxa", TAXA))
    stream_input = IncrementalSource(spark, tmp_path, "bronze_files")
    # The truncated file is synthetic test data.
    stream_input.add([make_chunk_file(f"{GREEN}/2026/03/01/1.json", '[{"id": ')])
    stream_input.add(
        [make_chunk_file(f"{GREEN}/2026/03/01/2.json", [make_json_record()])]
    )
    assert rows(cleaning.catch_up(stream_input.source), "occurrence_id") == [("a",)]
    assert rows(cleaning.broken_files(), "file_text") == [('[{"id": ',)]


def test_late_baseline_data_retracts_alert(spark, lake, tmp_path):
    alerts = SurgeAlerts(lake)
    stream_input = IncrementalSource(spark, tmp_path, "occurrences")
    stream_input.add(
        [
            occurrence(event_date=f"{year}-06-01")
            for year in [2017, 2018, 2019] + [2020] * 5
        ]
    )
    assert rows(
        alerts.catch_up(stream_input.source), "year", "sighting_count", "baseline_mean"
    ) == [(2020, 5, 0.6)]
    stream_input.add([occurrence(event_date="2016-06-01")] * 8)
    assert rows(alerts.catch_up(stream_input.source)) == []


def test_running_stream_applies_correction_and_ignores_late_stale_version(
    spark, lake, tmp_path
):
    mart = MonthlyMart(lake)
    stream_input = IncrementalSource(spark, tmp_path, "bronze_records")
    query = mart.start(stream_input.source, interval="100 milliseconds")
    try:
        for batch_id, (week, month, expected_month) in enumerate(
            [(1, 3, 3), (2, 7, 7), (0, 1, 7)]
        ):
            stream_input.add([raw_record(week=week, eventdate=f"2020-{month}-1")])
            # Wait twice: the first call can return based on a listing taken just before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
            assert mart.records.version() == batch_id
            assert rows(mart.read(), "month", "sighting_count") == [(expected_month, 1)]
    finally:
        query.stop()


def test_stream_preserves_session_config(spark, lake, tmp_path):
    original_conf = dict(spark.conf.getAll)
    assert (
        NewOccurrences(lake)
        .catch_up(IncrementalSource(spark, tmp_path, "bronze_records").source)
        .count()
        == 0
    )
    assert spark.conf.getAll == original_conf


def test_micro_batch_does_not_read_stored_records(spark, lake, tmp_path, monkeypatch):
    mart = MonthlyMart(lake)
    stream_input = IncrementalSource(spark, tmp_path, "bronze_records")
    monkeypatch.setattr(
        mart.records,
        "_read_segment",
        lambda segment: pytest.fail("the records were read"),
    )
    for week, month in enumerate([1, 2, 1, 3]):
        stream_input.add(
            [
                raw_record("moving", week, eventdate=f"2020-{month}-1"),
                raw_record("still", week),
            ]
        )
    assert rows(mart.catch_up(stream_input.source), "month", "sighting_count") == [
        (1, 1),
        (3, 1),
    ]
