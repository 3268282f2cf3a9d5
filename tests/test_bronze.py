"""Tests for bronze ingestion, compaction and quarantine. Failed responses and malformed files are synthetic."""

import io
import json
import urllib.error
import urllib.parse
import urllib.request

import pytest

from shoalmark.jobs import bronze, silver
from shoalmark.lake import BROKEN_FILES, BRONZE, COMPACTED, FETCH_AUDIT
from shoalmark.operators import paging
from shoalmark.sources.fetchers import ServiceFetcher, StoredPageFetcher, http_get
from shoalmark.sources.landing import read_landed
from shoalmark.sources.taxa import taxa_table
from tests.support import (
    GREEN,
    LOGGERHEAD,
    TAXA,
    WEEKS,
    make_chunk_file,
    data_files,
    make_json_record,
    make_timestamp,
    page,
    rows,
    table,
)


@pytest.fixture
def taxa(spark):
    return table(spark, "taxa", TAXA)


def records(*ids):
    return [make_json_record(record_id) for record_id in ids]


def ingest(lake, pages):
    return bronze.ingest(
        lake,
        StoredPageFetcher(table(lake.spark, "api_pages", pages)),
        table(lake.spark, "taxa", TAXA),
    )


def read_landed_ids(lake):
    landed_rows = read_landed(lake.spark, lake.path(BRONZE)).collect()
    return sorted(
        (row.species_key, row.ingest_date, json.loads(row.record_json)["id"])
        for row in landed_rows
    )


def test_audit_reports_outcome_of_each_fetch(spark, taxa, as_on_a_cluster):
    full_page = records("a", "b")
    server_error = {"http_status": 500}
    fetches = {
        1: [(0, full_page, {}), (2, records("c"), {}), (4, full_page, server_error)],
        2: [(0, full_page, {}), (2, [], {})],
        3: [(0, full_page, {}), (2, full_page, server_error), (4, [], {})],
        4: [(0, full_page, server_error), (0, full_page, {})],
        5: [(offset, full_page, {}) for offset in (6, 4, 2, 0)],
        6: [
            (0, full_page, {"requested_at": make_timestamp()}),
            (0, full_page, {"requested_at": make_timestamp(), **server_error}),
        ],
    }
    requests = [
        (fetch_id, *request)
        for fetch_id, fetch_requests in fetches.items()
        for request in fetch_requests
    ]
    pages = [
        page(i, offset, results, fetch_id=fetch_id, **overrides)
        for i, (fetch_id, offset, results, overrides) in enumerate(requests)
    ]
    responses_df = paging.count_response_records(table(spark, "api_pages", pages), taxa)
    audit_df = paging.audit_fetches(
        paging.resolve_pagination(responses_df, max_records=5)
    )
    assert rows(audit_df.drop("species_key", "run_date")) == [
        (1, 3, 2, 3, "short_page"),
        (2, 2, 2, 2, "empty_page"),
        (3, 3, 0, 0, "failed"),
        (4, 2, 1, 2, "unfinished"),
        (5, 4, 3, 6, "capped"),
        (6, 2, 0, 0, "failed"),
    ]


def test_ingest_writes_records_unchanged_with_at_most_1000_per_file(lake):
    source_records = [
        make_json_record(f"id{i}", remarks={"note": "é\n", "seen": None})
        for i in range(2500)
    ]
    ingest(lake, [page(1, 0, source_records, page_size=10_000)])
    files = data_files(lake.path(BRONZE))
    assert {str(file.parent) for file in files} == {
        lake.path(BRONZE, f"species_key={GREEN}", "ingest_date=2026-02-01")
    }
    assert [len(file.read_text().splitlines()) for file in files] == [1000, 1000, 500]
    assert [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ] == source_records


def test_rerun_overwrites_only_its_species_and_date_partition(lake):
    ingest(lake, [page(1, 0, records("a", "b")), page(2, 0, records("c"), taxon_id=2)])
    ingest(lake, [page(1, 0, records("d"), run_date=WEEKS[1])])
    ingest(lake, [page(1, 0, records("e"))])
    assert read_landed_ids(lake) == [
        (LOGGERHEAD, WEEKS[0], "c"),
        (GREEN, WEEKS[0], "e"),
        (GREEN, WEEKS[1], "d"),
    ]


def test_failed_fetch_writes_no_records_and_is_reported(lake, caplog):
    ingest(lake, [page(1, 0, records("a", "b")), page(2, 2, [], http_status=None)])
    assert data_files(lake.path(BRONZE)) == []
    assert rows(lake.read(FETCH_AUDIT), "fetch_id", "outcome") == [(1, "failed")]
    assert "1 fetches failed" in caplog.text


def test_service_fetcher_paginates_on_executors_until_each_fetch_ends(
    spark, lake, tmp_path
):
    record_counts = {1: 0, 2: 20, 3: 25, 4: 1000}
    failure_marker = tmp_path / "stumbled"

    def fake_get(url):
        taxon, size, offset = (
            int(value)
            for _, value in urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query)
        )
        if taxon not in record_counts:
            return 503, None
        if (taxon, offset) == (3, 10) and not failure_marker.exists():
            failure_marker.touch()
            return None, None
        return 200, json.dumps(
            {
                "results": [
                    {"id": i} for i in range(record_counts[taxon])[offset:][:size]
                ]
            }
        )

    paging_options = {"page_size": 10, "pages_per_wave": 2}
    fetcher = ServiceFetcher(
        "https://records.invalid", WEEKS[0], get=fake_get, **paging_options
    )
    audit_df = bronze.ingest(
        lake,
        fetcher,
        taxa_table(spark, {f"s{taxon}": taxon for taxon in range(1, 6)}),
        55,
    )
    assert rows(audit_df, "species_key", "n_requests", "n_records", "outcome") == [
        ("s1", 2, 0, "empty_page"),
        ("s2", 4, 20, "empty_page"),
        ("s3", 4, 25, "short_page"),
        ("s4", 6, 60, "capped"),
        ("s5", 2, 0, "failed"),
    ]
    assert [
        record_id for species, _, record_id in read_landed_ids(lake) if species == "s3"
    ] == list(range(25))


def test_http_get_returns_status_instead_of_raising(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if url == "busy":
            raise urllib.error.HTTPError(url, 429, "slow down", None, None)
        if url == "silent":
            raise TimeoutError
        return FakeResponse("é".encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert [http_get(url) for url in ("fine", "busy", "silent")] == [
        (200, "é"),
        (429, None),
        (None, None),
    ]


def test_compaction_is_lossless_and_idempotent(spark, lake, taxa):
    source_records = [
        make_json_record("same", extra=[i, {"deep": None}]) for i in range(40)
    ]
    files = [
        make_chunk_file(f"{GREEN}/2026/03/01/{i}.json", [record] * 2)
        for i, record in enumerate(source_records)
    ]
    files = table(
        spark,
        "bronze_files",
        [*files, make_chunk_file(f"{GREEN}/2026/03/01/cut.json", "[{")],
    ).repartition(4)
    for _ in range(2):
        assert rows(
            bronze.compact(lake, files, taxa),
            "n_files",
            "n_broken",
            "n_records",
            "n_ids",
        ) == [(41, 1, 80, 1)]
    (output_file,) = data_files(lake.path(COMPACTED))
    assert sorted(
        map(str, map(json.loads, output_file.read_text().splitlines()))
    ) == sorted(map(str, source_records * 2))
    assert rows(lake.read(BROKEN_FILES), "file_text") == [("[{",)]


def test_quarantine_adds_only_new_rejects(spark, lake, taxa):
    first_file = make_chunk_file(
        f"{GREEN}/2026/03/01/1.json",
        [
            make_json_record(),
            make_json_record(None),
            make_json_record(decimalLatitude="n/a"),
        ],
    )
    second_file = make_chunk_file(f"{GREEN}/2026/03/01/2.json", "")
    bronze.quarantine(lake, table(spark, "bronze_files", [first_file]), taxa)
    quarantined_df = bronze.quarantine(
        lake, table(spark, "bronze_files", [first_file, second_file]), taxa
    )
    assert rows(quarantined_df, "record_no", "reason") == [
        (0, "broken_file"),
        (2, "missing_id"),
        (3, "bad_coordinate"),
    ]


def test_empty_rerun_overwrites_partition_but_failed_fetch_does_not(lake):
    ingest(lake, [page(1, 0, records("old"))])
    week = {"run_date": WEEKS[1]}
    ingest(
        lake,
        [
            page(1, 0, records("a"), **week),
            page(2, 0, records("b"), taxon_id=2, **week),
        ],
    )
    stale_files = {
        file for file in data_files(lake.path(BRONZE)) if '"a"' in file.read_text()
    }
    ingest(
        lake,
        [page(1, 0, [], **week), page(2, 0, [], taxon_id=2, http_status=500, **week)],
    )
    assert read_landed_ids(lake) == [
        (LOGGERHEAD, WEEKS[1], "b"),
        (GREEN, WEEKS[0], "old"),
    ]
    assert stale_files and stale_files.isdisjoint(data_files(lake.path(BRONZE)))
    assert rows(silver.clean_landed(lake).read(), "occurrence_id") == [("b",), ("old",)]


def test_ingesting_one_species_preserves_audit_rows_of_other_species(lake):
    ingest(lake, [page(1, 0, [], taxon_id=2, http_status=500)])
    ingest(lake, [page(1, 0, [])])
    assert rows(bronze.read_audit(lake), "species_key", "outcome") == [
        (LOGGERHEAD, "failed"),
        (GREEN, "empty_page"),
    ]
    assert data_files(lake.path(BRONZE)) == []


def test_ingest_keeps_only_latest_attempt_when_most_pages_are_superseded(lake):
    ingest(lake, [page(attempt, 0, records(f"try{attempt}")) for attempt in range(5)])
    assert read_landed_ids(lake) == [(GREEN, WEEKS[0], "try4")]


def test_compacting_emptied_partition_reports_zero_counts(spark, lake, taxa):
    for content, expected_counts in ((records("a", "b"), (2, 2, 10)), ([], (0, 0, 0))):
        files_df = table(
            spark,
            "bronze_files",
            [make_chunk_file(f"{GREEN}/2026/03/01/1.json", content)],
        )
        assert rows(
            bronze.compact(lake, files_df, taxa), "n_records", "n_ids", "n_fields"
        ) == [expected_counts]
