"""Tests that ingestion, compaction, quarantine and cleaning preserve numeric literals. Malformed JSON is synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, element_at, isnull, size

from shoalmark.functions import json_records
from shoalmark.plans import ingest, streams
from tests.support import GREEN, make_chunk_file, page, rows, write_tables

NUMBERS = [
    "1.10",
    "1.1",
    "1e3",
    "1e999",
    "-0",
    "0.1234567890123456789012345",
    "-2.50E-7",
    "7",
]
RECORDS = [
    f'{{"id": {number}, "decimalLatitude": 1.50, "decimalLongitude": -7e1, "eventDate": 2019.10,\n'
    f' "lifeStage": [{number}, {{"note": "say \\"1.10\\", 2.50]"}}]}}'
    for number in NUMBERS
]
INVALID_COORDINATES_RECORD = (
    '{"id": 3.0e0, "decimalLatitude": 1e999, "decimalLongitude": 0.10}'
)
ARRAY = f"[{', '.join([*RECORDS, INVALID_COORDINATES_RECORD])}]"


def exact(json_strings) -> list[str]:
    return sorted(
        repr(json.loads(text, parse_float=Decimal, parse_int=Decimal))
        for text in json_strings
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    pages = [
        page(
            1,
            0,
            [],
            page_size=50,
            response_body=f'{{"total": 9.0, "results": {ARRAY}}}',
        )
    ]
    files = [make_chunk_file(f"{GREEN}/2026/03/01/page_10:30.json", ARRAY)]
    return write_tables(
        tmp_path_factory.mktemp("numbers"), api_pages=pages, bronze_files=files
    )


@pytest.mark.parametrize("query", [ingest.bronze_ingest, streams.stream_page_landing])
def test_ingestion_preserves_numeric_literals(spark, data_dir, query):
    ids, json_strings = zip(
        *rows(query(spark, data_dir), "occurrence_id", "record_json")
    )
    assert list(ids) == sorted([*NUMBERS, "3.0e0"])
    assert exact(json_strings) == exact([*RECORDS, INVALID_COORDINATES_RECORD])


@pytest.mark.parametrize(
    "query", [ingest.silver_transform, streams.stream_file_cleaning]
)
def test_string_columns_preserve_json_text_of_non_string_values(spark, data_dir, query):
    actual = rows(
        query(spark, data_dir),
        "occurrence_id",
        "latitude",
        "longitude",
        "event_date",
        "life_stage",
    )
    note = '{"note":"say \\"1.10\\", 2.50]"}'
    assert actual == [
        (number, 1.5, -70.0, "2019.10", f"[{number},{note}]")
        for number in sorted(NUMBERS)
    ]


def test_capped_fetch_compaction_and_quarantine_preserve_numeric_literals(
    spark, data_dir
):
    fetched_rows = rows(
        ingest.capped_fetch(spark, data_dir), "record_no", "occurrence_id"
    )
    assert fetched_rows == list(enumerate([*NUMBERS, "3.0e0"], 1))
    assert rows(ingest.bronze_compaction(spark, data_dir), "n_records", "n_ids") == [
        (9, 9)
    ]
    rejects_df = ingest.bronze_quarantine(spark, data_dir)
    ((reason, record_id, raw_text),) = rows(
        rejects_df, "reason", "occurrence_id", "raw_text"
    )
    assert (reason, record_id, exact([raw_text])) == (
        "bad_coordinate",
        "3.0e0",
        exact([INVALID_COORDINATES_RECORD]),
    )


def test_invalid_numbers_and_json_envelope_injection_parse_to_null(spark):
    members = [
        '"a": 01',
        '"a": 01.5',
        '"a": 1.',
        '"a": .5',
        '"a": 1e',
        '"a": 1.5.5',
        '"a": -',
        "1.5: 2",
        '"a": 1.5 2',
    ]
    arrays = [
        *(f"[{{{member}}}]" for member in members),
        '[{"id":"a"}]],"x":[1',
        '[{"id":"a"}]]}',
    ]
    pages = [
        *(f"{{{member}}}" for member in members),
        '{"results": []}],"x":[1',
        "{},{}",
    ]
    malformed_df = spark.createDataFrame(
        list(zip(arrays, pages)), "file string, page string"
    )
    parsed_cols = [
        json_records.parse_record_array("file"),
        json_records.split_record_array("file"),
        json_records.page_records("page"),
        json_records.page_length("page"),
    ]
    assert rows(malformed_df.select(*map(isnull, parsed_cols)).distinct()) == [
        (True,) * 4
    ]


def test_multi_megabyte_page_is_split_into_records(spark):
    body = json.dumps(
        {"results": [{"id": f"r{i}", "n": i} for i in range(100_000)] + [2.5]}
    )
    records_col = json_records.page_records(col("body"))
    page_df = spark.createDataFrame([(body,)], "body string")
    assert rows(page_df.select(size(records_col), element_at(records_col, -1))) == [
        (100_001, "2.5")
    ]
