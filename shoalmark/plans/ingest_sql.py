"""DuckDB reference queries for ``plans.ingest``."""

from shoalmark.plans.inputs_sql import (
    CHUNK_FILES,
    CHUNK_RECORDS,
    CLEAN_SNAPSHOTS,
    EVENT_DAY,
    HAS_VALID_COORDINATES,
    IS_VALID,
    RAW_RECORDS,
    RESPONSES,
    SNAPSHOT_CALENDAR,
    clean_records,
    json_line,
    parse_json_records,
)


def _reached_pages(max_records: int) -> str:
    return f"""(
        SELECT *, bool_or(results IS NULL) OVER (PARTITION BY fetch_id, taxon_id, run_date) AS failed
        FROM (
            SELECT *, coalesce(sum(len(results)) OVER earlier, 0)::BIGINT AS records_before
            FROM (
                SELECT * FROM {RESPONSES} QUALIFY row_number() OVER (
                    PARTITION BY fetch_id, taxon_id, run_date, page_offset ORDER BY requested_at DESC, request_id DESC
                ) = 1
            )
            WINDOW earlier AS (
                PARTITION BY fetch_id, taxon_id, run_date ORDER BY page_offset
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            )
            QUALIFY records_before < {max_records}
                AND NOT coalesce(bool_or(results IS NULL OR len(results) < page_size) OVER earlier, false)
        ))"""


def fetched_records(max_records: int = 500_000) -> str:
    """Build a subquery that extracts the fetched records, excluding failed fetches."""
    return f"""(
        SELECT fetch_id, species_key, run_date, records_before + generate_subscripts(results, 1) AS record_no,
            page_offset, coalesce(unnest(results), 'null') AS record
        FROM {_reached_pages(max_records)} WHERE NOT failed)"""


BRONZE_INGEST = f"""
SELECT species_key, run_date AS ingest_date, record ->> '$.id' AS occurrence_id,
    len(json_keys(record)) AS n_fields, {json_line("record")} AS record_json
FROM {fetched_records()}"""

CAPPED_FETCH = f"SELECT * EXCLUDE (record), record ->> '$.id' AS occurrence_id FROM {fetched_records(25)}"

FETCH_AUDIT = f"""
SELECT fetch_id, species_key, run_date, n_requests,
    if(failed, 0, count(*)) AS n_pages, if(failed, 0, sum(len(results)))::BIGINT AS n_records,
    CASE WHEN failed THEN 'failed'
        WHEN sum(len(results)) >= 500000 THEN 'capped'
        WHEN bool_or(len(results) < page_size AND len(results) = 0) THEN 'empty_page'
        WHEN bool_or(len(results) < page_size) THEN 'short_page'
        ELSE 'unfinished' END AS outcome
FROM {_reached_pages(500_000)}
JOIN (SELECT fetch_id, taxon_id, run_date, count(*) AS n_requests FROM api_pages GROUP BY ALL)
    USING (fetch_id, taxon_id, run_date)
GROUP BY fetch_id, taxon_id, species_key, run_date, n_requests, failed"""

_LATEST_CHUNK_RECORDS = f"""(
    SELECT * FROM {CHUNK_RECORDS}
    JOIN (SELECT species_key, max(ingest_date) AS ingest_date FROM {CHUNK_FILES} GROUP BY ALL)
        USING (species_key, ingest_date))"""

SILVER_TRANSFORM = f"SELECT * FROM {clean_records(parse_json_records(_LATEST_CHUNK_RECORDS, 'species_key, ingest_date'))}"

STAGE_COUNTS = f"""
SELECT species_key, ingest_date, n_raw, coalesce(n_valid, 0) AS n_valid, coalesce(n_clean, 0) AS n_clean,
    coalesce(n_in_range, 0) AS n_in_range, coalesce(n_facts, 0) AS n_facts
FROM {SNAPSHOT_CALENDAR}
LEFT JOIN (SELECT species_key, ingest_date, count(*) AS n_valid FROM {RAW_RECORDS} WHERE {IS_VALID} GROUP BY ALL)
    USING (species_key, ingest_date)
LEFT JOIN (
    SELECT species_key, ingest_date, count(*) AS n_clean, count(*) FILTER ({HAS_VALID_COORDINATES}) AS n_in_range,
        count({EVENT_DAY}) FILTER ({HAS_VALID_COORDINATES}) AS n_facts
    FROM {CLEAN_SNAPSHOTS} GROUP BY ALL
) USING (species_key, ingest_date)"""

SILVER_ATOMIC_REFRESH = f"""
SELECT species_key, ingest_date, row_number() OVER days - 1 AS commit_no, n_raw AS rows_read, n_clean AS rows_written,
    lag(n_clean, 1, 0) OVER days AS rows_replaced, lead(ingest_date) OVER days IS NULL AS is_current
FROM ({STAGE_COUNTS}) WINDOW days AS (PARTITION BY species_key ORDER BY ingest_date)"""

RAW_QUALITY_CHECKS = """
SELECT species_key, ingest_date, if(column_name = 'basisofrecord', 'accepted_values', 'not_null') AS check_name,
    column_name, n_rows, failures, failures = 0 AS passed
FROM (
    SELECT species_key, ingest_date, count(*) AS n_rows,
        count(*) - count(COLUMNS(['id', 'decimallatitude', 'decimallongitude', 'eventdate', 'scientificname'])),
        count(*) FILTER (basisofrecord NOT IN ('HumanObservation', 'MachineObservation', 'PreservedSpecimen'))
            AS basisofrecord
    FROM bronze_records GROUP BY ALL
) UNPIVOT (
    failures FOR column_name IN (id, decimallatitude, decimallongitude, eventdate, scientificname, basisofrecord)
)"""

BRONZE_COMPACTION = f"""
SELECT species_key, ingest_date, n_files, n_broken, count(record) AS n_records,
    count(DISTINCT record ->> 'id') AS n_ids, coalesce(sum(len(json_keys(record))), 0)::BIGINT AS n_fields
FROM (
    SELECT species_key, ingest_date, count(*) AS n_files, count(*) - count(records) AS n_broken
    FROM {CHUNK_FILES} GROUP BY ALL
) LEFT JOIN {CHUNK_RECORDS} USING (species_key, ingest_date)
GROUP BY ALL"""

BRONZE_QUARANTINE = f"""
SELECT file_path, 0::BIGINT AS record_no, 'broken_file' AS reason, NULL::VARCHAR AS occurrence_id, file_text AS raw_text
FROM {CHUNK_FILES} WHERE records IS NULL
UNION ALL
SELECT file_path, record_no,
    CASE WHEN occurrence_id IS NULL THEN 'missing_id'
        WHEN (record ->> 'decimalLatitude') IS NULL OR (record ->> 'decimalLongitude') IS NULL THEN 'missing_coordinate'
        ELSE 'bad_coordinate' END,
    occurrence_id, {json_line("record")}
FROM {parse_json_records(CHUNK_RECORDS, "file_path, record_no, record")} WHERE NOT ({IS_VALID})"""

BRONZE_SCHEMA_DRIFT = f"""
WITH days AS (
    SELECT *, lag(ingest_date) OVER (PARTITION BY species_key ORDER BY ingest_date) AS previous_date
    FROM (SELECT DISTINCT species_key, ingest_date FROM {CHUNK_FILES})
), fields AS (
    SELECT species_key, ingest_date AS seen_on, (file_path, record_no) AS place,
        unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM {CHUNK_RECORDS}
)
SELECT species_key, ingest_date, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(DISTINCT place) FILTER (seen_on = ingest_date) AS n_records,
    CASE WHEN max(previous_date) IS NOT NULL
        THEN count(DISTINCT place) FILTER (seen_on = previous_date) END AS previous_records
FROM days JOIN fields USING (species_key) WHERE seen_on IN (ingest_date, previous_date)
GROUP BY ALL"""
