"""DuckDB SQL reference queries for the final results of ``plans.streams``."""

from shoalmark.plans.inputs_sql import (
    CHUNK_RECORDS,
    EVENT_DAY,
    FACTS,
    IS_VALID,
    RAW_RECORDS,
    RESPONSES,
    clean_records,
    facts,
    json_line,
    mart,
    parse_json_records,
)

_LATEST_VERSIONS = clean_records(RAW_RECORDS, newest_first="fetched_at")

LANDED_PAGES = f"""
SELECT * EXCLUDE (record), record ->> '$.id' AS occurrence_id, {json_line("record")} AS record_json
FROM (
    SELECT fetch_id, species_key, run_date, page_offset, generate_subscripts(results, 1) AS record_no,
        coalesce(unnest(results), 'null') AS record
    FROM (
        FROM {RESPONSES} WHERE results IS NOT NULL QUALIFY row_number() OVER (
            PARTITION BY fetch_id, taxon_id, run_date, page_offset ORDER BY requested_at DESC, request_id DESC
        ) = 1
    )
)"""

CLEANED_FILES = f"""
SELECT * FROM {parse_json_records(CHUNK_RECORDS, "species_key, ingest_date, file_path, record_no")} WHERE {IS_VALID}"""

LATEST_RECORDS = f"""
SELECT * EXCLUDE (ingest_date) REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM {_LATEST_VERSIONS}"""

NEW_OCCURRENCES = (
    f"SELECT DISTINCT species_key, occurrence_id FROM {RAW_RECORDS} WHERE {IS_VALID}"
)

LATEST_MONTHLY_MART = f"SELECT * FROM {mart(facts(_LATEST_VERSIONS))}"

QUALITY_WINDOWS = f"""
SELECT species_key, window_start, count(*) AS n_records, count(*) FILTER (NOT ({IS_VALID})) AS n_rejected,
    count(*) - count({EVENT_DAY}) AS n_undated, count(*) - count(sea_surface_temp) AS n_no_sst
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, make_timestamp(epoch_us(fetched_at))) - to_minutes(unnest([0, 30]))
        AS window_start
    FROM {RAW_RECORDS}
) GROUP BY ALL"""

SURGE_ALERTS = f"""
WITH counts AS (SELECT ocean_basin, species_key, year, month, count(*) AS sighting_count FROM {FACTS} GROUP BY ALL),
baselines AS (
    SELECT a.* EXCLUDE (years_back), coalesce(b.sighting_count, 0) AS earlier
    FROM (SELECT *, unnest(range(1, 6)) AS years_back FROM counts) a
    LEFT JOIN counts b ON a.ocean_basin = b.ocean_basin AND a.species_key = b.species_key AND a.month = b.month
        AND a.year - years_back = b.year
)
SELECT * EXCLUDE (earlier), avg(earlier) AS baseline_mean, round(stddev_pop(earlier), 9) AS baseline_std
FROM baselines GROUP BY ALL
HAVING count(*) FILTER (earlier > 0) >= 3 AND sighting_count > avg(earlier) + 2 * stddev_pop(earlier) + 1e-6"""
