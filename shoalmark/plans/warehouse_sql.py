"""DuckDB SQL reference queries for ``plans.warehouse``."""

from shoalmark.plans.audits_sql import DATED_OCCURRENCES
from shoalmark.plans.ingest_sql import fetched_records
from shoalmark.plans.inputs_sql import (
    CLEAN_SNAPSHOTS,
    FACTS,
    HAS_VALID_COORDINATES,
    IS_VALID,
    MART,
    OCCURRENCES,
    OCEAN_BASIN,
    clean_records,
    facts,
    mart,
    stage_records,
    parse_json_records,
)

_STAGING_COLUMNS = """occurrence_id, scientific_name, species, latitude, longitude, event_date, year, month, depth_m,
    life_stage, basis_of_record, sea_surface_temp, sea_surface_salinity, dataset_id"""

_LATEST_LANDED_RECORDS = f"(SELECT * FROM {fetched_records()} QUALIFY run_date = max(run_date) OVER (PARTITION BY species_key))"

WEEKLY_MART = f"SELECT * FROM {mart(facts(clean_records(parse_json_records(_LATEST_LANDED_RECORDS, 'species_key'))))}"

WAREHOUSE_LOAD = """
SELECT listed.species_key, count(loaded.species_key) AS n_rows, count(DISTINCT occurrence_id) AS n_ids,
    (sum(count(loaded.species_key)) OVER ())::BIGINT AS total_rows
FROM (SELECT DISTINCT species_key FROM taxa) listed
LEFT JOIN occurrences loaded ON loaded.species_key = listed.species_key
GROUP BY listed.species_key"""

WAREHOUSE_REPAIR = f"""
SELECT * FROM {clean_records(OCCURRENCES)}
JOIN (SELECT occurrence_id, species_key, count(*) AS n_copies FROM {OCCURRENCES} WHERE {IS_VALID} GROUP BY ALL)
    USING (occurrence_id, species_key)"""

STAGING_OCCURRENCES = f"SELECT {_STAGING_COLUMNS} FROM {stage_records(OCCURRENCES)}"

SIGHTING_FACTS = f"SELECT {_STAGING_COLUMNS}, ocean_basin FROM {FACTS}"

MONTHLY_BASIN_MART = f"SELECT * FROM {MART}"

QUALITY_GATE = f"""
WITH facts AS MATERIALIZED {FACTS}, mart AS MATERIALIZED {mart("facts")}
SELECT *, failures = 0 AS passed FROM (
    SELECT 'fact' AS model, 'not_null' AS check_name, 'occurrence_id' AS column_name, count(*) AS n_rows,
        count(*) - count(occurrence_id) AS failures FROM facts
    UNION ALL SELECT 'fact', 'not_null', 'latitude', count(*), count(*) - count(latitude) FROM facts
    UNION ALL SELECT 'fact', 'not_null', 'longitude', count(*), count(*) - count(longitude) FROM facts
    UNION ALL SELECT 'fact', 'not_null', 'ocean_basin', count(*), count(*) - count(ocean_basin) FROM facts
    UNION ALL SELECT 'fact', 'accepted_values', 'ocean_basin', count(*), count(*) FILTER (ocean_basin NOT IN (
        'North Pacific', 'North Atlantic', 'South Atlantic', 'Indian Ocean', 'South Pacific', 'Other')) FROM facts
    UNION ALL SELECT 'mart', 'not_null', 'ocean_basin', count(*), count(*) - count(ocean_basin) FROM mart
    UNION ALL SELECT 'mart', 'not_null', 'sighting_count', count(*), count(*) - count(sighting_count) FROM mart
)"""

MART_ROLLUP = f"""
SELECT CASE WHEN year IS NOT NULL THEN 'year' WHEN species_key IS NOT NULL THEN 'species'
        WHEN ocean_basin IS NOT NULL THEN 'basin' ELSE 'total' END AS grain,
    ocean_basin, species_key, year, count(*) AS sighting_count, count(DISTINCT dataset_id) AS n_datasets,
    avg(sea_surface_temp) AS avg_sst, avg(sea_surface_salinity) AS avg_sss, avg(depth) AS avg_depth
FROM {FACTS} GROUP BY ROLLUP (ocean_basin, species_key, year) HAVING count(*) > 0"""

RECOVERED_MONTHLY_COUNTS = f"""
SELECT {OCEAN_BASIN} AS ocean_basin, scientific_name, year(first_day) AS year, month(first_day) AS month,
    count(*) AS sighting_count, count(*) FILTER (date_form <> 'day') AS n_recovered
FROM ({DATED_OCCURRENCES}) WHERE {HAS_VALID_COORDINATES} AND date_trunc('month', first_day) = date_trunc('month', last_day)
GROUP BY ALL"""

PERSISTENT_MODEL_VIEWS = f"""
WITH snapshots AS (
    SELECT DISTINCT species_key, ingest_date FROM bronze_records
), loads AS (
    SELECT days.ingest_date AS load_date, snapshots.species_key, max(snapshots.ingest_date) AS ingest_date
    FROM snapshots AS days JOIN snapshots ON snapshots.ingest_date <= days.ingest_date GROUP BY ALL
), loaded AS (
    SELECT * FROM {CLEAN_SNAPSHOTS} JOIN loads USING (species_key, ingest_date)
), shown AS (
    SELECT load_date, 'staging' AS model, scientific_name, (year IS NOT NULL)::INT AS dated FROM {stage_records("loaded")}
    UNION ALL SELECT load_date, 'fact', scientific_name, 1 FROM {facts("loaded")}
    UNION ALL SELECT load_date, 'mart', scientific_name, sighting_count
        FROM {mart(facts("loaded"), "load_date, ocean_basin")}
    UNION ALL SELECT load_date, unnest(['staging', 'fact', 'mart']), NULL, NULL FROM loads
)
SELECT load_date, model, count(dated) AS n_rows, count(DISTINCT scientific_name) AS n_names,
    coalesce(sum(dated), 0)::BIGINT AS n_dated
FROM shown GROUP BY ALL"""
