"""DuckDB reference queries for ``plans.audits``."""

from shoalmark.plans.inputs_sql import (
    EVENT_DAY,
    FACTS,
    FIELDS,
    HAS_VALID_COORDINATES,
    OCCURRENCES,
    parse_date,
    distance_km,
)

_EVENT_KEY = "species_key, event_date, latitude, longitude"

DATASET_SCORECARD = f"""
SELECT dataset_id, count(*) AS n_rows, count(DISTINCT occurrence_id) AS n_ids,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS n_no_coordinates,
    count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL AND NOT on_globe) AS n_out_of_range,
    count(*) FILTER (latitude = 0 AND longitude = 0) AS n_zero_point,
    count(*) - count(event_day) AS n_undated, count(*) - count(sea_surface_temp) AS n_no_sst,
    count(*) - count(life_stage) AS n_no_life_stage, count(event_day) FILTER (on_globe) AS n_facts,
    min(event_day) FILTER (on_globe) AS first_date, max(event_day) FILTER (on_globe) AS last_date
FROM (SELECT *, {EVENT_DAY} AS event_day, {HAS_VALID_COORDINATES} AS on_globe FROM {OCCURRENCES}) GROUP BY ALL"""

DATED_OCCURRENCES = f"""
WITH readings AS (
    SELECT *, {parse_date("written")} AS plain_day,
        {parse_date("regexp_extract(written, '^([0-9-]+)[T ][0-9][0-9]:[0-9][0-9]', 1)")} AS stamped_day,
        {parse_date("regexp_extract(written, '^([^/]*)/([^/]*)$', 1)")} AS range_start,
        {parse_date("regexp_extract(written, '^([^/]*)/([^/]*)$', 2)")} AS range_end,
        CASE WHEN length(written) = 7 THEN {parse_date("(written || '-01')")} END AS month_start,
        {parse_date("(written || '-01-01')")} AS year_start
    FROM (SELECT *, trim(event_date, ' ') AS written FROM occurrences)
)
SELECT *,
    CASE WHEN coalesce(written, '') = '' THEN 'missing' WHEN plain_day IS NOT NULL THEN 'day'
        WHEN stamped_day IS NOT NULL THEN 'timestamp' WHEN range_start <= range_end THEN 'range'
        WHEN month_start IS NOT NULL THEN 'month' WHEN year_start IS NOT NULL THEN 'year' ELSE 'invalid' END
        AS date_form,
    coalesce(plain_day, stamped_day, if(date_form = 'range', range_start, NULL), month_start, year_start) AS first_day,
    coalesce(plain_day, stamped_day, if(date_form = 'range', range_end, NULL), last_day(month_start),
        make_date(year(year_start), 12, 31)) AS last_day
FROM readings"""

EVENT_DATE_RECOVERY = f"""
SELECT occurrence_id, species_key, event_date, date_form, first_day, last_day FROM ({DATED_OCCURRENCES})"""

ID_CONFLICTS = f"""
SELECT occurrence_id, count(*) AS n_rows, count(DISTINCT species_key) AS n_species,
    count(DISTINCT row({FIELDS})) AS n_versions,
    CASE WHEN n_species > 1 THEN 'cross_species' WHEN n_versions > 1 THEN 'conflicting' ELSE 'identical' END
        AS conflict_type
FROM {OCCURRENCES} WHERE occurrence_id IS NOT NULL GROUP BY occurrence_id HAVING n_rows > 1"""

SPECIES_NAME_AUDIT = r"""
WITH spellings AS (
    SELECT species_key, scientific_name, replace(species_key, '_', ' ') AS own_pattern,
        trim(regexp_replace(lower(scientific_name), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' ') AS clean_name,
        count(*) AS n_rows, count(DISTINCT dataset_id) AS n_datasets
    FROM occurrences GROUP BY ALL
)
SELECT species_key, scientific_name, clean_name,
    CASE WHEN coalesce(clean_name, '') = '' THEN 'missing' WHEN clean_name = own_pattern THEN 'match'
        WHEN EXISTS (
            FROM taxa WHERE taxa.species_key <> spellings.species_key
                AND contains(clean_name, replace(taxa.species_key, '_', ' '))
        ) THEN 'other_species'
        WHEN contains(clean_name, own_pattern) THEN 'variant' ELSE 'unrecognised' END AS verdict,
    n_rows, n_datasets
FROM spellings"""

MEASURE_OUTLIERS = f"""
WITH measures AS (
    FROM (SELECT occurrence_id, species_key, ocean_basin, sea_surface_temp, sea_surface_salinity, depth FROM {FACTS})
    UNPIVOT (measured FOR measure IN (sea_surface_temp, sea_surface_salinity, depth))
)
SELECT * FROM measures JOIN (
    SELECT species_key, ocean_basin, measure, quantile_cont(measured, 0.25) AS q1, quantile_cont(measured, 0.75) AS q3
    FROM measures GROUP BY ALL
) USING (species_key, ocean_basin, measure)
WHERE measured < q1 - 3 * (q3 - q1) - 1e-6 OR measured > q3 + 3 * (q3 - q1) + 1e-6"""

CROSS_DATASET_DEDUP = f"""
WITH facts AS MATERIALIZED {FACTS}, rulings AS (
    SELECT {_EVENT_KEY}, first(dataset_id ORDER BY n DESC, dataset_id) AS winner, count(*) AS n_datasets
    FROM (SELECT {_EVENT_KEY}, dataset_id, count(*) AS n FROM facts WHERE dataset_id IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT occurrence_id, {_EVENT_KEY}, dataset_id, coalesce(n_datasets, 0) AS n_datasets
FROM facts LEFT JOIN rulings USING ({_EVENT_KEY}) WHERE dataset_id IS NULL OR dataset_id = winner"""

DATASET_OVERLAP = f"""
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_id) AS n_events
    FROM (SELECT DISTINCT {_EVENT_KEY}, dataset_id FROM {FACTS})
)
SELECT a.dataset_id AS dataset_a, b.dataset_id AS dataset_b, a.n_events AS n_events_a, b.n_events AS n_events_b,
    count(*) AS n_shared, count(*) / least(a.n_events, b.n_events) AS containment
FROM holdings a JOIN holdings b USING ({_EVENT_KEY}) WHERE a.dataset_id < b.dataset_id GROUP BY 1, 2, 3, 4"""

NEAR_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE facts AS MATERIALIZED (SELECT DISTINCT occurrence_id, {_EVENT_KEY}, dataset_id FROM {FACTS}),
links AS MATERIALIZED (
    SELECT DISTINCT species_key, a.occurrence_id AS src, b.occurrence_id AS dst
    FROM facts a JOIN facts b USING (species_key, event_date)
    WHERE a.occurrence_id <> b.occurrence_id AND a.dataset_id <> b.dataset_id AND {distance_km("a", "b")} <= 1
), reached AS (
    SELECT species_key, src AS origin, src FROM links
    UNION SELECT species_key, origin, dst FROM reached JOIN links USING (species_key, src) WHERE origin < dst
)
SELECT *, count(*) OVER (PARTITION BY species_key, cluster_id) AS cluster_size
FROM (SELECT species_key, src AS occurrence_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)"""

COORDINATE_REPAIRS = f"""
WITH located AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM {OCCURRENCES} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), readings AS (
    SELECT row_no, species_key,
        unnest(['published', 'swap', 'negate_latitude', 'negate_longitude', 'wrap_longitude']) AS repair,
        unnest([latitude, longitude, -latitude, latitude, latitude]) AS north,
        unnest([longitude, latitude, longitude, -longitude, longitude - 360]) AS east
    FROM located
), supported AS (
    SELECT *, count(*) FILTER (repair = 'published')
        OVER (PARTITION BY species_key, floor(north / 2)::BIGINT, floor(east / 2)::BIGINT) AS n
    FROM readings WHERE north BETWEEN -90 AND 90 AND east BETWEEN -180 AND 180
), best AS (
    SELECT row_no, repair, north AS repaired_latitude, east AS repaired_longitude,
        max(if(repair = 'published', n, 0)) OVER (PARTITION BY row_no) AS n_here, n AS n_there
    FROM supported QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY n DESC, repair DESC) = 1
)
SELECT occurrence_id, species_key, dataset_id, latitude, longitude, best.* EXCLUDE (row_no)
FROM located JOIN best USING (row_no) WHERE n_there >= greatest(20 * n_here, 1)"""
