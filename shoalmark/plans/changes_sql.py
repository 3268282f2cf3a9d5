"""DuckDB reference queries for ``plans.changes``."""

from shoalmark.plans.inputs_sql import (
    CLEAN_SNAPSHOTS,
    FIELDS,
    OCCURRENCES,
    RAW_RECORDS,
    SNAPSHOT_CALENDAR,
    clean_records,
    facts,
    mart,
)
from shoalmark.schemas import RECORD_FIELDS

OCCURRENCE_UPSERT = f"""
WITH target AS {clean_records(OCCURRENCES)},
source AS (SELECT occurrence_id, {FIELDS}, species_key FROM {clean_records(RAW_RECORDS, newest_first="ingest_date")})
SELECT *, 'kept' AS merge_action FROM target ANTI JOIN source USING (occurrence_id, species_key)
UNION ALL SELECT *, 'inserted' FROM source ANTI JOIN target USING (occurrence_id, species_key)
UNION ALL SELECT *, 'unchanged' FROM (FROM source INTERSECT FROM target)
UNION ALL SELECT *, 'updated' FROM (FROM source EXCEPT FROM target) SEMI JOIN target USING (occurrence_id, species_key)
"""

MART_INCREMENTAL_UPDATE = f"""
SELECT merged.*, coalesce(earlier.sighting_count, 0) AS previous_count
FROM {mart(facts(f"({OCCURRENCE_UPSERT})"))} merged
LEFT JOIN {mart(facts(clean_records(OCCURRENCES)))} earlier
    ON merged.ocean_basin = earlier.ocean_basin AND merged.scientific_name IS NOT DISTINCT FROM earlier.scientific_name
    AND merged.year = earlier.year AND merged.month = earlier.month"""

_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN later.{field.column} IS DISTINCT FROM earlier.{field.column} THEN '{field.raw_column}' END"
    for field in RECORD_FIELDS[1:]
)

SNAPSHOT_CHANGES = f"""
WITH later AS {CLEAN_SNAPSHOTS}, days AS {SNAPSHOT_CALENDAR},
earlier AS (
    SELECT occurrence_id, {FIELDS}, species_key, next_date AS ingest_date
    FROM later JOIN days USING (species_key, ingest_date)
), compared AS (
    SELECT species_key, ingest_date, occurrence_id, concat_ws(',', {_DIFFERING_FIELDS}) AS differing,
        CASE WHEN earlier.latitude IS NULL THEN 'added' WHEN later.latitude IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type
    FROM later FULL JOIN earlier USING (species_key, ingest_date, occurrence_id)
)
SELECT species_key, ingest_date, occurrence_id, previous_date, change_type,
    CASE WHEN change_type = 'changed' THEN differing END AS changed_fields
FROM compared JOIN days USING (species_key, ingest_date) WHERE previous_date IS NOT NULL AND differing <> ''"""

OCCURRENCE_HISTORY = f"""
SELECT occurrence_id, {FIELDS}, species_key, min(ingest_date) AS valid_from,
    last(next_date ORDER BY ingest_date) AS valid_to
FROM (
    SELECT *,
        snapshot_no - row_number() OVER (PARTITION BY occurrence_id, species_key, {FIELDS} ORDER BY ingest_date) AS run
    FROM {CLEAN_SNAPSHOTS} JOIN {SNAPSHOT_CALENDAR} USING (species_key, ingest_date)
) GROUP BY occurrence_id, {FIELDS}, species_key, run"""

MART_REVISIONS = f"""
SELECT species_key, days.ingest_date, ocean_basin, year, month,
    count(*) FILTER (facts.ingest_date = previous_date) AS old_count,
    count(*) FILTER (facts.ingest_date = days.ingest_date) AS new_count
FROM {SNAPSHOT_CALENDAR} days JOIN {facts(CLEAN_SNAPSHOTS)} facts USING (species_key)
WHERE previous_date IS NOT NULL GROUP BY ALL HAVING old_count <> new_count"""
