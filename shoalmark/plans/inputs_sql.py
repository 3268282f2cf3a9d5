"""Shared DuckDB SQL expressions and subqueries over the input tables, used by the reference queries."""

FIELDS = (
    "scientific_name, species, latitude, longitude, event_date, depth, life_stage, basis_of_record, "
    "sea_surface_temp, sea_surface_salinity, dataset_id"
)
TIEBREAK_ORDER = ", ".join(f"{name} NULLS LAST" for name in FIELDS.split(", "))
IS_VALID = (
    "occurrence_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
)
HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

OCEAN_BASIN = """CASE
    WHEN longitude <= -100 THEN 'North Pacific'
    WHEN longitude <= -60 AND latitude >= 0 THEN 'North Atlantic'
    WHEN longitude <= 20 THEN 'South Atlantic'
    WHEN longitude <= 147 THEN 'Indian Ocean'
    ELSE 'South Pacific' END"""

COMMON_NAME = """CASE
    WHEN contains(lower(scientific_name), 'dermochelys coriacea') THEN 'Leatherback'
    WHEN contains(lower(scientific_name), 'chelonia mydas') THEN 'Green Turtle'
    WHEN contains(lower(scientific_name), 'caretta caretta') THEN 'Loggerhead'
    WHEN contains(lower(scientific_name), 'eretmochelys imbricata') THEN 'Hawksbill'
    ELSE 'Other' END"""


def parse_date(expr: str) -> str:
    """Build an expression that parses a string strictly as a ``yyyy-M-d`` date, or yields null."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') AND {expr} NOT LIKE '0000%' "
        f"THEN try_cast({expr} AS DATE) END"
    )


EVENT_DAY = parse_date("trim(event_date, ' ')")


def distance_km(left: str, right: str) -> str:
    """Build an expression for the haversine distance in km between the coordinates of two table aliases."""
    return f"""(2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({left}.latitude - {right}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({left}.longitude - {right}.longitude) / 2), 2)))))"""


def json_line(json_col: str) -> str:
    """Build an expression that serializes JSON as Spark does, escaping characters above U+FFFF as surrogate pairs."""
    surrogate_pair = r"printf('\u%04X\u%04X', 55232 + unicode(wide) // 1024, 56320 + unicode(wide) % 1024)"
    return rf"""list_reduce(regexp_extract_all({json_col}, '[^\x{{0}}-\x{{ffff}}]'),
        lambda line, wide: replace(line, wide, {surrogate_pair}), {json_col}::VARCHAR)"""


def nullify_non_finite(relation: str) -> str:
    """Build a subquery that replaces NaN and infinite values with null."""
    numeric_cols = (
        "latitude",
        "longitude",
        "depth",
        "sea_surface_temp",
        "sea_surface_salinity",
    )
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in numeric_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


def clean_records(
    relation: str, keys: str = "species_key", newest_first: str = ""
) -> str:
    """Build a subquery that drops invalid rows and deduplicates by occurrence ID and ``keys``.

    Keeps the first row ordered by the ``newest_first`` column descending, if given, then by ``TIEBREAK_ORDER``.
    """
    order_by = (
        f"{newest_first} DESC, {TIEBREAK_ORDER}" if newest_first else TIEBREAK_ORDER
    )
    return f"""(SELECT * FROM {relation} WHERE {IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY occurrence_id, {keys} ORDER BY {order_by}) = 1)"""


def stage_records(relation: str) -> str:
    """Build a staging subquery that parses event dates and drops rows with null coordinates."""
    return f"""(SELECT *, year(event_date) AS year, month(event_date) AS month, depth AS depth_m
        FROM (SELECT * REPLACE ({EVENT_DAY} AS event_date) FROM {relation})
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""


def facts(relation: str) -> str:
    """Build a subquery that keeps records with a valid date and coordinates and adds their ocean basin."""
    return f"""(SELECT *, {OCEAN_BASIN} AS ocean_basin
        FROM {stage_records(relation)} WHERE {HAS_VALID_COORDINATES} AND event_date IS NOT NULL)"""


def mart(fact_relation: str, keys: str = "ocean_basin") -> str:
    """Build a subquery that aggregates facts into counts and means by ``keys``, scientific name and month."""
    return f"""(SELECT {keys}, scientific_name, year, month, count(*) AS sighting_count,
            avg(sea_surface_temp) AS avg_sst, avg(sea_surface_salinity) AS avg_sss, avg(depth) AS avg_depth
        FROM {fact_relation} GROUP BY ALL)"""


def parse_json_records(relation: str, extra_cols: str) -> str:
    """Build a subquery that parses the JSON ``record`` column into the twelve table columns, plus ``extra_cols``."""

    def parse_double(field: str) -> str:
        number_pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
        expr = f"(record ->> '{field}')"
        return f"CASE WHEN regexp_full_match({expr}, '{number_pattern}') THEN try_cast({expr} AS DOUBLE) END"

    return nullify_non_finite(
        f"""(SELECT record ->> 'id' AS occurrence_id, record ->> 'scientificName' AS scientific_name,
            record ->> 'species' AS species, {parse_double("decimalLatitude")} AS latitude,
            {parse_double("decimalLongitude")} AS longitude, record ->> 'eventDate' AS event_date,
            {parse_double("depth")} AS depth, record ->> 'lifeStage' AS life_stage,
            record ->> 'basisOfRecord' AS basis_of_record, {parse_double("sst")} AS sea_surface_temp,
            {parse_double("sss")} AS sea_surface_salinity, record ->> 'dataset_id' AS dataset_id, {extra_cols}
        FROM {relation})"""
    )


OCCURRENCES = nullify_non_finite("occurrences")
POINTS = f"(SELECT * FROM {OCCURRENCES} WHERE {HAS_VALID_COORDINATES})"
FACTS = facts(OCCURRENCES)
MART = mart(FACTS)
SERIES = f"(SELECT *, year * 12 + month - 1 AS month_index FROM {MART} WHERE scientific_name IS NOT NULL)"
SIGHTINGS = f"""(SELECT * EXCLUDE (species, species_key), {COMMON_NAME} AS common_name,
        coalesce(life_stage, 'Unknown') AS life_stage_clean
    FROM {OCCURRENCES} WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

RAW_RECORDS = nullify_non_finite(
    """(SELECT id AS occurrence_id, scientificname AS scientific_name, species, decimallatitude AS latitude,
        decimallongitude AS longitude, eventdate AS event_date, depth, lifestage AS life_stage,
        basisofrecord AS basis_of_record, sst AS sea_surface_temp, sss AS sea_surface_salinity, dataset_id,
        species_key, ingest_date, fetched_at
    FROM bronze_records)"""
)
CLEAN_SNAPSHOTS = clean_records(RAW_RECORDS, "species_key, ingest_date")
SNAPSHOT_CALENDAR = """(SELECT *, row_number() OVER days - 1 AS snapshot_no,
        lag(ingest_date) OVER days AS previous_date, lead(ingest_date) OVER days AS next_date
    FROM (SELECT species_key, ingest_date, count(*) AS n_raw FROM bronze_records GROUP BY ALL)
    WINDOW days AS (PARTITION BY species_key ORDER BY ingest_date))"""

# ``results`` is null when the HTTP status is not 200 or the body is not a JSON object.
RESPONSES = """(SELECT * EXCLUDE (body), CASE WHEN http_status = 200 AND json_type(body) = 'OBJECT' THEN
        CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results[*]') ELSE [] END
    END AS results
    FROM (SELECT *, try_cast(response_body AS JSON) AS body FROM api_pages JOIN taxa USING (taxon_id)))"""

# ``records`` is null for a malformed file (anything other than a JSON array of objects).
CHUNK_FILES = f"""(SELECT * EXCLUDE (body), CASE
        WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
        THEN json_extract(body, '$[*]') END AS records
    FROM (
        SELECT file_path, file_text, try_cast(file_text AS JSON) AS body, split_part(file_path, '/', 1) AS species_key,
            {parse_date("array_to_string(string_split(file_path, '/')[2:4], '-')")} AS ingest_date
        FROM bronze_files WHERE regexp_full_match(file_path, '[^/]+/[0-9]{{4}}/[0-9][0-9]/[0-9][0-9]/[^/]*[.]json')
    ) WHERE ingest_date IS NOT NULL AND species_key IN (SELECT species_key FROM taxa))"""
CHUNK_RECORDS = f"""(SELECT species_key, ingest_date, file_path,
    generate_subscripts(records, 1) AS record_no, unnest(records) AS record FROM {CHUNK_FILES})"""
