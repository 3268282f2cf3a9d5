"""Column lists and schemas shared across pipeline stages."""

from typing import NamedTuple


class RecordField(NamedTuple):
    """One field of an occurrence record."""

    json_name: str
    column: str
    sql_type: str

    @property
    def raw_column(self) -> str:
        """The field's column name in raw record tables."""
        return self.json_name.lower()


# Fields extracted from each source record: JSON name, column in the cleaned table, SQL type.
RECORD_FIELDS = (
    RecordField("id", "occurrence_id", "string"),
    RecordField("scientificName", "scientific_name", "string"),
    RecordField("species", "species", "string"),
    RecordField("decimalLatitude", "latitude", "double"),
    RecordField("decimalLongitude", "longitude", "double"),
    RecordField("eventDate", "event_date", "string"),
    RecordField("depth", "depth", "double"),
    RecordField("lifeStage", "life_stage", "string"),
    RecordField("basisOfRecord", "basis_of_record", "string"),
    RecordField("sst", "sea_surface_temp", "double"),
    RecordField("sss", "sea_surface_salinity", "double"),
    RecordField("dataset_id", "dataset_id", "string"),
)

RECORD_COLUMNS = [field.column for field in RECORD_FIELDS]
VALUE_COLUMNS = RECORD_COLUMNS[1:]
NUMERIC_COLUMNS = [
    field.column for field in RECORD_FIELDS if field.sql_type == "double"
]
OCCURRENCE_COLUMNS = [*RECORD_COLUMNS, "species_key"]

# The id comes first because Spark's sort is fastest when the leading key has high cardinality.
RECORD_KEY = ["occurrence_id", "species_key"]
SNAPSHOT_KEY = ["species_key", "ingest_date"]
SERIES_KEY = ["ocean_basin", "scientific_name"]
MART_KEY = [*SERIES_KEY, "year", "month"]
COORDINATE_COLUMNS = ["latitude", "longitude"]

RECORD_SCHEMA = ", ".join(f"{field.column} {field.sql_type}" for field in RECORD_FIELDS)
OCCURRENCES_SCHEMA = f"{RECORD_SCHEMA}, species_key string"
SILVER_SCHEMA = f"{OCCURRENCES_SCHEMA}, ingest_date date"
BRONZE_RECORDS_SCHEMA = (
    ", ".join(f"{field.raw_column} {field.sql_type}" for field in RECORD_FIELDS)
    + ", species_key string, ingest_date date, fetched_at timestamp"
)
BRONZE_FILES_SCHEMA = "file_path string, written_at timestamp, file_text string"
API_PAGES_SCHEMA = (
    "request_id bigint, fetch_id bigint, taxon_id bigint, run_date date, requested_at timestamp, "
    "page_offset bigint, page_size int, http_status int, response_body string"
)
TAXA_SCHEMA = "taxon_id bigint, species_key string"
BASIN_RULES_SCHEMA = (
    "rule_id bigint, rule_set string, rule_order int, basin_name string, "
    "min_lon double, max_lon double, min_lat double, max_lat double"
)
BASIN_OUTLINES_SCHEMA = "outline_id bigint, basin_name string, corners array<struct<lon: double, lat: double>>"
MART_SCHEMA = (
    "ocean_basin string, scientific_name string, year bigint, month bigint, "
    "sighting_count bigint, avg_sst double, avg_sss double, avg_depth double"
)
