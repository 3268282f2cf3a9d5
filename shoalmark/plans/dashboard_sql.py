"""DuckDB reference queries for ``plans.dashboard``."""

from shoalmark.plans.inputs_sql import COMMON_NAME, MART, POINTS, SIGHTINGS

_KPI_AGGREGATES = """count(*) AS total_sightings, avg(sea_surface_temp) AS avg_sst, avg(depth) AS avg_depth,
    count(DISTINCT dataset_id) AS unique_datasets"""

HEADLINE_FIGURES = f"""
SELECT *, format('{{:,}}', total_sightings) AS total_text, printf('%.1f', avg_sst) AS sst_text,
    printf('%.1f', avg_depth) AS depth_text
FROM (SELECT {_KPI_AGGREGATES} FROM {SIGHTINGS})"""

FILTERED_SIGHTINGS = f"""
SELECT * FROM {SIGHTINGS}
WHERE common_name IN ('Leatherback', 'Green Turtle', 'Other') AND life_stage_clean IN ('adult', 'juvenile', 'Unknown')
"""

FACET_VALUES = f"""
SELECT life_stage_clean, row_number() OVER (ORDER BY life_stage_clean) AS sort_order
FROM {SIGHTINGS} GROUP BY life_stage_clean"""

LIFE_STAGE_COUNTS = f"""
SELECT life_stage_clean, count(*) AS n_sightings,
    row_number() OVER (ORDER BY count(*) DESC, life_stage_clean) AS sort_order
FROM {SIGHTINGS} GROUP BY life_stage_clean"""

MEASURE_HISTOGRAMS = f"""
WITH measured AS (
    SELECT measure, v, min(v) OVER (PARTITION BY measure) AS low, max(v) OVER (PARTITION BY measure) AS high
    FROM (SELECT sea_surface_temp, depth FROM {SIGHTINGS}) UNPIVOT (v FOR measure IN (sea_surface_temp, depth))
), binned AS (
    SELECT *, if(low = high, 1, least(40, 1 + floor(40 * (v - low) / (high - low))))::BIGINT AS bin FROM measured
)
SELECT measure, bin, round(low + (bin - 1) * (high - low) / 40, 9) AS lo, round(low + bin * (high - low) / 40, 9) AS hi,
    count(*) AS n_values
FROM binned GROUP BY ALL"""

MAP_POINTS = f"SELECT latitude, longitude FROM {SIGHTINGS}"

SST_DEPTH_PAIRS = f"""
SELECT sea_surface_temp, depth, common_name FROM {SIGHTINGS} WHERE sea_surface_temp IS NOT NULL AND depth IS NOT NULL"""

BASIN_TIMELINE = f"""
SELECT make_date(year, month, 1) AS month_start, ocean_basin, scientific_name, sighting_count FROM {MART}"""

FACET_CUBE = f"""
SELECT common_name, life_stage_clean, {_KPI_AGGREGATES}
FROM {SIGHTINGS} GROUP BY CUBE (common_name, life_stage_clean) HAVING count(*) > 0"""

MAP_GRID_PYRAMID = f"""
SELECT zoom::BIGINT AS zoom, floor(longitude / side)::BIGINT AS cell_x, floor(latitude / side)::BIGINT AS cell_y,
    {COMMON_NAME} AS common_name, count(*) AS n_sightings, avg(latitude) AS mean_latitude,
    avg(longitude) AS mean_longitude
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS zoom, unnest([16, 4, 1, 0.25, 0.0625]) AS side FROM {POINTS})
GROUP BY ALL"""
