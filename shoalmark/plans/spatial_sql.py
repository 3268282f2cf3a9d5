"""Brute-force DuckDB SQL reference queries for ``plans.spatial``, suitable for small tables only."""

from shoalmark.plans.inputs_sql import FACTS, POINTS, distance_km, mart

_FACTS_IN_BOXES = f"""(
    SELECT facts.* EXCLUDE (ocean_basin), rule_set, basin_name AS ocean_basin
    FROM (SELECT *, row_number() OVER () AS fact_no FROM {FACTS}) facts
    JOIN (
        SELECT *, if(isfinite(min_lon), min_lon, '-inf') AS west, if(isfinite(max_lon), max_lon, 'inf') AS east,
            if(isfinite(min_lat), min_lat, '-inf') AS south, if(isfinite(max_lat), max_lat, 'inf') AS north
        FROM basin_rules
    ) ON latitude BETWEEN south AND north
        AND if(west > east, longitude >= west OR longitude <= east, longitude BETWEEN west AND east)
    QUALIFY row_number() OVER (PARTITION BY fact_no, rule_set ORDER BY rule_order, rule_id) = 1)"""

CUSTOM_BASIN_MART = f"SELECT * FROM {mart(_FACTS_IN_BOXES, 'rule_set, ocean_basin')} WHERE ocean_basin <> 'Other'"

OUTLINE_SIGHTINGS = f"""
WITH edges AS (
    SELECT outline_id, unnest(corners) AS a, unnest(corners[2:] || corners[:1]) AS b
    FROM basin_outlines
    WHERE len(corners) >= 3 AND len([1 FOR c IN corners IF isfinite(c.lon) AND isfinite(c.lat)]) = len(corners)
), inside AS (
    SELECT outline_id, point_no, species_key, dataset_id, sea_surface_temp
    FROM (SELECT *, row_number() OVER () AS point_no FROM {POINTS})
    JOIN edges ON latitude >= least(a.lat, b.lat) AND latitude < greatest(a.lat, b.lat)
    WHERE longitude < a.lon + (b.lon - a.lon) * (latitude - a.lat) / (b.lat - a.lat)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT outline_id, basin_name, count(point_no) AS n_sightings, count(DISTINCT species_key) AS n_species,
    count(DISTINCT dataset_id) AS n_datasets, avg(sea_surface_temp) AS avg_sst
FROM basin_outlines LEFT JOIN inside USING (outline_id) GROUP BY ALL"""

RANGE_SHIFT = f"""
WITH yearly AS (
    SELECT species_key, ocean_basin, year, count(*) AS n_sightings,
        count(DISTINCT (floor(latitude), floor(longitude))) AS n_cells,
        quantile_cont(latitude, [0.05, 0.5, 0.95]::DOUBLE[]) AS quantiles
    FROM {FACTS} GROUP BY ALL
)
SELECT species_key, ocean_basin, year, n_sightings, n_cells, round(quantiles[1], 9) AS lat_p05,
    round(quantiles[2], 9) AS lat_median, round(quantiles[3], 9) AS lat_p95,
    round(quantiles[2] - median_before, 9) AS median_shift
FROM yearly LEFT JOIN (SELECT species_key, ocean_basin, year + 1 AS year, quantiles[2] AS median_before FROM yearly)
    USING (species_key, ocean_basin, year)"""

CORE_HABITAT_CELLS = f"""
SELECT *, rank() OVER fullest AS density_rank,
    (sum(n_sightings) OVER fullest - sum(n_sightings) OVER (PARTITION BY species_key, n_sightings))
        / sum(n_sightings) OVER (PARTITION BY species_key) AS denser_share,
    CASE WHEN denser_share < 0.5 THEN 'core' WHEN denser_share < 0.95 THEN 'home' ELSE 'fringe' END AS habitat_zone
FROM (
    SELECT species_key, floor(longitude * 2)::BIGINT AS cell_x, floor(latitude * 2)::BIGINT AS cell_y,
        count(*) AS n_sightings
    FROM {POINTS} GROUP BY ALL
) WINDOW fullest AS (PARTITION BY species_key ORDER BY n_sightings DESC)"""

SPECIES_COOCCURRENCE = f"""
WITH occupied AS (
    SELECT year, species_key, list(DISTINCT [month, floor(latitude)::BIGINT, floor(longitude)::BIGINT]) AS units
    FROM {FACTS} GROUP BY ALL
)
SELECT year, a.species_key AS species_a, b.species_key AS species_b, len(a.units) AS n_units_a,
    len(b.units) AS n_units_b, len(list_intersect(a.units, b.units)) AS n_both,
    n_both / (n_units_a + n_units_b - n_both) AS jaccard
FROM occupied a JOIN occupied b USING (year) WHERE a.species_key < b.species_key"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY n DESC, x, y) AS cell
    FROM (
        SELECT species_key, floor(if(longitude = 180, -180, longitude) * 4)::BIGINT AS x,
            floor(latitude * 4)::BIGINT AS y, count(*) AS n
        FROM {POINTS} GROUP BY ALL HAVING n >= 3
    )
), links AS MATERIALIZED (
    SELECT a.cell, b.cell AS other FROM dense a JOIN dense b USING (species_key)
    WHERE abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 1439)
), reached AS (
    SELECT cell AS origin, cell FROM dense
    UNION SELECT origin, other FROM reached JOIN links USING (cell) WHERE origin < other
)
SELECT species_key, arg_min(x, cell) AS peak_x, arg_min(y, cell) AS peak_y, count(*) AS n_cells,
    sum(n)::BIGINT AS n_sightings
FROM dense JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY ALL) USING (cell)
GROUP BY species_key, region"""

ISOLATED_SIGHTINGS = f"""
WITH places AS (SELECT species_key, latitude, longitude, count(*) AS n_rows FROM {POINTS} GROUP BY ALL)
SELECT a.* FROM places a
JOIN (SELECT *, floor(latitude) + unnest([-1, 0, 1]) AS band FROM places) b
    ON a.species_key = b.species_key AND floor(a.latitude) = b.band
WHERE {distance_km("a", "b")} <= 100 GROUP BY ALL HAVING count(*) = 1"""

NEAREST_SST_FILL = f"""
WITH facts AS MATERIALIZED (SELECT *, row_number() OVER () AS fact_no FROM {FACTS}), nearest AS (
    SELECT a.fact_no, b.sea_surface_temp AS filled_sst, round({distance_km("a", "b")} * 1000)::BIGINT AS distance_m
    FROM facts a JOIN facts b USING (year, month)
    WHERE a.sea_surface_temp IS NULL AND filled_sst IS NOT NULL AND distance_m <= 50000
    QUALIFY row_number() OVER (PARTITION BY a.fact_no ORDER BY distance_m, filled_sst) = 1
)
SELECT occurrence_id, species_key, event_date, latitude, longitude, filled_sst, distance_m
FROM facts LEFT JOIN nearest USING (fact_no) WHERE sea_surface_temp IS NULL"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE places AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY latitude, longitude) AS place
    FROM (SELECT species_key, year, latitude, longitude, count(*) AS n_sightings FROM {FACTS} GROUP BY ALL)
), near AS MATERIALIZED (
    SELECT a.place, b.place AS other, b.n_sightings
    FROM places a JOIN (SELECT *, floor(latitude * 4) + unnest([-1, 0, 1]) AS band FROM places) b
        ON a.species_key = b.species_key AND a.year = b.year AND floor(a.latitude * 4) = b.band
    WHERE {distance_km("a", "b")} <= 25
), core AS MATERIALIZED (
    SELECT place FROM near GROUP BY place HAVING sum(n_sightings) >= 5
), links AS MATERIALIZED (
    SELECT place, other FROM near WHERE place IN (FROM core) AND other IN (FROM core)
), reached AS (
    SELECT place AS origin, place FROM links GROUP BY place HAVING place = min(other)
    UNION SELECT origin, other FROM reached JOIN links USING (place) WHERE origin < other
), named AS (
    SELECT near.place, min(origin) AS origin FROM near JOIN reached ON reached.place = near.other GROUP BY ALL
)
SELECT places.* EXCLUDE (place),
    CASE WHEN places.place IN (FROM core) THEN 'core' WHEN origin IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
    smallest.latitude AS cluster_latitude, smallest.longitude AS cluster_longitude
FROM places LEFT JOIN named ON named.place = places.place LEFT JOIN places smallest ON smallest.place = origin"""
