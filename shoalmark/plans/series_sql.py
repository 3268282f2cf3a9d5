"""DuckDB SQL reference queries for ``plans.series``."""

from shoalmark.plans.inputs_sql import FACTS, SERIES

_GAP_FILLED_SERIES = f"""(
    SELECT ocean_basin, scientific_name, n_observed, month_index, coalesce(sighting_count, 0) AS sighting_count,
        make_date(month_index // 12, month_index % 12 + 1, 1) AS month_start
    FROM (
        SELECT ocean_basin, scientific_name, count(*) AS n_observed,
            unnest(range(min(month_index), max(month_index) + 1)) AS month_index
        FROM {SERIES} GROUP BY ocean_basin, scientific_name
    ) LEFT JOIN {SERIES} USING (ocean_basin, scientific_name, month_index))"""

_SERIES_WINDOW = (
    "in_order AS (PARTITION BY ocean_basin, scientific_name ORDER BY month_index)"
)

ELIGIBLE_SERIES = f"""
SELECT ocean_basin, scientific_name, count(*) AS n_months, min(make_date(year, month, 1)) AS first_month,
    max(make_date(year, month, 1)) AS last_month, max(month_index) - min(month_index) + 1 - count(*) AS missing_months,
    coalesce(max(gap), 0) AS longest_gap, count(*) >= 24 AS eligible
FROM (SELECT *, lead(month_index) OVER in_order - month_index - 1 AS gap FROM {SERIES} WINDOW {_SERIES_WINDOW})
GROUP BY ALL"""

CALENDAR_SERIES = f"""
SELECT ocean_basin, scientific_name, month_start, sighting_count,
    lag(sighting_count, 12) OVER in_order AS count_year_before,
    CASE WHEN row_number() OVER in_order > 11 THEN sum(sighting_count) OVER (in_order ROWS 11 PRECEDING) END::BIGINT
        AS rolling_12
FROM {_GAP_FILLED_SERIES} WINDOW {_SERIES_WINDOW}"""

SEASONAL_PROFILE = f"""
WITH facts AS MATERIALIZED {FACTS}, pooled AS (
    SELECT ocean_basin, species_key, month, count(year) AS n_sightings, count(DISTINCT year) AS n_years,
        avg(sea_surface_temp) AS avg_sst
    FROM (SELECT *, unnest(range(1, 13)) AS month FROM (SELECT DISTINCT ocean_basin, species_key FROM facts))
    LEFT JOIN facts USING (ocean_basin, species_key, month) GROUP BY ALL
)
SELECT * EXCLUDE (avg_sst), n_sightings / sum(n_sightings) OVER profile AS share, avg_sst,
    row_number() OVER (profile ORDER BY n_sightings DESC, month) = 1 AS is_peak
FROM pooled WINDOW profile AS (PARTITION BY ocean_basin, species_key)"""

SIGHTING_TRENDS = f"""
WITH months AS MATERIALIZED (SELECT *, month_index % 12 AS calendar_month FROM {_GAP_FILLED_SERIES} WHERE n_observed >= 24)
SELECT ocean_basin, scientific_name, count(*) AS n_pairs, sum(sign(slope))::BIGINT AS kendall_s,
    median(slope) AS slope_per_year
FROM (
    SELECT ocean_basin, scientific_name,
        (b.sighting_count - a.sighting_count) / ((b.month_index - a.month_index) // 12) AS slope
    FROM months a JOIN months b USING (ocean_basin, scientific_name, calendar_month) WHERE a.month_index < b.month_index
) GROUP BY ALL"""

LEVEL_SHIFTS = f"""
WITH cuts AS (
    SELECT ocean_basin, scientific_name, month_start AS shift_month,
        avg(sighting_count) OVER earlier AS mean_before, avg(sighting_count) OVER later AS mean_after,
        count(*) OVER earlier * var_pop(sighting_count) OVER earlier
            + count(*) OVER later * var_pop(sighting_count) OVER later AS error
    FROM {_GAP_FILLED_SERIES} WHERE n_observed >= 24
    WINDOW {_SERIES_WINDOW}, earlier AS (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 12 AND count(*) OVER later >= 12
), best AS (
    FROM cuts QUALIFY error <= min(error) OVER (PARTITION BY ocean_basin, scientific_name) * (1 + 1e-9)
)
SELECT * EXCLUDE (error) FROM best
QUALIFY row_number() OVER (PARTITION BY ocean_basin, scientific_name ORDER BY shift_month) = 1"""

SST_COUNT_CORRELATION = f"""
WITH monthly AS (
    SELECT ocean_basin, species_key, year * 12 + month AS month_index, count(*) AS n, avg(sea_surface_temp) AS sst
    FROM {FACTS} GROUP BY ALL
), pairs AS (
    SELECT a.ocean_basin, a.species_key, lag_months, if(b.sst IS NULL, NULL, a.n) AS n, b.sst
    FROM (SELECT *, unnest(range(4)) AS lag_months FROM monthly) a
    LEFT JOIN monthly b ON a.ocean_basin = b.ocean_basin AND a.species_key = b.species_key
        AND a.month_index - lag_months = b.month_index
)
SELECT ocean_basin, species_key, lag_months, count(sst) AS n_pairs,
    CASE WHEN count(sst) >= 3 AND max(n) > min(n) AND max(sst) - min(sst) >= 1e-9 THEN round(corr(n, sst), 9) END
        AS correlation
FROM pairs GROUP BY ALL"""

SEASON_TIMING = f"""
WITH centres AS (
    SELECT ocean_basin, species_key, year, count(*) AS n_sightings,
        atan2(avg(sin(angle)), avg(cos(angle))) / (2 * pi()) * 365.25 AS centre,
        sqrt(avg(sin(angle)) ** 2 + avg(cos(angle)) ** 2) AS concentration
    FROM (SELECT *, dayofyear(event_date) / 365.25 * 2 * pi() AS angle FROM {FACTS})
    GROUP BY ocean_basin, species_key, ROLLUP (year)
)
SELECT ocean_basin, species_key, yearly.year, yearly.n_sightings,
    round((yearly.centre + 365.25) % 365.25, 6) AS centre_day, round(yearly.concentration, 6) AS concentration,
    round((yearly.centre - pooled.centre + 1.5 * 365.25) % 365.25 - 0.5 * 365.25, 6) AS days_late
FROM centres yearly JOIN centres pooled USING (ocean_basin, species_key)
WHERE yearly.year IS NOT NULL AND pooled.year IS NULL"""

DETECTION_RATES = f"""
WITH facts AS MATERIALIZED {FACTS}
SELECT *, n_detections / n_visits AS detection_rate
FROM (
    SELECT ocean_basin, year, month, species_key, count(*) AS sighting_count,
        count(DISTINCT (event_date, dataset_id)) AS n_detections
    FROM facts GROUP BY ALL
) JOIN (
    SELECT ocean_basin, year, month, count(DISTINCT (event_date, dataset_id)) AS n_visits FROM facts GROUP BY ALL
) USING (ocean_basin, year, month)"""
