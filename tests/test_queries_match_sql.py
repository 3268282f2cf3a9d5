"""Tests that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from shoalmark.plans import (
    audits,
    audits_sql,
    changes,
    changes_sql,
    dashboard,
    dashboard_sql,
    ingest,
    ingest_sql,
    series,
    series_sql,
    spatial,
    spatial_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_same_table, run_sql

SQL_BY_QUERY = {
    warehouse.weekly_refresh_resume: warehouse_sql.WEEKLY_MART,
    warehouse.lasting_model_views: warehouse_sql.PERSISTENT_MODEL_VIEWS,
    warehouse.warehouse_load: warehouse_sql.WAREHOUSE_LOAD,
    warehouse.warehouse_repair: warehouse_sql.WAREHOUSE_REPAIR,
    warehouse.staging_occurrences: warehouse_sql.STAGING_OCCURRENCES,
    warehouse.sighting_facts: warehouse_sql.SIGHTING_FACTS,
    warehouse.monthly_basin_mart: warehouse_sql.MONTHLY_BASIN_MART,
    warehouse.quality_gate: warehouse_sql.QUALITY_GATE,
    warehouse.mart_rollup: warehouse_sql.MART_ROLLUP,
    warehouse.recovered_monthly_counts: warehouse_sql.RECOVERED_MONTHLY_COUNTS,
    ingest.bronze_ingest: ingest_sql.BRONZE_INGEST,
    ingest.fetch_audit: ingest_sql.FETCH_AUDIT,
    ingest.capped_fetch: ingest_sql.CAPPED_FETCH,
    ingest.silver_transform: ingest_sql.SILVER_TRANSFORM,
    ingest.silver_atomic_refresh: ingest_sql.SILVER_ATOMIC_REFRESH,
    ingest.stage_counts: ingest_sql.STAGE_COUNTS,
    ingest.raw_quality_checks: ingest_sql.RAW_QUALITY_CHECKS,
    ingest.bronze_compaction: ingest_sql.BRONZE_COMPACTION,
    ingest.bronze_quarantine: ingest_sql.BRONZE_QUARANTINE,
    ingest.bronze_schema_drift: ingest_sql.BRONZE_SCHEMA_DRIFT,
    dashboard.dashboard_refresh: dashboard_sql.HEADLINE_FIGURES,
    dashboard.filtered_sightings: dashboard_sql.FILTERED_SIGHTINGS,
    dashboard.facet_values: dashboard_sql.FACET_VALUES,
    dashboard.life_stage_counts: dashboard_sql.LIFE_STAGE_COUNTS,
    dashboard.measure_histograms: dashboard_sql.MEASURE_HISTOGRAMS,
    dashboard.map_points: dashboard_sql.MAP_POINTS,
    dashboard.sst_depth_pairs: dashboard_sql.SST_DEPTH_PAIRS,
    dashboard.basin_timeline: dashboard_sql.BASIN_TIMELINE,
    dashboard.facet_cube: dashboard_sql.FACET_CUBE,
    dashboard.map_grid_pyramid: dashboard_sql.MAP_GRID_PYRAMID,
    changes.occurrence_upsert: changes_sql.OCCURRENCE_UPSERT,
    changes.mart_incremental_update: changes_sql.MART_INCREMENTAL_UPDATE,
    changes.snapshot_changes: changes_sql.SNAPSHOT_CHANGES,
    changes.occurrence_history: changes_sql.OCCURRENCE_HISTORY,
    changes.mart_revisions: changes_sql.MART_REVISIONS,
    audits.dataset_scorecard: audits_sql.DATASET_SCORECARD,
    audits.event_date_recovery: audits_sql.EVENT_DATE_RECOVERY,
    audits.id_conflicts: audits_sql.ID_CONFLICTS,
    audits.species_name_audit: audits_sql.SPECIES_NAME_AUDIT,
    audits.measure_outliers: audits_sql.MEASURE_OUTLIERS,
    audits.cross_dataset_dedup: audits_sql.CROSS_DATASET_DEDUP,
    audits.dataset_overlap: audits_sql.DATASET_OVERLAP,
    audits.near_duplicate_clusters: audits_sql.NEAR_DUPLICATE_CLUSTERS,
    audits.coordinate_repairs: audits_sql.COORDINATE_REPAIRS,
    spatial.custom_basin_mart: spatial_sql.CUSTOM_BASIN_MART,
    spatial.outline_sightings: spatial_sql.OUTLINE_SIGHTINGS,
    spatial.range_shift: spatial_sql.RANGE_SHIFT,
    spatial.core_habitat_cells: spatial_sql.CORE_HABITAT_CELLS,
    spatial.species_cooccurrence: spatial_sql.SPECIES_COOCCURRENCE,
    spatial.hotspot_regions: spatial_sql.HOTSPOT_REGIONS,
    spatial.isolated_sightings: spatial_sql.ISOLATED_SIGHTINGS,
    spatial.nearest_sst_fill: spatial_sql.NEAREST_SST_FILL,
    spatial.density_clusters: spatial_sql.DENSITY_CLUSTERS,
    series.eligible_series: series_sql.ELIGIBLE_SERIES,
    series.calendar_series: series_sql.CALENDAR_SERIES,
    series.seasonal_profile: series_sql.SEASONAL_PROFILE,
    series.sighting_trends: series_sql.SIGHTING_TRENDS,
    series.level_shifts: series_sql.LEVEL_SHIFTS,
    series.sst_count_correlation: series_sql.SST_COUNT_CORRELATION,
    series.season_timing: series_sql.SEASON_TIMING,
    series.detection_rates: series_sql.DETECTION_RATES,
    streams.stream_page_landing: streams_sql.LANDED_PAGES,
    streams.stream_file_cleaning: streams_sql.CLEANED_FILES,
    streams.stream_silver_upsert: streams_sql.LATEST_RECORDS,
    streams.stream_new_occurrences: streams_sql.NEW_OCCURRENCES,
    streams.stream_monthly_mart: streams_sql.LATEST_MONTHLY_MART,
    streams.stream_quality_windows: streams_sql.QUALITY_WINDOWS,
    streams.stream_surge_alerts: streams_sql.SURGE_ALERTS,
}

DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, run_ahead):
    def prepare(query, tables):
        data_dir = request.getfixturevalue(tables)
        return lambda session: query(session, data_dir).toArrow()

    return run_ahead(prepare)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(request, results, query, tables):
    actual = results[request.node].result()
    expected = run_sql(SQL_BY_QUERY[query], request.getfixturevalue(tables))
    assert_same_table(actual, expected)
    assert len(actual) > 0 or tables == "empty_dir"
