"""Tests for the dashboard feeds and the stratified map sample."""

import math
from collections import Counter

import numpy as np
import pytest

from shoalmark.jobs.dashboard import refresh_dashboard
from shoalmark.lake import Lake
from shoalmark.operators import explore
from shoalmark.operators.grids import stratified_sample
from shoalmark.plans import inputs
from shoalmark.plans.dashboard import map_sample
from shoalmark.plans.inputs_sql import COMMON_NAME, POINTS
from shoalmark.sources.tables import read_table
from tests.support import assert_same_rows, occurrence, rows, run_sql, table, to_tuples


def make_sightings(spark, records):
    return explore.label_sightings(table(spark, "occurrences", records))


def test_rerun_overwrites_feeds_using_new_filters(spark, lake):
    records = [
        occurrence(life_stage="adult", depth=2.0, sea_surface_temp=25.0),
        occurrence(life_stage="adult", scientific_name="Caretta caretta", latitude=1.0),
        occurrence(latitude=2.0),
    ]
    occurrences_df = table(spark, "occurrences", records)
    assert refresh_dashboard(lake, occurrences_df)["map_points"].count() == 3
    feeds = refresh_dashboard(lake, occurrences_df, ["Green Turtle"], ["adult"])
    rows_by_feed = {name: rows(feed_df) for name, feed_df in feeds.items()}
    assert [row[-1] for row in rows_by_feed.pop("basin_timeline")] == [1, 2]
    assert rows_by_feed == {
        "headline_figures": [(1, 25.0, 2.0, 1, "1", "25.0", "2.0")],
        "facet_values": [("Unknown", 1), ("adult", 2)],
        "life_stage_counts": [("adult", 1, 1)],
        "measure_histograms": [
            ("depth", 1, 2.0, 2.0, 1),
            ("sea_surface_temp", 1, 25.0, 25.0, 1),
        ],
        "map_points": [(10.0, -70.0)],
        "sst_depth_pairs": [(25.0, 2.0, "Green Turtle")],
    }


def test_feeds_built_from_aggregates_match_feeds_built_from_sightings(
    spark, lake, awkward_dir, monkeypatch
):
    def spy_store(self, feed_df, *path_parts):
        if any("occurrences.parquet" in path for path in feed_df.inputFiles()):
            feeds_scanning_source.add(path_parts[-1])
        return original_store(self, feed_df, *path_parts)

    feeds_scanning_source = set()
    original_store = Lake.store
    occurrences_df = read_table(spark, awkward_dir, "occurrences")
    monkeypatch.setattr(Lake, "store", spy_store)
    feeds = refresh_dashboard(lake, occurrences_df, ["Green Turtle"])
    sightings_df = explore.label_sightings(occurrences_df)
    assert feeds_scanning_source == {
        "map_points",
        "sst_depth_pairs",
        "basin_timeline",
        "measure_histograms",
    }

    filtered_df = explore.select_facets(sightings_df, ["Green Turtle"])
    for name, expected_df in {
        "headline_figures": explore.headline_figures(filtered_df),
        "facet_values": explore.life_stage_choices(sightings_df),
        "life_stage_counts": explore.count_life_stages(filtered_df),
        "measure_histograms": explore.histograms(filtered_df),
    }.items():
        assert_same_rows(feeds[name].collect(), expected_df.collect())


def test_empty_filter_list_selects_no_rows(spark):
    empty_df = explore.select_facets(
        make_sightings(spark, [occurrence()]), life_stages=[]
    )
    assert rows(explore.headline_figures(empty_df)) == [
        (0, None, None, 0, "0", None, None)
    ]


def test_only_total_has_thousands_separators(spark):
    kpis_df = explore.headline_figures(
        make_sightings(spark, [occurrence(depth=1234.56)] * 1001)
    )
    assert rows(kpis_df, "total_text", "depth_text") == [("1,001", "1234.6")]


def test_histogram_maximum_falls_in_last_bin(spark):
    sightings_df = make_sightings(
        spark, [occurrence(depth=depth) for depth in (0.0, 2.5, 10.0, math.inf, None)]
    )
    assert rows(explore.histograms(sightings_df), "bin", "lo", "hi") == [
        (1, 0.0, 0.25),
        (11, 2.5, 2.75),
        (40, 9.75, 10.0),
    ]


def test_timeline_is_sorted_by_month(spark, sample_dir):
    months = [
        row.month_start
        for row in explore.timeline(inputs.mart(spark, sample_dir)).collect()
    ]
    assert months == sorted(months)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_sample_meets_stratum_quotas_and_preserves_latitude_distribution(
    request, spark, tables, as_on_a_cluster
):
    data_dir = request.getfixturevalue(tables)
    strata_sql = (
        f"{COMMON_NAME}, floor(longitude / 5)::BIGINT, floor(latitude / 5)::BIGINT"
    )
    points = to_tuples(
        run_sql(
            f"SELECT {strata_sql}, occurrence_id, latitude, longitude FROM {POINTS}",
            data_dir,
        )
    )
    stratum_sizes = Counter(point[:3] for point in points)
    sample = rows(map_sample(spark, data_dir))

    assert Counter(row[:3] for row in sample) == {
        stratum: min(size, 50) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row[3] == stratum_sizes[row[:3]] / min(stratum_sizes[row[:3]], 50)
        for row in sample
    )
    assert Counter(row[:3] + row[4:] for row in sample) <= Counter(points)
    assert (
        rows(stratified_sample(inputs.points(spark, data_dir).repartition(5))) == sample
    )

    latitudes = np.sort([point[4] for point in points])
    sampled_latitudes, weights = np.array(sorted((row[5], row[3]) for row in sample)).T
    estimated_ranks = np.append(0, weights.cumsum())[
        np.searchsorted(sampled_latitudes, latitudes)
    ]
    assert np.abs(
        estimated_ranks - np.searchsorted(latitudes, latitudes)
    ).max() <= 0.02 * len(points)


def test_sampling_is_uniform_within_each_stratum(spark):
    strata = [(5.0 * x, 5.0 * y) for x in range(-30, 30) for y in range(-15, 15)]
    ids = ["a", "b", "copy", "copy", "e"]
    points = [
        occurrence(occurrence_id, longitude=lon, latitude=lat)
        for lon, lat in strata
        for occurrence_id in ids
    ]
    sample_counts = Counter(
        row.occurrence_id
        for row in stratified_sample(table(spark, "occurrences", points), 2).collect()
    )
    for occurrence_id, n_copies in Counter(ids).items():
        assert sample_counts[occurrence_id] / len(strata) == pytest.approx(
            n_copies * 2 / 5, abs=0.04
        )
