"""Tests that sketch-based estimates match exact results within their stated error bounds."""

import itertools
from collections import Counter, defaultdict

import pytest

from shoalmark.plans import estimates
from shoalmark.plans.audits import similar_datasets
from shoalmark.plans.inputs_sql import FACTS, SIGHTINGS
from tests.support import occurrence, rows, run_sql, to_tuples, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(
    estimated_rows: list[tuple], exact_rows: list[tuple], n_exact: int
) -> None:
    exact_by_key = {row[:n_exact]: row[n_exact:] for row in exact_rows}
    assert Counter(row[:n_exact] for row in estimated_rows) == Counter(
        exact_by_key.keys()
    )
    for row in estimated_rows:
        assert row[n_exact:] == pytest.approx(
            exact_by_key[row[:n_exact]], rel=0.05, abs=2
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""SELECT common_name, count(*), count(DISTINCT occurrence_id), count(DISTINCT dataset_id),
        count(DISTINCT (latitude, longitude)) FROM {SIGHTINGS} GROUP BY ROLLUP (common_name) HAVING count(*) > 0"""
    assert_close(
        rows(estimates.approx_distinct_kpis(spark, data_dir)),
        to_tuples(run_sql(exact_sql, data_dir)),
        n_exact=2,
    )


def test_approx_range_growth_is_within_tolerance(spark, data_dir):
    cells_sql = f"""SELECT species_key, year, list(floor(latitude * 16) * 10000 + floor(longitude * 16))
        FROM {FACTS} GROUP BY ALL ORDER BY year"""
    cumulative_cells = defaultdict(set)
    exact_rows = []
    for species, year, cells in to_tuples(run_sql(cells_sql, data_dir)):
        cumulative_cells[species].update(cells)
        exact_rows.append(
            (species, year, len(cells), len(set(cells)), len(cumulative_cells[species]))
        )
    assert_close(
        rows(estimates.approx_range_growth(spark, data_dir)), exact_rows, n_exact=3
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    values_sql = f"""SELECT ocean_basin, species_key, measure, list(v) FROM {FACTS}
        UNPIVOT (v FOR measure IN (sea_surface_temp, sea_surface_salinity, depth)) GROUP BY ALL"""
    groups = {row[:3]: row[3] for row in to_tuples(run_sql(values_sql, data_dir))}
    estimated_rows = rows(estimates.approx_measure_quantiles(spark, data_dir))
    assert [row[:4] for row in estimated_rows] == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in estimated_rows:
        values = groups[row[:3]]
        for quantile, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), row[4:], strict=True
        ):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * len(values) - 1
            )


def test_frequent_locations_are_within_tolerance(spark, data_dir):
    counts = Counter(
        to_tuples(run_sql(f"SELECT latitude, longitude FROM {SIGHTINGS}", data_dir))
    )
    estimated_rows = rows(estimates.frequent_locations(spark, data_dir))
    estimated_counts = {row[:2]: row[2] for row in estimated_rows}
    tolerance = counts.total() / 1000
    assert len(estimated_counts) == len(estimated_rows)
    assert {
        location for location, count in counts.items() if count > 2 * tolerance
    } <= estimated_counts.keys()
    assert all(
        counts[location] >= tolerance and abs(counts[location] - count) <= tolerance
        for location, count in estimated_counts.items()
    )


def assert_similar_pairs_found(spark, data_dir: str) -> None:
    footprints_sql = f"""SELECT dataset_id, species_key, year, month, floor(latitude), floor(longitude)
        FROM {FACTS} WHERE dataset_id IS NOT NULL"""
    footprints = defaultdict(set)
    for row in to_tuples(run_sql(footprints_sql, data_dir)):
        footprints[row[0]].add(row[1:])
    jaccard_by_pair = {
        (a, b): len(footprints[a] & footprints[b]) / len(footprints[a] | footprints[b])
        for a, b in itertools.combinations(sorted(footprints), 2)
    }
    similar_pairs = rows(similar_datasets(spark, data_dir))
    assert {pair for pair, value in jaccard_by_pair.items() if value >= 0.6} <= {
        row[:2] for row in similar_pairs
    }
    assert all(
        0.5 <= value == pytest.approx(jaccard_by_pair[a, b])
        for a, b, value in similar_pairs
    )


def test_finds_similar_datasets(spark, data_dir):
    assert_similar_pairs_found(spark, data_dir)


def test_finds_similar_datasets_with_partially_overlapping_footprints(spark, tmp_path):
    records = [
        occurrence(dataset_id=f"d{start}", longitude=float(start + step))
        for start in range(40)
        for step in range(20)
    ]
    assert_similar_pairs_found(spark, write_tables(tmp_path, occurrences=records))
