"""Tests for distance searches against a full haversine matrix, on synthetic clusters at the poles and antimeridian."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoalmark.operators.cells import index_points
from shoalmark.operators.chains import (
    cluster_connected_points,
    filter_cross_source_candidates,
)
from shoalmark.operators.proximity import find_nearest_values, find_sparse_points
from tests.support import find_connected_components, group_nodes_by_label, rows

RADIUS_KM = 10


class ClusteredPoints:
    """Dense clusters about one search radius apart, so that many cell pairs straddle the distance threshold."""

    def __init__(self, spark, seed: int):
        rng, coords = np.random.default_rng(seed), []
        for latitude, longitude, lon_spread in [
            (0, 180, 0.2),
            (89.85, 0, 180),
            (-45, 20, 0.3),
            (-90, 0, 180),
        ]:
            for _ in range(18):
                centre = (latitude, longitude) + rng.uniform(-1, 1, 2) * (
                    0.2,
                    lon_spread,
                )
                cluster_std = rng.choice([0, 1e-5, 0.002, 0.015])
                coords += list(
                    centre + rng.normal(0, cluster_std, (rng.choice([1, 2, 40]), 2))
                )
        self.latitude = np.clip(np.array(coords)[:, 0], -90, 90)
        self.longitude = (np.array(coords)[:, 1] + 180) % 360 - 180
        self.group = (rng.random(len(coords)) < 0.2).astype(int)
        self.source = np.where(
            rng.random(len(coords)) < 0.01, 9, np.arange(len(coords)) // 45 % 2
        )
        self.value = rng.integers(1, 4, len(coords))
        arrays = (
            np.arange(len(coords)),
            self.group,
            self.latitude,
            self.longitude,
            self.source,
            self.value,
        )
        columns = [array.tolist() for array in arrays]
        schema = (
            "no int, g int, latitude double, longitude double, source int, value int"
        )
        self.points = index_points(spark.createDataFrame(list(zip(*columns)), schema))

        lat_rad = np.radians(self.latitude)
        lon_rad = np.radians(self.longitude)
        lon_term = (
            np.cos(lat_rad)
            * np.cos(lat_rad[:, None])
            * np.sin((lon_rad - lon_rad[:, None]) / 2) ** 2
        )
        haversine = np.sin((lat_rad - lat_rad[:, None]) / 2) ** 2 + lon_term
        distances = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
        self.km = np.where(self.group == self.group[:, None], distances, np.inf)


@pytest.fixture(scope="module")
def crowds(spark):
    return ClusteredPoints(spark, seed=0)


def test_finds_sparse_points(crowds):
    neighbour_weights = (crowds.km <= RADIUS_KM) @ crowds.value
    sparse_points = find_sparse_points(
        crowds.points, ["g"], RADIUS_KM, col("value"), min_weight=12
    )
    assert (
        [point_id for (point_id,) in rows(sparse_points, "no")]
        == np.flatnonzero(neighbour_weights < 12).tolist()
        != []
    )


@pytest.mark.parametrize("leaf_size", [2, 64])
def test_clusters_match_connected_components(crowds, leaf_size):
    edges = [(a, b) for a, b in np.argwhere(crowds.km <= RADIUS_KM).tolist() if a != b]
    clustered = cluster_connected_points(
        crowds.points, ["g"], RADIUS_KM, leaf_size=leaf_size
    )
    assert group_nodes_by_label(
        rows(clustered, "no", "chain")
    ) == find_connected_components(edges)


@pytest.mark.parametrize("leaf_size", [2, 64])
def test_cross_source_clusters_match_connected_components(crowds, leaf_size):
    edges = np.argwhere(
        (crowds.km <= RADIUS_KM) & (crowds.source != crowds.source[:, None])
    ).tolist()
    clustered = cluster_connected_points(
        crowds.points, ["g"], RADIUS_KM, source="source", leaf_size=leaf_size
    )
    assert group_nodes_by_label(
        rows(clustered, "no", "chain")
    ) == find_connected_components(edges)


def test_cross_source_prefilter_prunes_points_without_false_negatives(crowds):
    has_neighbour = ((crowds.km <= 1) & (crowds.source != crowds.source[:, None])).any(
        axis=1
    )
    candidate_ids = [
        point_id
        for (point_id,) in rows(
            filter_cross_source_candidates(crowds.points, ["g"], 1, "source"), "no"
        )
    ]
    assert set(np.flatnonzero(has_neighbour)) <= set(candidate_ids)
    assert len(set(candidate_ids)) == len(candidate_ids) < len(has_neighbour)


@pytest.mark.parametrize("leaf_size", [2, 64])
def test_finds_nearest_values(crowds, leaf_size):
    expected = set()
    for query_id in np.flatnonzero(crowds.source != 0):
        distances_m = np.floor(crowds.km[query_id] * 1000 + 0.5)
        distance, value = min(
            zip(distances_m[crowds.source == 0], crowds.value[crowds.source == 0])
        )
        if distance <= RADIUS_KM * 1000:
            expected.add(
                (
                    crowds.group[query_id],
                    crowds.latitude[query_id],
                    crowds.longitude[query_id],
                    distance,
                    value,
                )
            )
    query_points = (
        crowds.points.filter(col("source") != 0)
        .select("g", "latitude", "longitude")
        .distinct()
    )
    reference_points = crowds.points.filter(col("source") == 0)
    assert rows(
        find_nearest_values(
            query_points, reference_points, ["g"], "value", RADIUS_KM * 1000, leaf_size
        )
    ) == sorted(expected)
