"""Exact great-circle searches over indexed points: sparse neighbourhoods and nearest neighbours.

These searches avoid all-pairs comparisons in dense areas, so a hotspot with a third of all sightings costs about as
much as the same number of sightings spread along a coast.
"""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, row_number, struct

from shoalmark.functions.geo import to_cartesian, chord_km, great_circle_km
from shoalmark.operators.cells import (
    CUBE_COLUMNS,
    LEAF_SIZE,
    Box,
    CellTree,
    filter_referenced_cells,
    cube_coordinates,
    join_within_distance,
    packed,
    point_distance,
    cube_side_for_radius,
)
from shoalmark.operators.joins import repartition_across_cores
from shoalmark.schemas import COORDINATE_COLUMNS
from shoalmark.sources.scratch import materialize


def find_neighbours(
    probes: DataFrame, points: DataFrame, by: Sequence[str], radius_km: float
) -> DataFrame:
    """Pair each ``probe`` with every ``other`` point in its group within the radius, as two struct columns.

    The probes must be sparse, like the output of ``find_sparse_points``, so each point is compared with only a few.
    """
    max_chord_km = chord_km(radius_km)
    left = packed(probes, "probe", by)
    right = packed(points, "other", by)
    return join_within_distance(
        left,
        Box.at("probe"),
        right,
        Box.at("other"),
        by,
        max_chord_km,
        block_km=4 * max_chord_km,
    )


def find_sparse_points(
    points: DataFrame,
    by: Sequence[str],
    radius_km: float,
    weight: Column,
    min_weight: int,
) -> DataFrame:
    """Return the points whose total weight within the radius, including their own, is below ``min_weight``.

    Weights must be positive integers. Points in the same grid cube are all within the radius of each other, so the
    first ``min_weight`` show whether the whole cube is dense. Only points in nearly empty cubes need a neighbour search.
    """
    weighted = points.withColumn("_weight", weight)
    cube_window = Window.partitionBy(*CUBE_COLUMNS, *by)
    candidates = (
        weighted.withColumns(
            cube_coordinates(cube_side_for_radius(chord_km(radius_km)))
        )
        .withColumn("_place", row_number().over(cube_window.orderBy("point")))
        .filter(col("_place") <= min_weight)
        .withColumn("_cube_weight", F.sum("_weight").over(cube_window))
        .filter(col("_cube_weight") < min_weight)
        .select(*points.columns)
    )
    return (
        find_neighbours(materialize(candidates), weighted, by, radius_km)
        .select(*by, "probe.*", "other._weight")
        .groupBy(*points.columns)
        .agg(F.sum("_weight").alias("_weight"))
        .filter(col("_weight") < min_weight)
        .drop("_weight")
    )


def find_nearest_values(
    locations: DataFrame,
    points: DataFrame,
    by: Sequence[str],
    value_column: str,
    radius_m: int,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return ``distance_m`` and ``value_column`` of the nearest point in the same group for each distinct location.

    Locations with no point in range are omitted. Distances are compared in whole metres, with ties broken by the
    smallest value. The search uses branch and bound: each location keeps only the cells that could improve on its
    best match so far, and a cell whose distance bounds are equal needs no further splitting.
    """

    def chord_to_metres(chord: Column) -> Column:
        return floor(great_circle_km(chord) * 1000 + 0.5)

    max_chord_km = chord_km((radius_m + 1) / 1000)
    tree = CellTree(points, by, max_chord_km, value_column, leaf_size)
    cells = tree.roots()
    probe_box = Box.at("place")
    cell_box = Box.around("near")
    probes = packed(
        locations.select(*by, *COORDINATE_COLUMNS).withColumns(to_cartesian()),
        "place",
        by,
    )
    probes = probes.withColumn("best_m", lit(radius_m))
    candidates = join_within_distance(
        probes,
        probe_box,
        packed(cells, "near", by),
        cell_box,
        by,
        max_chord_km,
        block_km=8 * max_chord_km,
    )
    probe_window = Window.partitionBy("place.latitude", "place.longitude", *by)
    is_within_bound = col("min_m") <= col("best_m")
    needs_split = col("min_m") < col("max_m")

    resolved_dfs = []
    for depth in itertools.count():
        bounds = candidates.select(
            *by,
            "place",
            "near.cell",
            "near.size",
            "near.least",
            chord_to_metres(probe_box.gap(cell_box)).alias("min_m"),
            chord_to_metres(probe_box.span(cell_box)).alias("max_m"),
            least("best_m", chord_to_metres(point_distance("place", "near"))).alias(
                "best_m"
            ),
        )
        remaining = materialize(
            bounds.filter(is_within_bound)
            .withColumn("best_m", F.min("best_m").over(probe_window))
            .filter(is_within_bound)
        )
        resolved_dfs.append(remaining.filter(~needs_split))
        unresolved = remaining.filter(needs_split)
        (n_comparisons,) = unresolved.agg(F.sum("size")).first()
        if not n_comparisons:
            break
        cells = tree.split(
            filter_referenced_cells(cells, unresolved, "cell"), depth, n_comparisons
        )
        candidates = repartition_across_cores(unresolved, "place").join(
            packed(cells, "near"), col("cell") == col("near.parent")
        )

    nearest = F.min(
        struct(col("min_m").alias("distance_m"), col("least").alias(value_column))
    )
    return (
        reduce(DataFrame.unionByName, resolved_dfs)
        .groupBy("place.latitude", "place.longitude", *by)
        .agg(nearest.alias("nearest"))
        .select(*by, *COORDINATE_COLUMNS, "nearest.*")
    )
