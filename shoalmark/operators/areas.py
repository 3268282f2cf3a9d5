"""Spatial joins of sightings to user-defined areas: ordered lists of bounding boxes, and polygons.

Areas are indexed by the grid cells they intersect. Sightings are equi-joined to the areas in their own cell, and are
not shuffled as long as the index is small enough to broadcast.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)

from shoalmark.functions.columns import prevent_inlining
from shoalmark.functions.geo import grid_cell
from shoalmark.functions.numbers import finite, is_finite
from shoalmark.operators.joins import broadcast_if_small

_CELL_DEGREES = 2
_BOUNDS = ["west", "east", "south", "north"]
_MAX_STRIPS = 256


def _cell_id(cell_x: Column, cell_y: Column) -> Column:
    """Encode a grid cell as a single small integer, the fastest kind of join key for Spark to look up."""
    return cell_x * (180 // _CELL_DEGREES + 1) + cell_y


def _with_cell(points: DataFrame) -> DataFrame:
    return points.withColumn("cell", _cell_id(**grid_cell(_CELL_DEGREES)))


def _index_boxes_by_cell(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per grid ``cell`` it intersects within the valid coordinate range."""
    for axis, min_col, max_col, limit in (
        ("cell_x", "west", "east", 180),
        ("cell_y", "south", "north", 90),
    ):
        lower = greatest(min_col, lit(-limit))
        upper = least(max_col, lit(limit))
        cell_range = sequence(
            floor(lower / _CELL_DEGREES), floor(upper / _CELL_DEGREES)
        )
        boxes = boxes.withColumn(axis, explode(when(lower <= upper, cell_range)))
    return boxes.withColumn("cell", _cell_id(col("cell_x"), col("cell_y"))).drop(
        "cell_x", "cell_y"
    )


def _box_contains_point(box: Column) -> Column:
    return col("longitude").between(box.west, box.east) & col("latitude").between(
        box.south, box.north
    )


def assign_basins(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per fact and matching ``rule_set``, with ``ocean_basin`` from the first box containing the fact.

    A missing bound is treated as unbounded. A box whose ``min_lon`` exceeds its ``max_lon`` crosses the antimeridian.
    """

    def bound_or_default(name: str, default: float) -> Column:
        return coalesce(finite(name), lit(default))

    def make_lon_range(start: Column, end: Column) -> Column:
        return struct(start.alias("west"), end.alias("east"))

    west = bound_or_default("min_lon", -math.inf)
    east = bound_or_default("max_lon", math.inf)
    split_ranges = array(
        make_lon_range(west, lit(math.inf)), make_lon_range(lit(-math.inf), east)
    )
    boxes = rules.select(
        "*",
        inline(
            when(west > east, split_ranges).otherwise(array(make_lon_range(west, east)))
        ),
        bound_or_default("min_lat", -math.inf).alias("south"),
        bound_or_default("max_lat", math.inf).alias("north"),
    )
    box = struct(
        "rule_set",
        struct("rule_order", "rule_id").alias("precedence"),
        "basin_name",
        *_BOUNDS
    )
    box_index = broadcast_if_small(
        _index_boxes_by_cell(boxes).select("cell", box.alias("box"))
    )

    # Keep a match unless an earlier box also contains the fact. A join plus an anti join avoids grouping by fact.
    matched, other = col("box"), col("rival")
    superseded = (
        _box_contains_point(other)
        & (other.rule_set == matched.rule_set)
        & (other.precedence < matched.precedence)
    )
    return (
        _with_cell(facts)
        .join(box_index, "cell")
        .filter(_box_contains_point(matched))
        .join(
            box_index.toDF("rival_cell", "rival"),
            (col("cell") == col("rival_cell")) & superseded,
            "left_anti",
        )
        .withColumns({"rule_set": matched.rule_set, "ocean_basin": matched.basin_name})
        .drop("cell", "box")
    )


def _strip_index(latitude: Column) -> Column:
    """Return the index of the polygon's horizontal strip that contains the latitude."""
    return floor(
        try_divide(latitude - col("south"), col("north") - col("south"))
        * col("n_strips")
    )


def _crosses_ray(edge: Column) -> Column:
    """Check whether an edge crosses the ray cast east from the row's position."""
    longitude = col("longitude")
    latitude = col("latitude")
    spans_latitude = (edge.bottom <= latitude) & (latitude < edge.top)
    return spans_latitude & (
        longitude < edge.bottom_lon + (latitude - edge.bottom) * edge.slant
    )


def _make_edge(start: Column, end: Column) -> Column:
    """Build the edge struct for two vertices, anchored at the southern endpoint."""
    return struct(
        least(start.lat, end.lat).alias("bottom"),
        greatest(start.lat, end.lat).alias("top"),
        when(start.lat < end.lat, start.lon).otherwise(end.lon).alias("bottom_lon"),
        try_divide(end.lon - start.lon, end.lat - start.lat).alias("slant"),
    )


def join_points_to_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return one row per point and containing polygon (by the even-odd rule), with the polygon's ``outline_id``.

    Edges are indexed by horizontal strip, so each point is tested against only the few edges at its latitude.
    """
    vertices = col("corners")
    is_ring = (size(vertices) >= 3) & forall(
        vertices, lambda vertex: is_finite(vertex.lon) & is_finite(vertex.lat)
    )
    rings = polygons.filter(is_ring).select(
        "outline_id",
        "corners",
        array_min(vertices.lon).alias("west"),
        array_max(vertices.lon).alias("east"),
        array_min(vertices.lat).alias("south"),
        array_max(vertices.lat).alias("north"),
        least(size(vertices), lit(_MAX_STRIPS)).alias("n_strips"),
    )
    next_vertices = concat(
        F.slice(vertices, 2, size(vertices)), F.slice(vertices, 1, 1)
    )
    strips = (
        rings.withColumn("edge", explode(zip_with(vertices, next_vertices, _make_edge)))
        .withColumn(
            "strip",
            explode(
                sequence(
                    _strip_index(col("edge.bottom")), _strip_index(col("edge.top"))
                )
            ),
        )
        .groupBy("outline_id", "strip")
        .agg(collect_list("edge").alias("edges"))
    )
    return (
        _with_cell(points)
        .join(broadcast_if_small(_index_boxes_by_cell(rings.drop("corners"))), "cell")
        .filter(_box_contains_point(struct(*_BOUNDS)))
        .withColumn("strip", _strip_index(col("latitude")))
        .join(broadcast_if_small(strips), ["outline_id", "strip"])
        .withColumn(
            "crossings", prevent_inlining(size(F.filter("edges", _crosses_ray)))
        )
        .filter(col("crossings") % 2 == 1)
        .select("outline_id", *points.columns)
    )


def summarize_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Compute sighting, species and dataset counts and mean temperature per polygon, including empty polygons."""
    sst = finite("sea_surface_temp")
    stats = (
        join_points_to_polygons(points, polygons)
        .groupBy("outline_id", "species_key", "dataset_id")
        .agg(
            count("*").alias("n"),
            F.sum(sst).alias("sum_sst"),
            count(sst).alias("n_sst"),
        )
        .groupBy("outline_id")
        .agg(
            F.sum("n").alias("n_sightings"),
            count_distinct("species_key").alias("n_species"),
            count_distinct("dataset_id").alias("n_datasets"),
            try_divide(F.sum("sum_sst"), F.sum("n_sst")).alias("avg_sst"),
        )
    )
    summary = polygons.select("outline_id", "basin_name").join(
        stats, "outline_id", "left"
    )
    return summary.fillna(0, ["n_sightings", "n_species", "n_datasets"])
