"""Nested cubic cells over points on the globe, for distance searches whose cost does not grow with crowding.

Space is divided into *cubes*, and a *cell* is one group's points in one cube. A search compares the bounding boxes
of cells. Most comparisons settle every pair of points in the two cells at once; only the cells that leave a doubt
are split and compared again. All distances here are chords in kilometres, and ``reach`` is the search radius.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shoalmark.functions.geo import to_cartesian
from shoalmark.operators.joins import join_skewed
from shoalmark.sources.scratch import materialize

AXES = ("x", "y", "z")
CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]

# A cell with at most this many points is split straight into its points.
LEAF_SIZE = 32

# About as costly as the jobs of one more level.
_COMPARISONS_PER_CORE = 1_000_000

# A power of two, so that the borders of a cell and of its parts agree exactly in floating point.
_PARTS_PER_AXIS = 4

# By this depth cells are far smaller than any coordinate's precision.
_MAX_DEPTH = 14


class Box(NamedTuple):
    """The lower and upper bounds of a box along the three axes."""

    low: Sequence[Column]
    high: Sequence[Column]

    @classmethod
    def around(cls, cell: str) -> "Box":
        """The bounding box of the cell in a struct column."""
        return cls(
            *([col(f"{cell}.{end}_{axis}") for axis in AXES] for end in ("low", "high"))
        )

    @classmethod
    def at(cls, point: str) -> "Box":
        """The position of the point, or of a cell's first point, in a struct column."""
        position = [col(f"{point}.{axis}") for axis in AXES]
        return cls(position, position)

    def gap(self, other: "Box") -> Column:
        """The least distance that a point of this box can have from one of the other."""
        zero = lit(0.0)
        return _vector_norm(
            [
                greatest(low - top, bottom - high, zero)
                for low, high, bottom, top in zip(*self, *other)
            ]
        )

    def span(self, other: "Box") -> Column:
        """The greatest distance that a point of this box can have from one of the other."""
        return _vector_norm(
            [
                greatest(high - bottom, top - low)
                for low, high, bottom, top in zip(*self, *other)
            ]
        )


def _vector_norm(vector: Sequence[Column]) -> Column:
    x, y, z = vector
    return sqrt(x * x + y * y + z * z)


def point_distance(a: str, b: str) -> Column:
    """The distance between the points, or the first points of the cells, in two struct columns."""
    return _vector_norm([col(f"{a}.{axis}") - col(f"{b}.{axis}") for axis in AXES])


def index_points(rows: DataFrame) -> DataFrame:
    """Materialize rows with a unique ``point`` id and their position as ``x``, ``y`` and ``z``."""
    return materialize(
        rows.withColumns({"point": monotonically_increasing_id(), **to_cartesian()})
    )


def cube_coordinates(side_km: float) -> dict[str, Column]:
    """The cube of the given side that holds a point."""
    return {name: floor(col(axis) / side_km) for name, axis in zip(CUBE_COLUMNS, AXES)}


def cube_side_for_radius(reach: float) -> float:
    """The side of a tight cube: one in which any two points are within reach of each other."""
    return reach / math.sqrt(3) * (1 - 1e-9)


def filter_referenced_cells(
    cells: DataFrame, rows: DataFrame, *columns: str
) -> DataFrame:
    """The cells whose id is in one of the rows' columns."""
    return cells.join(
        rows.select(explode(array(*columns)).alias("cell")).distinct(),
        "cell",
        "left_semi",
    )


def packed(rows: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Put all columns but ``by`` into one struct column, ready to be one side of a comparison."""
    return rows.select(
        *by,
        struct(*(column for column in rows.columns if column not in by)).alias(name),
    )


def with_block_key(
    rows: DataFrame, box: Box, by: Sequence[str], block_km: float
) -> DataFrame:
    """Add as ``block`` the group's large cube of space that holds a row's box.

    It is one hashed key, which sorts much faster than three coordinates. A collision only adds a candidate.
    """
    return rows.withColumn(
        "block", xxhash64(*(floor(low / block_km) for low in box.low), *by)
    )


def explode_nearby_blocks(
    rows: DataFrame, box: Box, by: Sequence[str], reach: float, block_km: float
) -> DataFrame:
    """Repeat each row for every ``block`` that comes within reach of its box."""
    steps = [f"_step_{axis}" for axis in AXES]
    for step, low, high in zip(steps, *box):
        reached = sequence(
            floor((low - reach) / block_km), floor((high + reach) / block_km)
        )
        rows = rows.withColumn(step, explode(reached))
    return rows.withColumn("block", xxhash64(*steps, *by)).drop(*steps)


def join_within_distance(
    left: DataFrame,
    left_box: Box,
    right: DataFrame,
    right_box: Box,
    by: Sequence[str],
    reach: float,
    block_km: float,
) -> DataFrame:
    """Pair the rows of a group whose boxes are at most ``reach`` apart, by an equi-join on blocks of space.

    Each right box must lie inside one block: for cells, ``block_km`` is their side times a power of two. One side
    must be thin, with a bounded number of rows per block.
    """
    left = explode_nearby_blocks(left, left_box, by, reach, block_km)
    right = with_block_key(right, right_box, by, block_km)
    return (
        left.join(right, ["block", *by])
        .filter(left_box.gap(right_box) <= reach)
        .drop("block")
    )


class CellTree:
    """The cells over indexed points, worked out a level at a time and only where they are asked for.

    A cell's row holds its group and cube, its ``size``, its bounding box, the id (``cell``) and position of its first
    point, and the ``first``, ``least`` and ``greatest`` value that its points have in the column ``label``.
    """

    def __init__(
        self,
        points: DataFrame,
        by: Sequence[str],
        side_km: float,
        label: str,
        leaf_size: int = LEAF_SIZE,
    ):
        self._points = points
        self._keys = [*CUBE_COLUMNS, *by]
        self._side_km = side_km
        self._label = label
        self._leaf_size = leaf_size

    def roots(self) -> DataFrame:
        """The cells of depth 0."""
        return materialize(self._summarize(self._points.withColumns(self._cube(0)), []))

    def members(
        self, cells: DataFrame, depth: int, inherit: Sequence[str] = ()
    ) -> DataFrame:
        """The points in the cubes of cells of one depth, each with its ``cell``, that cell's ``size`` and ``inherit``.

        The single points that a leaf was split into have no cube of their own, and must not be passed.
        """
        lookup = cells.select(*self._keys, "cell", "size", *inherit)
        return join_skewed(
            self._points.withColumns(self._cube(depth)), lookup, self._keys, "size"
        )

    def split(
        self,
        cells: DataFrame,
        depth: int,
        n_comparisons: float,
        inherit: Sequence[str] = (),
    ) -> DataFrame:
        """The parts of cells of one depth, each with its ``parent``: smaller cells, or the points of a leaf.

        ``n_comparisons`` is what the search would have left to do with single points. If that is cheaper than
        another level, larger cells count as leaves too.
        """
        cores = cells.sparkSession.sparkContext.defaultParallelism
        leaf_size = (
            self._leaf_size**2
            if n_comparisons <= _COMPARISONS_PER_CORE * cores
            else self._leaf_size
        )
        is_leaf = (col("size") <= leaf_size) | lit(depth >= _MAX_DEPTH)
        cells = materialize(cells)
        members = (
            self.members(cells.filter(col("size") > 1), depth, inherit)
            .withColumns({"parent": col("cell"), "alone": when(is_leaf, col("point"))})
            .withColumns(self._cube(depth + 1))
        )
        parts = self._summarize(members, ["parent", "alone", *inherit]).drop("alone")
        single_points = cells.filter(col("size") == 1).withColumn("parent", col("cell"))
        return materialize(parts.unionByName(single_points.select(*parts.columns)))

    def _cube(self, depth: int) -> dict[str, Column]:
        return cube_coordinates(self._side_km / _PARTS_PER_AXIS**depth)

    def _summarize(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        return points.groupBy(*keys, *self._keys).agg(
            F.min("point").alias("cell"),
            count("*").alias("size"),
            *(min_by(axis, "point").alias(axis) for axis in AXES),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
            min_by(self._label, "point").alias("first"),
            F.min(self._label).alias("least"),
            F.max(self._label).alias("greatest"),
        )
