"""Single-linkage clustering of points, without enumerating every linked pair.

Clusters are the connected components of a much smaller graph with the same connectivity:

- Root cubes are sized so that all their points are within the search radius of one another. If a cube contains at
  least two sources, its points are all connected and it is contracted into a single node, a *hub*. One edge between
  two hubs makes any further edges between them redundant.
- Two cells entirely within the search radius of each other produce one edge, not one per pair of points.
"""

import itertools
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from shoalmark.functions.geo import to_cartesian, chord_km
from shoalmark.operators.cells import (
    CUBE_COLUMNS,
    LEAF_SIZE,
    Box,
    CellTree,
    filter_referenced_cells,
    join_within_distance,
    packed,
    point_distance,
    cube_side_for_radius,
    explode_nearby_blocks,
    with_block_key,
)
from shoalmark.operators.components import connected_components
from shoalmark.operators.joins import join_skewed, repartition_across_cores
from shoalmark.sources.scratch import materialize


def filter_cross_source_candidates(
    df: DataFrame, by: Sequence[str], radius_km: float, source: str
) -> DataFrame:
    """Drop rows that cannot be linked because no other source is near their block.

    This costs one shuffle of a few columns. When sources rarely overlap, it prunes most of the input to
    ``cluster_connected_points``.
    """
    max_dist = chord_km(radius_km)
    block_km = 8 * max_dist
    position = Box.at("position")
    points = df.withColumn(
        "position",
        struct(*(value.alias(axis) for axis, value in to_cartesian().items())),
    )
    shared_blocks = (
        explode_nearby_blocks(points, position, by, max_dist, block_km)
        .groupBy("block")
        .agg(
            (F.min(source) != F.max(source)).alias("is_shared"),
            count("*").alias("n_near"),
        )
        .filter("is_shared")
    )
    keyed_points = with_block_key(points, position, by, block_km)
    return join_skewed(
        keyed_points, materialize(shared_blocks), ["block"], "n_near"
    ).select(*df.columns)


def _cell_pairs_to_edges(
    pairs: DataFrame, by: Sequence[str], max_dist: float
) -> DataFrame:
    """Convert cell pairs (``a``, ``b``) to edges (``src``, ``dst``). Unresolved edges also include their cell ids."""
    a, b = col("a"), col("b")
    box_a, box_b = Box.around("a"), Box.around("b")
    sources_differ = (a.least != b.greatest) | (a.greatest != b.least)

    def is_single_node(cell: Column) -> Column:
        return cell.hub.isNotNull() | (cell["size"] == 1)

    first_points_linked = (
        is_single_node(a)
        & is_single_node(b)
        & (a.first != b.first)
        & (point_distance("a", "b") <= max_dist)
    )
    is_linked = first_points_linked | (box_a.span(box_b) <= max_dist)
    return (
        pairs.filter(sources_differ & (box_a.gap(box_b) <= max_dist))
        .select(
            *by,
            coalesce(a.hub, a.cell).alias("src"),
            coalesce(b.hub, b.cell).alias("dst"),
            when(~is_linked, a.cell).alias("cell_a"),
            when(~is_linked, b.cell).alias("cell_b"),
            when(~is_linked, a["size"].cast("double") * b["size"]).alias(
                "n_comparisons"
            ),
        )
        .distinct()
    )


def _iter_edges_by_depth(
    tree: CellTree, cells: DataFrame, by: Sequence[str], max_dist: float
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the cells and confirmed edges at each depth, starting at the roots, until all pairs are resolved."""
    left = packed(cells, "a", by)
    right = packed(cells, "b", by)
    pairs = join_within_distance(
        left,
        Box.around("a"),
        right,
        Box.around("b"),
        by,
        max_dist,
        block_km=16 * cube_side_for_radius(max_dist),
    )
    pairs = pairs.filter(col("a.cell") < col("b.cell"))
    for depth in itertools.count():
        candidate_edges = materialize(_cell_pairs_to_edges(pairs, by, max_dist))
        confirmed_edges = candidate_edges.filter(isnull("cell_a")).select(
            *by, "src", "dst"
        )
        yield cells, confirmed_edges

        unresolved = candidate_edges.filter(isnotnull("cell_a"))
        if unresolved.isEmpty():
            return
        unresolved = materialize(
            unresolved.join(
                confirmed_edges.select("src", "dst"), ["src", "dst"], "left_anti"
            )
        )
        (n_comparisons,) = unresolved.agg(F.sum("n_comparisons")).first()
        if not n_comparisons:
            return
        cells = tree.split(
            filter_referenced_cells(cells, unresolved, "cell_a", "cell_b"),
            depth,
            n_comparisons,
            inherit=["hub"],
        )
        pairs = (
            repartition_across_cores(unresolved, "cell_a", "cell_b")
            .join(packed(cells, "a"), col("cell_a") == col("a.parent"))
            .join(packed(cells, "b"), col("cell_b") == col("b.parent"))
        )


def _build_point_to_cell_edges(
    tree: CellTree, cells: DataFrame, cell_edges: DataFrame, depth: int
) -> DataFrame:
    """Build point-to-cell edges for linked cells outside any hub, whose points are connected only by that link."""
    linked_cells = filter_referenced_cells(
        cells.filter(isnull("hub") & (col("size") > 1)), cell_edges, "src", "dst"
    )
    members = tree.members(materialize(linked_cells), depth)
    return members.withColumnsRenamed({"point": "src", "cell": "dst"}).select(
        *cell_edges.columns
    )


def cluster_connected_points(
    points: DataFrame,
    by: Sequence[str],
    radius_km: float,
    source: str | None = None,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Add ``chain``, a cluster id shared by all transitively linked points. It is null for isolated points.

    Two indexed points in a group are linked if they are within the radius and, if ``source`` is given, differ in
    that column. Without it, every point is its own source and every cube with at least two points is a hub.
    """
    max_dist = chord_km(radius_km)
    tree = CellTree(
        points, by, cube_side_for_radius(max_dist), source or "point", leaf_size
    )
    roots = tree.roots().withColumn(
        "hub", when(col("least") != col("greatest"), col("cell"))
    )
    edges = []
    for depth, (cells, cell_edges) in enumerate(
        _iter_edges_by_depth(tree, roots, by, max_dist)
    ):
        edges += (
            [cell_edges, _build_point_to_cell_edges(tree, cells, cell_edges, depth)]
            if source
            else [cell_edges]
        )
    components = connected_components(reduce(DataFrame.unionByName, edges), by)

    is_single_node = isnotnull("hub") | (col("size") == 1)
    roots = roots.join(
        components, is_single_node & (col("cell") == col("node")), "left"
    )
    roots = materialize(
        roots.select(
            *CUBE_COLUMNS,
            *by,
            "cell",
            "size",
            coalesce("component", "hub").alias("chain"),
        )
    )
    clustered = tree.members(roots, 0, ["chain"])
    if source:
        clustered = clustered.join(components, col("point") == col("node"), "left")
        clustered = clustered.withColumn("chain", coalesce("chain", "component"))
    return clustered.select(*points.columns, "chain")
