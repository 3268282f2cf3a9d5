"""Aggregation of sightings on latitude-longitude grids: map layers, ranges, core habitat and hotspots.

A grid has a fixed number of cells, so a window over one species' cells is bounded regardless of the input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    struct,
    when,
    xxhash64,
)

from shoalmark.functions.geo import grid_cell
from shoalmark.functions.labels import common_name
from shoalmark.operators.components import connected_components
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.overlaps import count_shared_items
from shoalmark.operators.ranking import exact_quantiles, with_running_totals
from shoalmark.schemas import COORDINATE_COLUMNS
from shoalmark.sources.scratch import materialize

CELL_KEY = ["cell_x", "cell_y"]

_BANDS_PER_CELL = 2048


def build_grid_pyramid(
    points: DataFrame, top_degrees: float = 16, zoom_levels: int = 5
) -> DataFrame:
    """Compute the count and mean position per zoom level, cell and common name. Each level divides the cell side by four.

    Points are aggregated once at the finest level, then rolled up to the coarser levels.
    """
    max_zoom = zoom_levels - 1
    fine_cells = (
        points.withColumns(
            {"common_name": common_name(), **grid_cell(top_degrees / 4**max_zoom)}
        )
        .groupBy(*CELL_KEY, "common_name")
        .agg(
            count("*").alias("n"),
            *(F.sum(name).alias(name) for name in COORDINATE_COLUMNS),
        )
        .withColumn(
            "zoom", explode(lit(list(range(zoom_levels))).cast("array<bigint>"))
        )
    )
    scale_factor = F.pow(lit(4), max_zoom - col("zoom"))
    return fine_cells.groupBy(
        "zoom",
        *(floor(col(c) / scale_factor).alias(c) for c in CELL_KEY),
        "common_name",
    ).agg(
        F.sum("n").alias("n_sightings"),
        *(
            (F.sum(name) / F.sum("n")).alias(f"mean_{name}")
            for name in COORDINATE_COLUMNS
        ),
    )


def stratified_sample(
    points: DataFrame, per_stratum: int = 50, degrees: float = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` points per common name and cell, with inverse-probability weights.

    Uses systematic sampling: each stratum is sorted by latitude and sampled at a fixed interval from a random
    offset. Its points have equal inclusion probability, and the sample matches its latitude distribution to within
    one interval, which simple random sampling of a large stratum would not guarantee.

    Samples are first allocated using counts per narrow latitude band, so only the sampled bands need sorting.
    """
    stratum_keys = ["common_name", *CELL_KEY]
    sort_keys = [*COORDINATE_COLUMNS, "occurrence_id"]
    band = floor(col("latitude") / degrees * _BANDS_PER_CELL)
    banded = points.withColumns(
        {"common_name": common_name(), "band": band, **grid_cell(degrees)}
    )
    stratum_size = col("size")
    sample_size = least(stratum_size, lit(per_stratum))
    offset = pmod(xxhash64(lit(seed), *stratum_keys), stratum_size)

    def count_samples(n_before: Column, n_points: Column) -> Column:
        start, end = (
            call_function("div", pos * sample_size + offset, stratum_size)
            for pos in (n_before, n_before + n_points)
        )
        return end - start

    stratum_window = Window.partitionBy(*stratum_keys)
    n = col("count")
    window_columns = {
        "size": F.sum(n).over(stratum_window),
        "south": F.sum(n).over(stratum_window.orderBy("band")) - n,
    }
    band_counts = (
        banded.groupBy(*stratum_keys, "band").count().withColumns(window_columns)
    )
    selected = materialize(
        band_counts.filter(count_samples(col("south"), n) > 0).drop("count")
    )

    candidates = (
        banded.join(broadcast_if_small(selected), [*stratum_keys, "band"])
        .groupBy(*selected.columns, *sort_keys)
        .count()
    )
    ranked = with_running_totals(
        candidates, [*stratum_keys, "band"], sort_keys, ["count"]
    )
    weights = array_repeat(
        stratum_size / sample_size,
        count_samples(col("south") + col("count_before"), n).cast("int"),
    )
    return ranked.select(
        *stratum_keys,
        explode(weights).alias("weight"),
        "occurrence_id",
        *COORDINATE_COLUMNS,
    )


def compute_yearly_ranges(
    facts: DataFrame, keys: Sequence[str] = ("species_key", "ocean_basin")
) -> DataFrame:
    """Compute sightings, occupied one-degree cells, latitude quantiles and year-over-year median shift per group and year."""
    yearly_keys = [*keys, "year"]
    quantiles = {"lat_p05": 0.05, "lat_median": 0.5, "lat_p95": 0.95}
    occupancy = (
        facts.withColumns(grid_cell(1))
        .groupBy(*yearly_keys)
        .agg(
            count("*").alias("n_sightings"), count_distinct(*CELL_KEY).alias("n_cells")
        )
    )
    previous_year_window = (
        Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)
    )
    return (
        occupancy.join(
            exact_quantiles(facts, yearly_keys, "latitude", quantiles), yearly_keys
        )
        .withColumn(
            "median_shift",
            col("lat_median") - F.max("lat_median").over(previous_year_window),
        )
        .withColumns({name: F.round(name, 9) for name in (*quantiles, "median_shift")})
    )


def rank_habitat_cells(
    points: DataFrame, degrees: float = 0.5, core: float = 0.5, home: float = 0.95
) -> DataFrame:
    """Rank each species' cells by sighting count and assign habitat zones by the share of its sightings in denser cells."""
    species_window = Window.partitionBy("species_key")
    density_window = species_window.orderBy(desc("n_sightings"))
    n_in_denser_cells = F.sum("n_sightings").over(
        density_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    share = col("denser_share")
    return (
        points.withColumns(grid_cell(degrees))
        .groupBy("species_key", *CELL_KEY)
        .agg(count("*").alias("n_sightings"))
        .withColumn("density_rank", rank().over(density_window).cast("long"))
        .withColumn(
            "denser_share",
            coalesce(n_in_denser_cells, lit(0))
            / F.sum("n_sightings").over(species_window),
        )
        .withColumn(
            "habitat_zone",
            when(share < core, "core").when(share < home, "home").otherwise("fringe"),
        )
    )


def find_hotspots(
    points: DataFrame, cells_per_degree: int = 4, min_sightings: int = 3
) -> DataFrame:
    """Merge each species' dense cells that share an edge or corner into regions, identified by their densest cell."""
    cells_per_180_degrees = 180 * cells_per_degree

    def wrap_cell_x(cell_x: Column) -> Column:
        return (
            pmod(cell_x + cells_per_180_degrees, lit(2 * cells_per_180_degrees))
            - cells_per_180_degrees
        ).alias("cell_x")

    dense_cells = materialize(
        points.withColumns(grid_cell(1 / cells_per_degree))
        .groupBy("species_key", wrap_cell_x(col("cell_x")), "cell_y")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_sightings)
        .withColumn("node", monotonically_increasing_id())
    )
    # Adjacency is symmetric, so checking four of the eight neighbours finds every edge.
    neighbours = [
        struct(wrap_cell_x(col("cell_x") + dx), (col("cell_y") + dy).alias("cell_y"))
        for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    edges = dense_cells.select(
        "species_key", col("node").alias("src"), inline(array(*neighbours))
    ).join(dense_cells.withColumnRenamed("node", "dst"), ["species_key", *CELL_KEY])
    peak_cell = F.min(struct(-col("n"), *CELL_KEY))
    return (
        dense_cells.join(connected_components(edges, ["species_key"]), "node", "left")
        .groupBy("species_key", coalesce("component", "node").alias("region"))
        .agg(
            peak_cell.cell_x.alias("peak_x"),
            peak_cell.cell_y.alias("peak_y"),
            count("*").alias("n_cells"),
            F.sum("n").alias("n_sightings"),
        )
        .drop("region")
    )


def measure_cooccurrence(facts: DataFrame, degrees: float = 1) -> DataFrame:
    """Compute occupied and shared cell-months and their Jaccard similarity for each pair of species seen in a year."""
    cell_month_keys = ["month", *CELL_KEY]
    occupied = materialize(
        facts.withColumns(grid_cell(degrees))
        .select("year", *cell_month_keys, "species_key")
        .distinct()
    )
    occupancy_counts = occupied.groupBy("year", "species_key").count()
    shared_counts = count_shared_items(
        occupied, cell_month_keys, "species_key", by=["year"]
    )
    pair_keys = ["year", "species_a", "species_b"]
    # Self-join each year's species so that pairs with no overlap also get a row.
    return (
        occupancy_counts.toDF("year", "species_a", "n_units_a")
        .join(occupancy_counts.toDF("year", "species_b", "n_units_b"), "year")
        .filter(col("species_a") < col("species_b"))
        .join(shared_counts.toDF(*pair_keys, "n_both"), pair_keys, "left")
        .fillna(0, ["n_both"])
        .withColumn(
            "jaccard",
            col("n_both") / (col("n_units_a") + col("n_units_b") - col("n_both")),
        )
    )
