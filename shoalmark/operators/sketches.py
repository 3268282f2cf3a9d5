"""Approximate aggregations using mergeable sketches. Each takes one pass and shuffles only sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from shoalmark.functions.geo import grid_cell
from shoalmark.operators.models import unpivot_measures
from shoalmark.schemas import COORDINATE_COLUMNS

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 kB.
_REGISTER_BITS = 14

QUANTILE_LEVELS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _distinct_sketch(*columns: Column) -> Column:
    return hll_sketch_agg(
        when(columns[0].isNotNull(), xxhash64(*columns)), _REGISTER_BITS
    )


def estimate_distincts(sightings: DataFrame) -> DataFrame:
    """Count sightings and estimate distinct ids, datasets and locations, per common name and in total (null name)."""
    distinct_columns = {
        "approx_ids": ["occurrence_id"],
        "approx_datasets": ["dataset_id"],
        "approx_places": COORDINATE_COLUMNS,
    }
    sketches = [
        _distinct_sketch(*map(col, columns)).alias(name)
        for name, columns in distinct_columns.items()
    ]
    sketches_by_name = sightings.groupBy("common_name").agg(
        count("*").alias("n"), *sketches
    )
    return sketches_by_name.rollup("common_name").agg(
        F.sum("n").alias("n_sightings"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_columns
        )
    )


def estimate_quantiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate five quantiles of each measure per basin and species, each within ``rank_error`` of its true rank."""
    group_keys = ["ocean_basin", "species_key"]
    quantiles = percentile_approx(
        "measured", list(QUANTILE_LEVELS.values()), math.ceil(1 / rank_error)
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(QUANTILE_LEVELS)
    ]
    return (
        unpivot_measures(facts, group_keys)
        .groupBy(*group_keys, "measure")
        .agg(count("*").alias("n_values"), *quantile_columns)
    )


def sketch_monthly_cells(facts: DataFrame, cell_degrees: float = 0.0625) -> DataFrame:
    """Return the sighting count and a HyperLogLog sketch of occupied grid cells per species and month."""
    return facts.groupBy("species_key", "year", "month").agg(
        count("*").alias("n_sightings"),
        _distinct_sketch(*grid_cell(cell_degrees).values()).alias("cells"),
    )


def estimate_range_growth(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative occupied cell counts per species, using only the monthly sketches."""
    cumulative_window = Window.partitionBy("species_key").orderBy("year")
    return (
        monthly_sketches.groupBy("species_key", "year")
        .agg(
            F.sum("n_sightings").alias("n_sightings"),
            hll_union_agg("cells").alias("cells"),
        )
        .withColumn("approx_cells", hll_sketch_estimate("cells"))
        .withColumn(
            "approx_cells_to_date",
            hll_sketch_estimate(hll_union_agg("cells").over(cumulative_window)),
        )
        .drop("cells")
    )


def find_frequent_places(sightings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every location with more than ``min_share`` of the sightings, with its estimated count.

    The frequent-items sketch never underestimates. It is sized to overestimate by less than a sixth of
    ``min_share``, so locations slightly below the threshold may also be returned.
    """
    max_items_tracked = lit(math.ceil(20 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    # Add zero to normalize -0.0 to 0.0; otherwise the same location would have different string keys.
    location_key = concat_ws(
        " ", *(col(name) + 0.0 for name in COORDINATE_COLUMNS)
    ).alias("place")
    # Merge in two stages so the final task does not receive one sketch per input partition.
    partial_sketches = (
        sightings.select(
            location_key, (spark_partition_id() % 256).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("n"),
            call_function("approx_top_k_accumulate", "place", max_items_tracked).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input produces no rows, since zero sketches cannot be combined.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n").alias("n"),
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
    )
    coordinates = [
        split("item", " ")[index].cast("double").alias(name)
        for index, name in enumerate(COORDINATE_COLUMNS)
    ]
    return (
        merged_sketch.select(
            "n", inline(call_function("approx_top_k_estimate", "sketch", top_k))
        )
        .filter(col("count") > min_share * col("n"))
        .select(*coordinates, col("count").alias("approx_sightings"))
    )
