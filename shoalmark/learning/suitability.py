"""Habitat suitability per species, grid cell and month.

Raw counts mostly reflect sampling bias. Following the target-group approach (Phillips et al., 2009), sampling effort
is estimated from the records of all species: a visit is one dataset in one cell on one day, and suitability is the
probability that a visit detects the species. Each window partition is one pool of cells, at most a few thousand rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
)

from shoalmark.functions.geo import grid_cell
from shoalmark.sources.scratch import materialize
from shoalmark.sources.taxa import species_keys

_CELL_MONTH_KEY = ["cell_x", "cell_y", "month"]

# Pool sizes used to refine the estimate, from coarse to fine, as (side length in cells, duration in months).
_POOLING_LEVELS = ((20, 12), (5, 12), (20, 3), (1, 12), (20, 1), (1, 1))


def _count_visits(facts: DataFrame, degrees: float) -> DataFrame:
    """Count visits and detections for each species in every visited cell and calendar month."""
    visit_key = [*_CELL_MONTH_KEY, "event_date", "dataset_id"]
    detections = materialize(
        facts.withColumns(grid_cell(degrees))
        .select(*visit_key, "species_key")
        .distinct()
    )
    species = species_keys(detections.select("species_key").distinct())
    effort = (
        detections.select(*visit_key)
        .distinct()
        .groupBy(*_CELL_MONTH_KEY)
        .agg(count("*").alias("n_visits"))
    )
    detection_counts = detections.groupBy("species_key", *_CELL_MONTH_KEY).agg(
        count("*").alias("n_detections")
    )
    return (
        effort.withColumn("species_key", explode(lit(species).cast("array<string>")))
        .join(detection_counts, ["species_key", *_CELL_MONTH_KEY], "left")
        .fillna(0, ["n_detections"])
    )


def _with_species_stats(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Add per-species aggregates. The broadcast is safe because ``species_keys`` enforces a species limit."""
    df = materialize(df)
    return df.join(broadcast(df.groupBy("species_key").agg(*agg_exprs)), "species_key")


def _apply_shrinkage(df: DataFrame, pool_cells: int, pool_months: int) -> DataFrame:
    """Update ``suitability`` towards each pool's observed detection rate, using the current estimate as the prior.

    Between-pool variance is estimated from overdispersion (method of moments for a beta-binomial model). If that
    variance is low, or a pool has few visits, the coarser estimate dominates.
    """
    pool_window = Window.partitionBy("species_key", "pool")
    prob, n = col("suitability"), col("n_visits")
    sum_exprs = {
        "visits": n,
        "found": col("n_detections"),
        "expected": n * prob,
        "noise": n * prob * (1 - prob),
    }
    visits, observed, expected, binomial_variance = map(col, sum_exprs)

    def sum_over_pools(value: Column) -> Column:
        return F.sum(value * n / visits)

    # A pool with a large share of all visits has influenced the estimate, so its residual has lower sampling variance.
    sampling_variance = binomial_variance * (1 - visits / col("all_visits"))
    excess_variance = sum_over_pools(
        (F.pow(observed - expected, 2) - sampling_variance) / visits
    )
    dispersion = try_divide(
        excess_variance, sum_over_pools(sampling_variance * (visits - 1) / visits)
    )
    prior_visits = 1 / least(greatest(dispersion, lit(0.001)), lit(0.5)) - 1
    shift = (observed - expected) * visits / (visits + col("prior_visits"))

    # Scale the odds of every row in a pool by the same factor, which keeps probabilities between 0 and 1.
    detection_weight = prob * (1 + try_divide("shift", expected))
    miss_weight = (1 - prob) * (1 - try_divide("shift", visits - expected))
    pool_coords = [
        col("cell_x") / pool_cells,
        col("cell_y") / pool_cells,
        (col("month") - 1) / pool_months,
    ]
    pooled = df.withColumn("pool", struct(*map(floor, pool_coords)))
    pooled = pooled.withColumns(
        {name: F.sum(value).over(pool_window) for name, value in sum_exprs.items()}
    )
    return (
        _with_species_stats(pooled, prior_visits.alias("prior_visits"))
        .withColumn("shift", shift)
        .withColumn(
            "suitability",
            coalesce(
                try_divide(detection_weight, detection_weight + miss_weight), prob
            ),
        )
        .select(*df.columns)
    )


def map_suitability(facts: DataFrame, degrees: float = 1) -> DataFrame:
    """Estimate each species' ``suitability`` in every visited cell and calendar month.

    ``relative_suitability`` is above 1 where the detection probability exceeds the species' overall detection rate.
    """
    agg_exprs = F.sum("n_visits").alias("all_visits"), (
        F.sum("n_detections") / F.sum("n_visits")
    ).alias("overall")
    df = _with_species_stats(_count_visits(facts, degrees), *agg_exprs).withColumn(
        "suitability", col("overall")
    )
    for pool_cells, pool_months in _POOLING_LEVELS:
        df = _apply_shrinkage(df, pool_cells, pool_months)
    relative_suitability = col("suitability") / col("overall")
    return df.withColumn("relative_suitability", relative_suitability).drop(
        "overall", "all_visits"
    )
