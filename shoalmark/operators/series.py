"""Monthly count time series and their descriptive statistics.

A series has at most one row per calendar month, so its window partition stays small regardless of the number of facts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count_distinct,
    covar_pop,
    explode,
    hypot,
    isnotnull,
    lead,
    least,
    lit,
    map_from_entries,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sin,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from shoalmark.functions.dates import (
    DAYS_PER_YEAR,
    month_index,
    month_start,
    season_angle,
    split_month_index,
)
from shoalmark.schemas import SERIES_KEY

# Seasonal decomposition requires at least two full annual cycles.
MIN_MONTHS = 24

_BASIN_SPECIES_KEY = ["ocean_basin", "species_key"]


def monthly_counts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the facts into a monthly ``sighting_count`` series per group."""
    return facts.groupBy(*keys, "year", "month").agg(
        F.count("*").alias("sighting_count")
    )


def select_series(mart: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Select the monthly series from a mart, dropping rows with a null key."""
    return mart.select(*keys, "year", "month", "sighting_count").dropna(
        subset=list(keys)
    )


def filter_by_min_history(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Keep the series with at least ``min_months`` observed months, and add that count as ``n_observed``."""
    with_counts = series.withColumn(
        "n_observed", F.count("*").over(Window.partitionBy(*keys))
    )
    return with_counts.filter(col("n_observed") >= min_months)


def fill_gaps(series: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add a zero-count row for every missing month between the first and last month of each series."""
    index = month_index()
    fill_end = coalesce(
        lead(index).over(Window.partitionBy(*keys).orderBy(index)) - 1, index
    )
    count = when(col("_month") == index, col("sighting_count")).otherwise(0)
    return (
        series.withColumn("_until", fill_end)
        .withColumn("_month", explode(sequence(index, "_until")))
        .withColumns({"sighting_count": count, **split_month_index("_month")})
        .drop("_until", "_month")
    )


def describe_coverage(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Return the length, first and last month, gaps and scoring eligibility of each series."""
    index = month_index()
    gap = coalesce(
        index - F.lag(index).over(Window.partitionBy(*keys).orderBy(index)) - 1, lit(0)
    )
    return (
        series.withColumn("gap", gap)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_months"),
            F.min(month_start()).alias("first_month"),
            F.max(month_start()).alias("last_month"),
            F.sum("gap").alias("missing_months"),
            F.max("gap").alias("longest_gap"),
        )
        .withColumn("eligible", col("n_months") >= min_months)
    )


def year_on_year(series: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return gap-filled monthly counts with the prior-year count and the rolling twelve-month sum."""
    window = Window.partitionBy(*keys).orderBy("year", "month")
    rolling_sum = when(
        row_number().over(window) >= 12,
        F.sum("sighting_count").over(window.rowsBetween(-11, 0)),
    )
    return fill_gaps(series, keys).select(
        *keys,
        month_start().alias("month_start"),
        "sighting_count",
        F.lag("sighting_count", 12).over(window).alias("count_year_before"),
        rolling_sum.alias("rolling_12"),
    )


def profile_seasons(
    facts: DataFrame, keys: Sequence[str] = _BASIN_SPECIES_KEY
) -> DataFrame:
    """Return twelve rows per group with each calendar month's sightings, share and mean temperature across all years."""
    monthly_stats = facts.groupBy(*keys, "year", "month").agg(
        F.count("*").alias("n"),
        F.sum("sea_surface_temp").alias("sum_sst"),
        F.count("sea_surface_temp").alias("n_sst"),
    )
    pooled_stats = monthly_stats.groupBy(*keys, "month").agg(
        struct(
            F.sum("n").alias("n_sightings"),
            F.count("*").alias("n_years"),
            try_divide(F.sum("sum_sst"), F.sum("n_sst")).alias("avg_sst"),
        ).alias("figures")
    )
    # The collected map has at most twelve entries per group.
    profiles = pooled_stats.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("month", "figures"))).alias("by_month"),
        F.sum("figures.n_sightings").alias("total"),
        min_by("month", struct(-col("figures.n_sightings"), "month")).alias("peak"),
    )
    stats = try_element_at("by_month", col("month"))
    n_sightings = coalesce(stats.n_sightings, lit(0))
    return profiles.withColumn(
        "month", explode(sequence(lit(1), lit(12)).cast("array<bigint>"))
    ).select(
        *keys,
        "month",
        n_sightings.alias("n_sightings"),
        coalesce(stats.n_years, lit(0)).alias("n_years"),
        (n_sightings / col("total")).alias("share"),
        stats.avg_sst.alias("avg_sst"),
        (col("month") == col("peak")).alias("is_peak"),
    )


def compute_season_timing(
    facts: DataFrame, keys: Sequence[str] = _BASIN_SPECIES_KEY
) -> DataFrame:
    """Compute the mean sighting day per group and year, and how many days it falls after the all-years mean.

    Uses a circular mean, so a season that spans New Year is centred there rather than in July.
    ``concentration`` ranges from 0 (evenly spread, so the mean is undefined) to 1 (all on one day).
    """
    days_per_radian = DAYS_PER_YEAR / (2 * math.pi)
    x, y = col("x"), col("y")
    baseline_x, baseline_y = (
        F.sum(component).over(Window.partitionBy(*keys)) for component in (x, y)
    )

    def vector_to_days(vector_x: Column, vector_y: Column) -> Column:
        return when(
            hypot(vector_x, vector_y) > 1e-6,
            atan2(vector_y, vector_x) * days_per_radian,
        )

    return (
        facts.groupBy(*keys, "year")
        .agg(
            F.count("*").alias("n_sightings"),
            F.sum(cos(season_angle())).alias("x"),
            F.sum(sin(season_angle())).alias("y"),
        )
        .select(
            *keys,
            "year",
            "n_sightings",
            F.round(pmod(vector_to_days(x, y), lit(DAYS_PER_YEAR)), 6).alias(
                "centre_day"
            ),
            F.round(hypot(x, y) / col("n_sightings"), 6).alias("concentration"),
            F.round(
                vector_to_days(
                    x * baseline_x + y * baseline_y, y * baseline_x - x * baseline_y
                ),
                6,
            ).alias("days_late"),
        )
    )


def compute_detection_rates(facts: DataFrame) -> DataFrame:
    """Compute the share of a basin's visits that recorded each species, for every month in which it was sighted.

    A visit is a dataset and date with at least one record in the basin. Unlike a raw count, the rate is not inflated
    by greater observer effort or by one observer logging the same animals repeatedly.
    """
    basin_month_keys = ["ocean_basin", "year", "month"]
    visit_key = struct("event_date", "dataset_id")
    counts_per_visit = facts.groupBy(
        *basin_month_keys, "species_key", "event_date", "dataset_id"
    ).count()
    # Rows with a null species are the subtotals across all species.
    totals = counts_per_visit.groupingSets(
        [[*basin_month_keys, "species_key"], basin_month_keys],
        *basin_month_keys,
        "species_key",
    ).agg(
        F.sum("count").alias("sighting_count"),
        count_distinct(visit_key).alias("n_detections"),
    )
    return (
        totals.withColumn(
            "n_visits",
            F.max("n_detections").over(Window.partitionBy(*basin_month_keys)),
        )
        .filter(isnotnull("species_key"))
        .withColumn("detection_rate", col("n_detections") / col("n_visits"))
    )


def correlate_with_temperature(
    facts: DataFrame, keys: Sequence[str] = _BASIN_SPECIES_KEY, max_lag: int = 3
) -> DataFrame:
    """Compute the Pearson correlation between monthly counts and lagged mean temperature, per group and lag.

    The correlation is null if there are fewer than three pairs or either variable is constant.
    """
    window = Window.partitionBy(*keys).orderBy(month_index())
    lagged_sst = array(
        *(
            F.max("sst").over(window.rangeBetween(-lag, -lag))
            for lag in range(max_lag + 1)
        )
    )
    pairs = (
        facts.groupBy(*keys, "year", "month")
        .agg(F.count("*").alias("n"), avg("sea_surface_temp").alias("sst"))
        .select(*keys, "n", lagged_sst.alias("earlier"))
        .select(*keys, "n", posexplode("earlier").alias("lag", "sst"))
        .withColumn("n", when(isnotnull("sst"), col("n")))
    )
    has_variance = least(F.max("n") - F.min("n"), F.max("sst") - F.min("sst")) >= 1e-9
    pearson = try_divide(covar_pop("n", "sst"), stddev_pop("n") * stddev_pop("sst"))
    return pairs.groupBy(*keys, col("lag").cast("long").alias("lag_months")).agg(
        F.count("sst").alias("n_pairs"),
        when((F.count("sst") >= 3) & has_variance, F.round(pearson, 9)).alias(
            "correlation"
        ),
    )
