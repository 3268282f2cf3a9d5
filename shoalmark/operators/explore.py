"""Metrics and chart data for the dashboard.

These cover every record with coordinates, even undated or out-of-range ones, so their totals exceed the mart's.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    format_number,
    format_string,
    inline,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from shoalmark.functions.dates import month_start
from shoalmark.functions.geo import has_finite_coordinates
from shoalmark.functions.labels import common_name, life_stage_label
from shoalmark.functions.numbers import finite
from shoalmark.operators.ranking import with_row_numbers
from shoalmark.schemas import (
    NUMERIC_COLUMNS,
    COORDINATE_COLUMNS,
    RECORD_COLUMNS,
    SERIES_KEY,
)

HISTOGRAM_MEASURES = ("sea_surface_temp", "depth")
HISTOGRAM_BINS = 40

FACETS = ["common_name", "life_stage_clean"]


def label_sightings(occurrences: DataFrame) -> DataFrame:
    """Keep records with finite coordinates and add the two facet columns that the dashboard filters on."""
    return (
        occurrences.filter(has_finite_coordinates())
        .select(*(name for name in RECORD_COLUMNS if name != "species"))
        .withColumns(
            {
                name: finite(name)
                for name in NUMERIC_COLUMNS
                if name not in COORDINATE_COLUMNS
            }
        )
        .withColumns(
            {"common_name": common_name(), "life_stage_clean": life_stage_label()}
        )
    )


def select_facets(
    sightings: DataFrame,
    common_names: Sequence[str] | None = None,
    life_stages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter sightings by common name and life stage. ``None`` disables a filter; an empty list matches no rows."""
    for facet, selected_values in zip(FACETS, (common_names, life_stages)):
        if selected_values is not None:
            sightings = sightings.filter(col(facet).isin(list(selected_values)))
    return sightings


def aggregate_dataset_totals(
    sightings: DataFrame, by: Sequence[str] = FACETS
) -> DataFrame:
    """Pre-aggregate counts, sums and min/max per dataset and ``by`` group for the ``..._from_totals`` functions."""
    return sightings.groupBy(*by, "dataset_id").agg(
        count("*").alias("n"),
        F.sum("sea_surface_temp").alias("sum_sst"),
        count("sea_surface_temp").alias("n_sst"),
        F.sum("depth").alias("sum_depth"),
        count("depth").alias("n_depth"),
        *(array(F.min(name), F.max(name)).alias(name) for name in HISTOGRAM_MEASURES),
    )


def _totals_and_means() -> list[Column]:
    return [
        coalesce(F.sum("n"), lit(0)).alias("total_sightings"),
        try_divide(F.sum("sum_sst"), F.sum("n_sst")).alias("avg_sst"),
        try_divide(F.sum("sum_depth"), F.sum("n_depth")).alias("avg_depth"),
    ]


def headline_figures(sightings: DataFrame) -> DataFrame:
    """Return one row of KPIs: sighting and dataset counts, mean temperature and depth, and their display strings."""
    return headline_from_totals(aggregate_dataset_totals(sightings, []))


def headline_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the headline KPIs from pre-aggregated totals."""

    def format_one_decimal(name: str) -> Column:
        return when(isnotnull(name), format_string("%.1f", name))

    kpis = totals.agg(
        *_totals_and_means(), count_distinct("dataset_id").alias("unique_datasets")
    )
    return kpis.select(
        "*",
        format_number("total_sightings", 0).alias("total_text"),
        format_one_decimal("avg_sst").alias("sst_text"),
        format_one_decimal("avg_depth").alias("depth_text"),
    )


def build_kpi_cube(sightings: DataFrame) -> DataFrame:
    """Compute the headline KPIs per facet combination, with subtotals and a grand total. A null facet means all values."""
    cube = aggregate_dataset_totals(sightings).cube(*FACETS)
    return cube.agg(
        *_totals_and_means(), count_distinct("dataset_id").alias("unique_datasets")
    )


def life_stage_choices(sightings: DataFrame) -> DataFrame:
    """Return the distinct life stages, numbered in code point order. They are free text, so cardinality may be high."""
    return with_row_numbers(
        sightings.select("life_stage_clean").distinct(),
        "sort_order",
        ["life_stage_clean"],
    )


def count_life_stages(sightings: DataFrame) -> DataFrame:
    """Count sightings per life stage, numbered by descending count."""
    return life_stages_from_totals(sightings.withColumn("n", lit(1)))


def life_stages_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the life stage counts from pre-aggregated totals."""
    counts = totals.groupBy("life_stage_clean").agg(F.sum("n").alias("n_sightings"))
    return with_row_numbers(
        counts, "sort_order", [desc("n_sightings"), "life_stage_clean"]
    )


def extremes_from_totals(totals: DataFrame) -> DataFrame:
    """Explode the pre-aggregated minimum and maximum of each histogram measure into rows."""
    return totals.select(inline(arrays_zip(*HISTOGRAM_MEASURES)))


def histograms(
    sightings: DataFrame,
    measures: Sequence[str] = HISTOGRAM_MEASURES,
    bins: int = HISTOGRAM_BINS,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Count each measure's values in equal-width bins between its minimum and maximum. Empty bins are omitted.

    Pass ``extremes``, a small DataFrame with the same minima and maxima, to avoid an extra scan for the bounds.
    """

    def unpivot_values(df: DataFrame) -> DataFrame:
        return df.unpivot([], list(measures), "measure", "value").filter(
            isnotnull("value")
        )

    values = unpivot_values(sightings)
    bounds = unpivot_values(sightings if extremes is None else extremes)
    measure_ranges = bounds.groupBy("measure").agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("extent")
    )
    bin_position = coalesce(
        try_divide(bins * (col("value") - col("low")), "extent"), lit(0.0)
    )

    def bin_edge(index: Column) -> Column:
        return F.round(col("low") + index * col("extent") / bins, 9)

    return (
        values.join(broadcast(measure_ranges), "measure")
        .groupBy(
            "measure",
            "low",
            "extent",
            (floor(least(bin_position, lit(bins - 1))) + 1).alias("bin"),
        )
        .agg(count("*").alias("n_values"))
        .select(
            "measure",
            "bin",
            bin_edge(col("bin") - 1).alias("lo"),
            bin_edge(col("bin")).alias("hi"),
            "n_values",
        )
    )


def positions(sightings: DataFrame) -> DataFrame:
    """Return the coordinates of every sighting, including duplicates."""
    return sightings.select(*COORDINATE_COLUMNS)


def temperature_depth_pairs(sightings: DataFrame) -> DataFrame:
    """Return the temperature, depth and common name of sightings that have both measures."""
    return sightings.select("sea_surface_temp", "depth", "common_name").dropna()


def timeline(mart: DataFrame) -> DataFrame:
    """Return the mart's sighting counts in chronological order, dated by the first day of each month."""
    monthly_counts = mart.select(
        month_start().alias("month_start"), *SERIES_KEY, "sighting_count"
    )
    return monthly_counts.orderBy("month_start", *SERIES_KEY)
