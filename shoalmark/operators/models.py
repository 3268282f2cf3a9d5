"""The warehouse models: staging, facts and the monthly mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    isnotnull,
    lit,
    month,
    try_divide,
    year,
)

from shoalmark.functions.columns import prevent_inlining
from shoalmark.functions.dates import event_period, parse_day
from shoalmark.functions.geo import has_finite_coordinates, has_valid_coordinates
from shoalmark.functions.labels import BASINS, OTHER, BasinBox, ocean_basin
from shoalmark.functions.numbers import finite
from shoalmark.schemas import MART_KEY

STAGING_COLUMNS = [
    "occurrence_id",
    "scientific_name",
    "species",
    "latitude",
    "longitude",
    "event_date",
    "year",
    "month",
    "depth_m",
    "life_stage",
    "basis_of_record",
    "sea_surface_temp",
    "sea_surface_salinity",
    "dataset_id",
]

# Environmental measures averaged in the marts, mapped from short name to fact column.
MEASURE_COLUMNS = {
    "sst": "sea_surface_temp",
    "sss": "sea_surface_salinity",
    "depth": "depth_m",
}


def _year_and_month(date_col: Column) -> dict[str, Column]:
    return {"year": year(date_col).cast("long"), "month": month(date_col).cast("long")}


def to_staging(occurrences: DataFrame) -> DataFrame:
    """Keep records with finite coordinates and parse the date, year and month (null unless the value is a plain date)."""
    return (
        occurrences.filter(has_finite_coordinates())
        .withColumnRenamed("depth", "depth_m")
        .withColumn("event_date", prevent_inlining(parse_day("event_date")))
        .withColumns({name: finite(name) for name in MEASURE_COLUMNS.values()})
        .withColumns(_year_and_month(col("event_date")))
    )


def to_facts(staging: DataFrame, basins: Sequence[BasinBox] = BASINS) -> DataFrame:
    """Keep staged records with a date and valid coordinates, and add ``ocean_basin``."""
    return staging.filter(has_valid_coordinates() & isnotnull("event_date")).withColumn(
        "ocean_basin", ocean_basin(boxes=basins)
    )


def facts_of(occurrences: DataFrame) -> DataFrame:
    """Transform occurrences into facts via staging. Extra columns, such as ``species_key``, are passed through."""
    return to_facts(to_staging(occurrences))


def aggregate_monthly(
    facts: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute the mart metrics and any ``extra`` aggregates for all facts, including those outside the named basins."""
    means = [
        avg(column).alias(f"avg_{name}") for name, column in MEASURE_COLUMNS.items()
    ]
    return facts.groupBy(*by, *MART_KEY).agg(
        count("*").alias("sighting_count"), *means, *extra
    )


def is_in_mart() -> Column:
    """Return a predicate for the monthly groups included in the mart: those in a named basin."""
    return col("ocean_basin") != OTHER


def to_monthly_mart(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute sighting counts and mean measures per named basin, scientific name, month and any ``by`` columns."""
    return aggregate_monthly(facts, by).filter(is_in_mart())


def count_with_recovered_dates(occurrences: DataFrame) -> DataFrame:
    """Compute the mart's counts with lenient date parsing, accepting timestamps, year-months and ranges within one month.

    ``n_recovered`` is the part of ``sighting_count`` that strict date parsing would drop.
    """
    first_day = col("period.first_day")
    last_day = col("period.last_day")
    return (
        occurrences.filter(has_valid_coordinates())
        .withColumn("period", prevent_inlining(event_period("event_date")))
        .filter(last_day <= F.last_day(first_day))
        .withColumns({"ocean_basin": ocean_basin(), **_year_and_month(first_day)})
        .groupBy(*MART_KEY)
        .agg(
            count("*").alias("sighting_count"),
            count_if(col("period.date_form") != "day").alias("n_recovered"),
        )
    )


def roll_up(facts: DataFrame) -> DataFrame:
    """Compute sighting counts, dataset counts and means per basin, species and year, with subtotals and a grand total.

    Facts are pre-aggregated per dataset, so the rollup expands only those rows across the four grains.
    """
    keys = ["ocean_basin", "species_key", "year"]
    dataset_totals = facts.groupBy(*keys, "dataset_id").agg(
        count("*").alias("n"),
        *(
            F.sum(column).alias(f"sum_{name}")
            for name, column in MEASURE_COLUMNS.items()
        ),
        *(count(column).alias(f"n_{name}") for name, column in MEASURE_COLUMNS.items()),
    )
    grain = get(lit(["year", "species", "basin", "total"]), bit_count(grouping_id()))
    totals = dataset_totals.rollup(*keys).agg(
        F.sum("n").alias("sighting_count"),
        count_distinct("dataset_id").alias("n_datasets"),
        *(
            try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(f"avg_{name}")
            for name in MEASURE_COLUMNS
        ),
        grain.alias("grain"),
    )
    return totals.select("grain", *totals.columns[:-1])


def unpivot_measures(facts: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per fact and non-null measure, with the ``id_columns``, ``measure`` and ``measured``."""
    value_columns = [
        "sea_surface_temp",
        "sea_surface_salinity",
        col("depth_m").alias("depth"),
    ]
    return facts.unpivot(list(id_columns), value_columns, "measure", "measured").filter(
        isnotnull("measured")
    )
