"""Spatial neighbourhood operators: isolation detection, temperature imputation and density-based clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shoalmark.operators.cells import index_points
from shoalmark.operators.chains import cluster_connected_points
from shoalmark.operators.joins import join_skewed
from shoalmark.operators.proximity import (
    find_nearest_values,
    find_neighbours,
    find_sparse_points,
)
from shoalmark.schemas import COORDINATE_COLUMNS
from shoalmark.sources.scratch import materialize


def find_isolated_places(points: DataFrame, radius_km: float = 100) -> DataFrame:
    """Return locations with no other location of the same species within the radius, with their row counts."""
    locations = index_points(
        points.groupBy(*COORDINATE_COLUMNS, "species_key").agg(
            count("*").alias("n_rows")
        )
    )
    isolated = find_sparse_points(
        locations, ["species_key"], radius_km, weight=lit(1), min_weight=2
    )
    return isolated.select("species_key", *COORDINATE_COLUMNS, "n_rows")


def impute_temperatures(facts: DataFrame, radius_m: int = 50_000) -> DataFrame:
    """Impute each missing temperature from the nearest measurement in the same month, if one is within the radius."""
    month_keys = ["year", "month"]
    keys = [*COORDINATE_COLUMNS, *month_keys]
    locations = index_points(
        facts.groupBy(*keys).agg(
            F.min("sea_surface_temp").alias("filled_sst"),
            count_if(isnull("sea_surface_temp")).alias("n_gaps"),
        )
    )
    missing_sst = locations.filter(col("n_gaps") > 0).select(*keys, "n_gaps")
    nearest = find_nearest_values(
        missing_sst,
        locations.filter(isnotnull("filled_sst")),
        month_keys,
        "filled_sst",
        radius_m,
    )
    fill_values = materialize(missing_sst.join(nearest, keys, "left"))
    imputed = join_skewed(
        facts.filter(isnull("sea_surface_temp")), fill_values, keys, "n_gaps"
    )
    return imputed.select(
        "occurrence_id",
        "species_key",
        "event_date",
        *COORDINATE_COLUMNS,
        "filled_sst",
        "distance_m",
    )


def cluster_by_density(
    facts: DataFrame, radius_km: float = 25, min_sightings: int = 5
) -> DataFrame:
    """Run DBSCAN per species and year, returning each location's ``role`` and cluster label.

    A cluster is labelled with the coordinates of its smallest core point. A border point takes the smallest label
    among the core points within the radius.
    """
    group_keys = ["species_key", "year"]
    locations = index_points(
        facts.groupBy(*COORDINATE_COLUMNS, *group_keys).agg(
            count("*").alias("n_sightings")
        )
    )
    sparse = materialize(
        find_sparse_points(
            locations, group_keys, radius_km, col("n_sightings"), min_sightings
        )
    )
    dense = materialize(locations.join(sparse.select("point"), "point", "left_anti"))
    components = materialize(
        cluster_connected_points(dense, group_keys, radius_km).withColumn(
            "chain", coalesce("chain", "point")
        )
    )
    labels = components.groupBy("chain").agg(
        F.min(struct(*COORDINATE_COLUMNS)).alias("name"), count("*").alias("n_places")
    )
    core = join_skewed(components, materialize(labels), ["chain"], "n_places")

    border_labels = (
        find_neighbours(sparse, core, group_keys, radius_km)
        .groupBy("probe.point")
        .agg(F.min("other.name").alias("name"))
    )
    non_core = sparse.join(border_labels, "point", "left")

    def select_output(df: DataFrame, role: Column) -> DataFrame:
        label_columns = [
            col(f"name.{coordinate}").alias(f"cluster_{coordinate}")
            for coordinate in COORDINATE_COLUMNS
        ]
        return df.select(
            *group_keys,
            *COORDINATE_COLUMNS,
            "n_sightings",
            role.alias("role"),
            *label_columns,
        )

    border_or_noise = when(isnotnull("name"), "border").otherwise("noise")
    return select_output(core, lit("core")).unionByName(
        select_output(non_core, border_or_noise)
    )
