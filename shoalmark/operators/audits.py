"""Data quality audits of the warehouse table's datasets, ids, names, dates, positions and measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    translate,
    when,
)

from shoalmark.functions.dates import event_period, parse_day
from shoalmark.functions.geo import has_finite_coordinates, has_valid_coordinates
from shoalmark.functions.labels import normalized_name
from shoalmark.functions.numbers import is_finite
from shoalmark.operators.cleaning import nullify_non_finite
from shoalmark.operators.joins import broadcast_if_small, join_skewed
from shoalmark.operators.models import unpivot_measures
from shoalmark.operators.ranking import exact_quantiles
from shoalmark.schemas import COORDINATE_COLUMNS, VALUE_COLUMNS
from shoalmark.sources.scratch import materialize


def score_datasets(occurrences: DataFrame) -> DataFrame:
    """Compute each dataset's row, distinct id and defect counts, and the count and date range of its facts."""
    fact_day = when(has_valid_coordinates(), col("day"))
    defect_conditions = {
        "n_no_coordinates": ~has_finite_coordinates(),
        "n_out_of_range": has_finite_coordinates() & ~has_valid_coordinates(),
        "n_zero_point": (col("latitude") == 0) & (col("longitude") == 0),
        "n_undated": isnull("day"),
        "n_no_sst": ~is_finite("sea_surface_temp"),
        "n_no_life_stage": isnull("life_stage"),
    }
    return (
        occurrences.withColumn("day", parse_day("event_date"))
        .groupBy("dataset_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("occurrence_id").alias("n_ids"),
            *(
                count_if(condition).alias(name)
                for name, condition in defect_conditions.items()
            ),
            count(fact_day).alias("n_facts"),
            F.min(fact_day).alias("first_date"),
            F.max(fact_day).alias("last_date"),
        )
    )


def recover_dates(occurrences: DataFrame) -> DataFrame:
    """Return the format of each record's event date, and the first and last day of the period it covers."""
    columns = ["occurrence_id", "species_key", "event_date"]
    return occurrences.select(
        *columns, event_period("event_date").alias("period")
    ).select(*columns, "period.*")


def suggest_position_repairs(
    occurrences: DataFrame, cell_degrees: float = 2, min_ratio: float = 20
) -> DataFrame:
    """Suggest repairs for common coordinate errors: swapped axes, a flipped sign, or longitude in the 0-360 range.

    A candidate is suggested if its grid cell has at least ``min_ratio`` times as many records of the species
    (``n_there``) as the published position's cell (``n_here``, 0 if out of range). If several candidates qualify,
    the one with the highest count is chosen.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    candidates = {
        "published": (latitude, longitude),
        "swap": (longitude, latitude),
        "negate_latitude": (-latitude, longitude),
        "negate_longitude": (latitude, -longitude),
        "wrap_longitude": (latitude, longitude - 360),
    }

    def cell_id(lat: Column, lon: Column) -> Column:
        in_range = lat.between(-90, 90) & lon.between(-180, 180)
        return when(
            in_range, floor(lon / cell_degrees) * 1_000_000 + floor(lat / cell_degrees)
        )

    points = occurrences.filter(has_finite_coordinates())
    counts = points.groupBy(
        col("species_key").alias("seen"), cell_id(latitude, longitude).alias("cell")
    ).count()
    counts = broadcast_if_small(materialize(counts))
    for name, (lat, lon) in candidates.items():
        candidate = struct(
            coalesce("count", lit(0)).alias("n"), lit(name).alias("repair"), lat, lon
        )
        points = (
            points.join(
                counts,
                (col("species_key") == col("seen"))
                & (cell_id(lat, lon) == col("cell")),
                "left",
            )
            .withColumn(
                name,
                candidate.cast(
                    "struct<n: bigint, repair: string, north: double, east: double>"
                ),
            )
            .drop(*counts.columns)
        )
    best = greatest(*candidates)
    published_count = col("published.n")
    return points.filter(
        best.n >= greatest(min_ratio * published_count, published_count + 1)
    ).select(
        "occurrence_id",
        "species_key",
        "dataset_id",
        *COORDINATE_COLUMNS,
        best.repair.alias("repair"),
        best.north.alias("repaired_latitude"),
        best.east.alias("repaired_longitude"),
        published_count.alias("n_here"),
        best.n.alias("n_there"),
    )


def find_id_conflicts(occurrences: DataFrame) -> DataFrame:
    """Find duplicate ids and classify whether their rows differ in species, differ in other fields or are identical."""
    rows_with_id = nullify_non_finite(occurrences.filter(isnotnull("occurrence_id")))
    duplicate_ids = materialize(
        rows_with_id.groupBy("occurrence_id")
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    conflict_type = (
        when(col("n_species") > 1, "cross_species")
        .when(col("n_versions") > 1, "conflicting")
        .otherwise("identical")
    )
    return (
        join_skewed(rows_with_id, duplicate_ids, ["occurrence_id"], "n_rows")
        .groupBy("occurrence_id", "n_rows")
        .agg(
            count_distinct("species_key").alias("n_species"),
            count_distinct(struct(*VALUE_COLUMNS)).alias("n_versions"),
        )
        .withColumn("conflict_type", conflict_type)
    )


def audit_names(occurrences: DataFrame, species_keys: list[str]) -> DataFrame:
    """Classify each spelling of a scientific name against its own ``species_key`` and the other listed species."""
    name = col("clean_name")
    expected_name = translate("species_key", "_", " ")
    matches_other_species = exists(
        lit(species_keys).cast("array<string>"),
        lambda key: (key != col("species_key"))
        & name.contains(translate(key, "_", " ")),
    )
    match_status = (
        when(name.isNull() | (name == ""), "missing")
        .when(name == expected_name, "match")
        .when(matches_other_species, "other_species")
        .when(name.contains(expected_name), "variant")
        .otherwise("unrecognised")
    )
    return (
        occurrences.groupBy("species_key", "scientific_name")
        .agg(
            count("*").alias("n_rows"), count_distinct("dataset_id").alias("n_datasets")
        )
        .withColumn("clean_name", normalized_name())
        .select(
            "species_key",
            "scientific_name",
            "clean_name",
            match_status.alias("verdict"),
            "n_rows",
            "n_datasets",
        )
    )


def find_outliers(facts: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find measurements more than ``iqr_multiplier`` IQRs outside the quartiles for their species and basin."""
    group_keys = ["species_key", "ocean_basin", "measure"]
    measurements = unpivot_measures(
        facts, ["occurrence_id", "species_key", "ocean_basin"]
    )
    quartiles = materialize(
        exact_quantiles(measurements, group_keys, "measured", {"q1": 0.25, "q3": 0.75})
    )
    measured = col("measured")
    q1 = col("q1")
    q3 = col("q3")
    return (
        measurements.join(broadcast_if_small(quartiles), group_keys)
        .filter(
            greatest(q1 - measured, measured - q3) > iqr_multiplier * (q3 - q1) + 1e-6
        )
        .select("occurrence_id", *group_keys, "measured", "q1", "q3")
    )
