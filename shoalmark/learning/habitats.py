"""Habitat types: k-means clusters of temperature, salinity and depth."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    struct,
)

from shoalmark.functions.geo import has_finite_coordinates
from shoalmark.operators.cleaning import nullify_non_finite
from shoalmark.sources.scratch import materialize

HABITAT_MEASURES = ["sea_surface_temp", "sea_surface_salinity", "depth"]
N_HABITATS = 6

# Bin width in standard deviations. The rows in each bin become a single weighted point for k-means.
_BIN_WIDTH = 0.1


def _standardize_measures(df: DataFrame) -> list[Column]:
    """Return a z-score column per measure, or 0 if its standard deviation is null, zero or non-finite."""
    moments = df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in HABITAT_MEASURES)
    ).first()
    return [
        (col(name) - mean) / std if std and math.isfinite(std) else lit(0.0)
        for name, (mean, std) in zip(HABITAT_MEASURES, moments)
    ]


def _fit_centroids(df: DataFrame, scaled: list[Column], k: int) -> list[list[float]]:
    """Fit k-means centroids on pre-aggregated bins, so that iterations do not scan the full table."""
    bin_key = array(*(floor(value / _BIN_WIDTH) for value in scaled)).alias("box")
    bins = materialize(
        df.groupBy(bin_key).agg(
            array(*map(avg, scaled)).alias("middle"), count("*").alias("n")
        )
    )
    n_bins = bins.count()
    if n_bins < 2:
        return [[0.0] * len(scaled)]
    # k-means fails if initialization yields fewer than k centroids; using k steps prevents this.
    init_params = {"k": min(k, n_bins), "initSteps": k, "seed": 0}
    estimator = KMeans(weightCol="n", maxIter=30, tol=0.02, **init_params)
    model = estimator.fit(bins.withColumn("features", array_to_vector(col("middle"))))
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def cluster_habitats(occurrences: DataFrame, n_habitats: int = N_HABITATS) -> DataFrame:
    """Assign each record to the nearest ``habitat`` cluster and add its ``squared_distance`` to the centroid.

    Records are dropped unless their coordinates and all three measures are finite.
    """
    georeferenced = nullify_non_finite(occurrences.filter(has_finite_coordinates()))
    df = georeferenced.select("occurrence_id", "species_key", *HABITAT_MEASURES).dropna(
        subset=HABITAT_MEASURES
    )
    scaled = _standardize_measures(df)
    centroids = _fit_centroids(df, scaled, n_habitats)
    distances = [
        sum((x - c) * (x - c) for x, c in zip(scaled, centroid))
        for centroid in centroids
    ]
    return df.withColumn("distances", array(*distances)).select(
        *df.columns,
        (array_position("distances", array_min("distances")) - 1).alias("habitat"),
        array_min("distances").alias("squared_distance"),
    )


def compute_habitat_centroids(clustered: DataFrame) -> DataFrame:
    """Return the sighting count and the mean of each measure, in original units, per habitat."""
    means = [avg(name).alias(name) for name in HABITAT_MEASURES]
    return clustered.groupBy("habitat").agg(count("*").alias("n_sightings"), *means)


def habitat_metrics(clustered: DataFrame) -> DataFrame:
    """Return a single row with the sighting count and the mean squared distance to the assigned centroid."""
    return clustered.agg(
        count("*").alias("n_sightings"),
        avg("squared_distance").alias("mean_squared_distance"),
    )
