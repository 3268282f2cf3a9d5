"""Predict sea surface temperature from location and date with a smooth global climatology and regional corrections."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    cos,
    count,
    count_if,
    dayofyear,
    floor,
    greatest,
    least,
    lit,
    sin,
    when,
)

from shoalmark.functions.dates import season_angle
from shoalmark.functions.geo import grid_cell
from shoalmark.learning.features import FIRST_TEST_YEAR, data_split
from shoalmark.schemas import COORDINATE_COLUMNS
from shoalmark.sources.scratch import materialize

COLDEST, WARMEST = -2.0, 40.0
RIDGE_PENALTY = 0.01
REGION_DEGREES = 5

# Pseudo-count of zero-residual measurements that shrinks each regional correction towards zero.
_PRIOR_MEASUREMENTS = 5


def _climate_terms() -> list[Column]:
    """Build the regression features: powers of latitude and annual harmonics with latitude-dependent amplitude."""
    lat = col("latitude") / 90
    abs_lat = F.abs(lat)
    amplitudes = [lit(1.0), lat, lat / (abs_lat + 0.1)]
    harmonics = [
        basis * amplitude
        for basis in (sin("season"), cos("season"))
        for amplitude in amplitudes
    ]
    return [lat, abs_lat, lat * lat, lat * lat * abs_lat, *harmonics]


def _fit_climatology(train_df: DataFrame) -> Column:
    terms = _climate_terms()
    estimator = LinearRegression(
        labelCol="observed_sst", weightCol="n", solver="normal", regParam=RIDGE_PENALTY
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*terms)))
    )
    return sum(
        (term * float(weight) for term, weight in zip(terms, model.coefficients)),
        lit(model.intercept),
    )


def predict_temperatures(
    facts: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return ``predicted_sst`` for every fact, training on in-range measurements before ``first_test_year``.

    Measurements are averaged in one pass by region, degree of latitude and week; all fitting uses these averages.
    """
    valid_sst = when(
        col("sea_surface_temp").between(COLDEST, WARMEST), col("sea_surface_temp")
    )
    region = grid_cell(REGION_DEGREES)
    df = facts.withColumns(
        {"observed_sst": valid_sst, "season": season_angle(), **region}
    )
    df = df.withColumn("data_split", data_split("observed_sst", first_test_year))
    output_columns = [
        "occurrence_id",
        "event_date",
        *COORDINATE_COLUMNS,
        "data_split",
        "observed_sst",
    ]
    train_df = materialize(
        df.filter(col("data_split") == "train")
        .groupBy(
            *region,
            floor("latitude").alias("degree"),
            floor(dayofyear("event_date") / 7).alias("week"),
        )
        .agg(
            count("*").alias("n"),
            *(avg(name).alias(name) for name in ("latitude", "season", "observed_sst")),
        )
    )
    if train_df.isEmpty():
        return df.select(
            *output_columns, lit(None).cast("double").alias("predicted_sst")
        )

    climatology = _fit_climatology(train_df)
    correction = F.sum(col("n") * (col("observed_sst") - climatology)) / (
        F.sum("n") + _PRIOR_MEASUREMENTS
    )
    regional_corrections = train_df.groupBy(*region).agg(correction.alias("correction"))
    predicted = climatology + coalesce("correction", lit(0.0))
    return df.join(broadcast(regional_corrections), list(region), "left").select(
        *output_columns,
        least(greatest(predicted, lit(COLDEST)), lit(WARMEST)).alias("predicted_sst"),
    )


def temperature_metrics(predictions: DataFrame) -> DataFrame:
    """Return a single row with the row count and mean absolute error of the train and test splits."""
    abs_error = F.abs(col("predicted_sst") - col("observed_sst"))
    split_filters = {split: col("data_split") == split for split in ("train", "test")}
    return predictions.agg(
        *(
            count_if(in_split).alias(f"n_{split}")
            for split, in_split in split_filters.items()
        ),
        *(
            avg(when(in_split, abs_error)).alias(f"{split}_mae")
            for split, in_split in split_filters.items()
        ),
    )
