"""Feature engineering and train/test splits shared by the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    log2,
    signum,
    when,
)

from shoalmark.operators.joins import broadcast_if_small

FIRST_TEST_YEAR = 2023

# Lower than any real value, so that a tree split can isolate missing values.
_MISSING_SENTINEL = -1e6
_PRIOR_ROWS = 2


def data_split(label: str, first_test_year: int = FIRST_TEST_YEAR) -> Column:
    """Assign ``unlabelled``, ``train`` or ``test``. The split is temporal because models are applied to newer data."""
    return (
        when(isnull(label), "unlabelled")
        .when(col("year") < first_test_year, "train")
        .otherwise("test")
    )


def depth_band(bands_per_doubling: int = 1) -> Column:
    """Bucket depth into log-scale integer bands: 0 at the surface, negative for negative depths."""
    return (
        signum("depth_m") * ceil(bands_per_doubling * log2(1 + F.abs("depth_m")))
    ).cast("long")


def build_context_features() -> dict[str, Column]:
    """Build location, month and sea condition features for tree models, binned so that many rows share values."""
    features = {
        "latitude_band": floor("latitude"),
        "longitude_band": floor("longitude"),
        "calendar_month": col("month"),
        # Shift the southern hemisphere by six months to align the seasons.
        "northern_month": (col("month") + when(col("latitude") < 0, 6).otherwise(0))
        % 12,
        "depth_band": depth_band(2),
        "temperature_band": floor(col("sea_surface_temp") / 2),
        "salinity_band": floor("sea_surface_salinity"),
    }
    return {
        name: coalesce(feature.cast("double"), lit(_MISSING_SENTINEL))
        for name, feature in features.items()
    }


def fit_target_encoding(
    examples: DataFrame, column: str, label: str, classes: Sequence[str]
) -> tuple[DataFrame, list[float]]:
    """Target-encode each value of a categorical column, including null, as class proportions weighted by ``count``.

    Returns a lookup table with ``<column>_shares`` and the class priors. Rare values are smoothed towards the priors,
    which also serve as the fallback for unseen values.
    """
    counts = [
        F.sum(when(col(label) == name, col("count")).otherwise(0)) for name in classes
    ]
    priors = list(examples.agg(*(count / F.sum("count") for count in counts)).first())
    smoothed = [
        (count + _PRIOR_ROWS * prior) / (F.sum("count") + _PRIOR_ROWS)
        for count, prior in zip(counts, priors)
    ]
    return (
        broadcast_if_small(
            examples.groupBy(column).agg(array(*smoothed).alias(f"{column}_shares"))
        ),
        priors,
    )
