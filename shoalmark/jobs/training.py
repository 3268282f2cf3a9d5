"""Training jobs. Each stores a model's predictions under ``models/<name>`` and logs its parameters and metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shoalmark.lake import MODELS, Lake
from shoalmark.learning import classifiers, forecast, habitats, temperature
from shoalmark.learning.features import FIRST_TEST_YEAR
from shoalmark.sources.run_log import log_run


def _record(
    lake: Lake,
    name: str,
    predictions: DataFrame,
    metrics_fn: Callable[[DataFrame], DataFrame],
    **parameters
) -> DataFrame:
    stored = lake.store(predictions, MODELS, name, "predictions")
    log_run(metrics_fn(stored), lake.path(MODELS, name, "run_log"), **parameters)
    return stored


def run_forecast(
    lake: Lake,
    series: DataFrame,
    year: int,
    spike_factor: float = forecast.SPIKE_FACTOR,
) -> DataFrame:
    """Forecast ``year`` for every series from prior years, and evaluate the forecasts against actual counts."""
    parameters = {
        "model": "robust Poisson regression",
        "year": year,
        "half_life_years": forecast.HALF_LIFE_YEARS,
    }
    forecasts = forecast.forecast_year(series, year, spike_factor=spike_factor)
    return _record(
        lake,
        "forecast",
        forecasts,
        forecast.forecast_metrics,
        **parameters,
        spike_factor=spike_factor
    )


def train_temperature_model(
    lake: Lake, facts: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Train a sea surface temperature model on location and date, and score every fact row."""
    parameters = {
        "model": "ridge regression with regional corrections",
        "first_test_year": first_test_year,
        "ridge_penalty": temperature.RIDGE_PENALTY,
        "region_degrees": temperature.REGION_DEGREES,
    }
    predictions = temperature.predict_temperatures(facts, first_test_year)
    return _record(
        lake, "temperature", predictions, temperature.temperature_metrics, **parameters
    )


def train_life_stage_model(
    lake: Lake, facts: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Train a life stage classifier on labelled facts, and score every fact row."""
    parameters = {
        "model": "random forest",
        "first_test_year": first_test_year,
        **classifiers.FOREST_SETTINGS,
    }
    predictions = classifiers.predict_life_stages(facts, first_test_year)
    return _record(
        lake, "life_stage", predictions, classifiers.life_stage_metrics, **parameters
    )


def train_species_mix_model(
    lake: Lake, facts: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Train a species classifier on context features, and score the facts in the test period."""
    parameters = {
        "model": "random forest",
        "first_test_year": first_test_year,
        **classifiers.FOREST_SETTINGS,
    }
    predictions = classifiers.predict_species_mix(facts, first_test_year)
    return _record(
        lake, "species_mix", predictions, classifiers.species_mix_metrics, **parameters
    )


def train_habitat_clusters(
    lake: Lake, occurrences: DataFrame, n_habitats: int = habitats.N_HABITATS
) -> DataFrame:
    """Cluster the sightings into habitat types, and store the cluster assignments and centroids."""
    clustered = habitats.cluster_habitats(occurrences, n_habitats)
    stored = _record(
        lake,
        "habitats",
        clustered,
        habitats.habitat_metrics,
        model="k-means",
        n_habitats=n_habitats,
    )
    lake.store(
        habitats.compute_habitat_centroids(stored), MODELS, "habitats", "centres"
    )
    return stored
