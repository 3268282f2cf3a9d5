"""Tests that models outperform naive baselines on held-out years, avoid data leakage and handle edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull, lit, pmod, when, xxhash64

from shoalmark.jobs import training
from shoalmark.lake import MODELS
from shoalmark.learning.classifiers import LIFE_STAGES
from shoalmark.learning.forecast import forecast_year
from shoalmark.learning.habitats import HABITAT_MEASURES
from shoalmark.learning.plausibility import score_implausibility
from shoalmark.learning.suitability import map_suitability
from shoalmark.plans import inputs, predictions
from shoalmark.sources.tables import read_table
from tests.support import GREEN, LOGGERHEAD, occurrence, rows, write_tables

QUERIES = [
    predictions.sighting_forecast,
    predictions.sst_model,
    predictions.life_stage_model,
    predictions.species_mix_model,
    predictions.habitat_clusters,
    predictions.habitat_suitability_map,
    predictions.implausible_record_scores,
]


def run_record(lake, model_name: str):
    (record,) = lake.read(MODELS, model_name, "run_log").collect()
    return record


def test_forecast_outperforms_seasonal_naive_baseline(spark, lake, sample_dir):
    series_df = inputs.series(spark, sample_dir)
    forecast_df = training.run_forecast(lake, series_df, 2025)
    pdf = forecast_df.toPandas()
    absolute_error = (pdf.forecast - pdf.actual_count).abs().sum()
    assert absolute_error < 0.9 * (pdf.count_year_before - pdf.actual_count).abs().sum()
    assert run_record(lake, "forecast").absolute_error == absolute_error

    counts = {row[:4]: row[4] for row in rows(series_df)}
    for basin, name, month, actual, _, prior_year_count in rows(forecast_df):
        assert (actual, prior_year_count) == tuple(
            counts.get((basin, name, year, month), 0) for year in (2025, 2024)
        )
    train_only_forecast_df = forecast_year(series_df.where(col("year") < 2025), 2025)
    assert rows(train_only_forecast_df.drop("actual_count")) == rows(
        forecast_df.drop("actual_count")
    )


def test_forecast_ignores_bulk_upload_spike_and_tracks_level_shift(spark):
    seasonal_counts = [
        1000,
        1200,
        1600,
        2200,
        2800,
        3000,
        2700,
        2100,
        1500,
        1100,
        900,
        900,
    ]
    factors = {
        "upload": lambda year, month: 10_000 if (year, month) == (2024, 7) else 1,
        "step": lambda year, month: 2 if year >= 2023 else 1,
    }
    counts = [
        (name, year, month, base_count * factor(year, month))
        for name, factor in factors.items()
        for year in range(2012, 2026)
        for month, base_count in enumerate(seasonal_counts, 1)
    ]
    series_df = spark.createDataFrame(
        counts, "name string, year long, month long, sighting_count long"
    )
    for row in forecast_year(series_df, 2025, ["name"]).collect():
        assert row.forecast == pytest.approx(
            row.actual_count, rel=0.05 if row.name == "upload" else 0.25
        )


def test_forecast_is_zero_for_long_inactive_series(spark, tmp_path):
    old_records = [
        occurrence(event_date=f"000{year}-{month}-1")
        for year in (1, 2)
        for month in range(1, 13)
    ]
    forecast_df = predictions.sighting_forecast(
        spark, write_tables(tmp_path, occurrences=old_records)
    )
    assert rows(forecast_df, "month", "forecast") == [
        (month, 0.0) for month in range(1, 13)
    ]


def test_temperature_model_halves_mae_of_mean_baseline(spark, lake, sample_dir):
    pdf = training.train_temperature_model(
        lake, inputs.facts(spark, sample_dir)
    ).toPandas()
    train = pdf[pdf.data_split == "train"]
    test = pdf[pdf.data_split == "test"]
    mae = (test.predicted_sst - test.observed_sst).abs().mean()
    assert mae <= 0.5 * (train.observed_sst.mean() - test.observed_sst).abs().mean()
    assert np.isfinite(pdf.predicted_sst).all()
    assert run_record(lake, "temperature").test_mae == pytest.approx(mae)


def test_life_stage_model_outperforms_majority_class_baseline(spark, lake, sample_dir):
    pdf = training.train_life_stage_model(
        lake, inputs.facts(spark, sample_dir)
    ).toPandas()
    train = pdf[pdf.data_split == "train"]
    test = pdf[pdf.data_split == "test"]
    accuracy = (test.predicted_stage == test.known_stage).mean()
    assert accuracy >= (test.known_stage == train.known_stage.mode()[0]).mean() + 0.1
    assert pdf.predicted_stage.isin(LIFE_STAGES).all()
    assert run_record(lake, "life_stage").test_accuracy == pytest.approx(accuracy)


def test_species_mix_model_outperforms_class_prior_baseline(spark, lake, sample_dir):
    facts_df = inputs.facts(spark, sample_dir)
    pdf = training.train_species_mix_model(lake, facts_df).toPandas()
    priors = (
        facts_df.where(col("year") < 2023)
        .select("species_key")
        .toPandas()
        .species_key.value_counts(normalize=True)
    )
    y_true = pdf.candidate_species == pdf.species_key
    squared_error = ((pdf.probability - y_true) ** 2).sum()
    assert (
        squared_error
        <= 0.95 * ((pdf.candidate_species.map(priors) - y_true) ** 2).sum()
    )
    mean_probs = pdf.groupby(
        ["occurrence_id", "species_key", "event_date"], dropna=False
    ).probability.mean()
    np.testing.assert_allclose(mean_probs, 1 / len(priors))
    assert run_record(lake, "species_mix").brier_score == pytest.approx(
        squared_error * len(priors) / len(pdf)
    )


def test_models_fit_single_training_row_without_test_set_leakage(spark, tmp_path):
    test_row = occurrence(
        event_date="2023-01-01",
        sea_surface_temp=5.0,
        life_stage="juvenile",
        species_key=LOGGERHEAD,
    )
    train_row = occurrence(sea_surface_temp=28.0, life_stage=" ADULT")
    data_dir = write_tables(tmp_path, occurrences=[train_row] + [test_row] * 9)
    assert set(rows(predictions.sst_model(spark, data_dir), "predicted_sst")) == {
        (28.0,)
    }
    assert set(
        rows(predictions.life_stage_model(spark, data_dir), "predicted_stage")
    ) == {("adult",)}
    species_mix_df = predictions.species_mix_model(spark, data_dir)
    assert (
        rows(species_mix_df, "candidate_species", "probability") == [(GREEN, 1.0)] * 9
    )


def test_models_make_no_predictions_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        occurrences=[occurrence(event_date="2024-01-01", sea_surface_temp=75.0)],
    )
    assert rows(
        predictions.sst_model(spark, data_dir), "data_split", "predicted_sst"
    ) == [("unlabelled", None)]
    assert rows(predictions.life_stage_model(spark, data_dir), "predicted_stage") == [
        (None,)
    ]
    assert rows(predictions.species_mix_model(spark, data_dir)) == []


def test_habitat_clusters_are_compact_and_centroids_are_stored(spark, lake, sample_dir):
    pdf = training.train_habitat_clusters(
        lake, read_table(spark, sample_dir, "occurrences")
    ).toPandas()
    features = pdf[HABITAT_MEASURES]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.habitat).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == pdf.habitat).mean() >= 0.9
    assert (
        squared_distances[pdf.index, pdf.habitat].sum()
        <= 0.55 * (scaled.to_numpy() ** 2).sum()
    )
    stored_centroids = rows(
        lake.read(MODELS, "habitats", "centres"), "habitat", *HABITAT_MEASURES
    )
    np.testing.assert_allclose(
        stored_centroids, features.groupby(pdf.habitat).mean().reset_index()
    )


@pytest.mark.parametrize(
    ("depths", "n_habitats"), [([0.1] * 7, 1), ([0.1, 0.1, 50.0], 2)]
)
def test_habitat_clustering_handles_constant_features(
    spark, tmp_path, depths, n_habitats
):
    records = [
        occurrence(depth=depth, sea_surface_temp=20.1, sea_surface_salinity=35.3)
        for depth in depths
    ]
    clusters_df = predictions.habitat_clusters(
        spark, write_tables(tmp_path, occurrences=records)
    )
    assert (
        len(set(rows(clusters_df, "habitat")))
        == len(set(rows(clusters_df, "depth", "habitat")))
        == n_habitats
    )


def test_suitability_reflects_detection_rate_per_visit_not_record_count(
    spark, tmp_path
):
    def make_visits(latitude: float, species: list[str]) -> list[dict]:
        return [
            occurrence(latitude=latitude, dataset_id=f"d{i}", species_key=key)
            for i, key in enumerate(species)
        ]

    dense_visits = make_visits(10.0, [GREEN] * 40 + [LOGGERHEAD] * 160)
    sparse_visits = make_visits(40.0, [GREEN] * 9 + [LOGGERHEAD])
    suitability_df = predictions.habitat_suitability_map(
        spark, write_tables(tmp_path, occurrences=dense_visits * 3 + sparse_visits)
    )
    green_by_cell = {
        row.cell_y: row
        for row in suitability_df.where(col("species_key") == GREEN).collect()
    }
    assert (green_by_cell[10].n_visits, green_by_cell[10].n_detections) == (200, 40)
    assert green_by_cell[10].suitability == pytest.approx(0.2, abs=0.01)
    assert 0.8 < green_by_cell[40].suitability < 0.9
    assert (
        green_by_cell[10].relative_suitability
        < 1
        < green_by_cell[40].relative_suitability
    )


def test_suitability_predicts_detections_in_held_out_years(spark, sample_dir):
    facts_df = inputs.facts(spark, sample_dir)
    join_keys = ["species_key", "cell_x", "cell_y", "month"]
    train_df = map_suitability(facts_df.where(col("year") < 2023)).drop(
        "n_visits", "n_detections"
    )
    test_df = map_suitability(facts_df.where(col("year") >= 2023)).select(
        *join_keys, "n_visits", "n_detections"
    )
    pdf = test_df.join(train_df, join_keys).toPandas()

    def sum_squared_errors(prob) -> float:
        return (
            pdf.n_detections * (1 - prob) ** 2
            + (pdf.n_visits - pdf.n_detections) * prob**2
        ).sum()

    assert sum_squared_errors(pdf.suitability) < 0.8 * sum_squared_errors(
        pdf.suitability / pdf.relative_suitability
    )


def test_injected_unit_errors_rank_in_top_decile(spark, sample_dir):
    is_injected = (pmod(xxhash64("occurrence_id"), lit(200)) == 0) & isnotnull(
        "sea_surface_temp"
    )
    corrupted_sst = col("sea_surface_temp") + when(is_injected, 273.15).otherwise(0)
    marker = when(is_injected, "planted")
    facts_df = inputs.facts(spark, sample_dir).withColumns(
        {"sea_surface_temp": corrupted_sst, "dataset_id": marker}
    )
    pdf = score_implausibility(facts_df).toPandas()
    assert (pdf[pdf.dataset_id == "planted"].score_rank <= len(pdf) / 10).mean() >= 0.8


def test_injected_outliers_rank_first_with_correct_reason(spark, tmp_path):
    baseline = {"depth": 5.0, "sea_surface_temp": 27.0, "sea_surface_salinity": 35.0}
    outliers = {
        "place": {"latitude": -70.0, "longitude": 10.0},
        "season": {"event_date": "2020-08-01"},
        "depth": {"depth": 1e300},
        "temperature": {"sea_surface_temp": 80.6},
        "salinity": {"sea_surface_salinity": 3.5},
    }
    records = [occurrence("usual", **baseline)] * 300 + [occurrence("sparse")]
    records += [
        occurrence(reason, **{**baseline, **overrides})
        for reason, overrides in outliers.items()
    ]
    scores_df = predictions.implausible_record_scores(
        spark, write_tables(tmp_path, occurrences=records)
    )
    ranked_rows = rows(scores_df, "score_rank", "occurrence_id", "main_reason")
    assert {row[1:] for row in ranked_rows[:5]} == {
        (reason, reason) for reason in outliers
    }
    assert set(ranked_rows[5:]) == {(6, "usual", None), (6, "sparse", None)}


@pytest.mark.parametrize("query", QUERIES)
def test_models_score_edge_case_rows_and_return_no_rows_for_empty_input(
    spark, awkward_dir, empty_dir, query
):
    predicted = query(spark, awkward_dir).toPandas().iloc[:, -1]
    assert len(predicted) > 0 and predicted.notna().all()
    assert query(spark, empty_dir).collect() == []


def test_life_stage_model_distinguishes_two_rare_species_among_thirty(spark, tmp_path):
    stages_by_species = {f"common_{i}": ["adult"] * 40 for i in range(28)}
    stages_by_species |= {"rare": ["hatchling"] * 9, "rarer": ["juvenile"] * 9}
    records = [
        occurrence(
            species_key=species, life_stage=stage, event_date=f"2020-{i % 9 + 1}-1"
        )
        for species, stages in stages_by_species.items()
        for i, stage in enumerate([*stages, None])
    ]
    predictions_df = predictions.life_stage_model(
        spark, write_tables(tmp_path, occurrences=records)
    )
    unlabelled_df = predictions_df.where(col("data_split") == "unlabelled")
    assert dict(rows(unlabelled_df, "species_key", "predicted_stage")) == {
        key: stages[0] for key, stages in stages_by_species.items()
    }
