"""Anomaly detection queries on monthly sighting counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmark.functions.geo import grid_cell
from shoalmark.jobs import alerts, scoring
from shoalmark.lake import Lake
from shoalmark.operators import anomalies
from shoalmark.operators.series import monthly_counts
from shoalmark.plans import inputs
from shoalmark.schemas import MART_KEY


def anomaly_scoring_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run and log scoring; return anomalies and residual moments per series with at least 24 observed months."""
    return scoring.score_mart(Lake.at(spark, lake_dir), inputs.mart(spark, data_dir))


def anomaly_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run scoring, then build a report from the saved CSV with one line per series and the total anomaly count."""
    lake = Lake.at(spark, lake_dir)
    scoring.score_mart(lake, inputs.mart(spark, data_dir))
    return scoring.write_report(lake)


def stl_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend, seasonal and residual components for each observed month of each scored series."""
    components = [
        F.round(name, 6).alias(name) for name in ("trend", "seasonal", "residual")
    ]
    return anomalies.score_months(inputs.mart(spark, data_dir)).select(
        *MART_KEY, "month_no", "sighting_count", *components
    )


def anomalous_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalous months with the magnitude and direction of their deviation."""
    return anomalies.list_anomalies(
        anomalies.score_months(inputs.mart(spark, data_dir))
    )


def scoring_run_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill a run record for each past ingest date, scoring the data as of that date."""
    return scoring.backfill_history(
        Lake.at(spark, lake_dir), inputs.raw_records(spark, data_dir)
    )


def anomaly_alert_ledger(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Record only the newly raised, reversed or withdrawn anomalies of each weekly run in the alert ledger."""
    return alerts.record_alert_changes(
        Lake.at(spark, lake_dir), inputs.raw_records(spark, data_dir)
    )


def calendar_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals and anomaly flags on gap-filled series, so months without sightings can also be flagged."""
    scored = anomalies.score_gap_filled_months(inputs.mart(spark, data_dir))
    return scored.select(
        *MART_KEY,
        "sighting_count",
        F.round("residual", 6).alias("residual"),
        "is_anomaly"
    )


def cell_anomaly_scoring(
    spark: SparkSession, data_dir: str, degrees: float = 5
) -> DataFrame:
    """Summarize anomaly scores per species and grid cell, to detect local events masked by basin totals."""
    keys = ["species_key", "cell_x", "cell_y"]
    counts = monthly_counts(
        inputs.facts(spark, data_dir).withColumns(grid_cell(degrees)), keys
    )
    return anomalies.summarize_series(anomalies.score_months(counts, keys), keys)


def anomaly_threshold_sweep(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count each series' high and low anomalies at thresholds of 1.5, 2, 2.5 and 3 standard deviations."""
    return scoring.sweep_thresholds(
        Lake.at(spark, lake_dir), inputs.mart(spark, data_dir)
    )


def anomaly_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each anomalous month by dataset, to distinguish a real event from one publisher's bulk upload."""
    return anomalies.attribute_to_datasets(inputs.facts(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive months flagged in the same direction into episodes, so a long event is reported once."""
    return anomalies.group_episodes(anomalous_months(spark, data_dir))
