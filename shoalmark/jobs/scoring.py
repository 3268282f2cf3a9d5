"""Anomaly scoring jobs, run logging and the anomaly report."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    format_string,
    input_file_name,
    lit,
    posexplode,
    split,
    struct,
)

from shoalmark.lake import (
    REPORT,
    SCORING_HISTORY,
    SCORING_LOG,
    SCORING_RUNS,
    SUMMARY,
    Lake,
)
from shoalmark.operators import anomalies
from shoalmark.operators.decomposition import StlSettings
from shoalmark.operators.series import select_series
from shoalmark.operators.snapshots import counts_as_of
from shoalmark.schemas import MART_KEY, SERIES_KEY
from shoalmark.sources.run_log import resolve_run_id, log_run
from shoalmark.sources.scratch import materialize
from shoalmark.sources.summary_csv import read_summary, write_summary
from shoalmark.sources.tables import append_new, read_if_present

log = logging.getLogger(__name__)

MODEL = "STL"
HEADING = "Anomaly report"
TOTAL_LINE = "Total anomalies detected: %d"
SWEEP_THRESHOLDS = (1.5, 2.0, 2.5, 3.0)

_HISTORY_SCHEMA = (
    "run_date date, model string, period bigint, threshold_std double, "
    "total_rows bigint, total_anomalies bigint, groups_scored bigint"
)


def _materialize_counts(mart: DataFrame) -> DataFrame:
    """Materialize the sighting counts, since a run reads them repeatedly and the mart may be a view over all facts."""
    return materialize(mart.select(*MART_KEY, "sighting_count"))


def score_mart(
    lake: Lake,
    mart: DataFrame,
    run_id: str | None = None,
    threshold_std: float = anomalies.THRESHOLD_STD,
    settings: StlSettings = StlSettings(),
) -> DataFrame:
    """Score every series in the mart, overwrite the summary CSV, log the run and return the summary.

    A copy of the summary and the list of series that were too short to score are also stored under the run ID.
    """
    run_id = resolve_run_id(run_id)
    counts = _materialize_counts(mart)
    scored = anomalies.score_months(counts, SERIES_KEY, threshold_std, settings)
    summary = lake.store(
        anomalies.summarize_series(scored), SCORING_RUNS, run_id, "summary"
    )
    write_summary(summary, lake.path(SUMMARY))

    lengths = (
        select_series(counts).groupBy(*SERIES_KEY).agg(count("*").alias("n_months"))
    )
    lake.store(
        lengths.filter(col("n_months") < settings.min_months),
        SCORING_RUNS,
        run_id,
        "skipped_series",
    )
    log.info(
        "Scored run %s; its summary and skipped series are in %s",
        run_id,
        lake.path(SCORING_RUNS, run_id),
    )

    parameters = {
        "model": MODEL,
        "period": settings.period,
        "threshold_std": float(threshold_std),
    }
    log_run(
        anomalies.compute_run_metrics(counts, summary),
        lake.path(SCORING_LOG),
        run_id,
        **parameters
    )
    return summary


def write_report(lake: Lake) -> DataFrame:
    """Write a text report from the saved summary and return its per-series rows.

    The report has a heading, one line per series and a total. Without a summary, there are no rows and the total is 0.
    """
    report = anomalies.format_report_lines(read_summary(lake.spark, lake.path(SUMMARY)))
    total = format_string(TOTAL_LINE, coalesce(F.sum("anomaly_count"), lit(0)))
    header_footer = report.agg(
        create_map(lit(0), lit(HEADING), lit(2), total).alias("ends")
    )
    lines = header_footer.select(explode("ends").alias("section", "line")).union(
        report.select(lit(1), "report_line")
    )
    lines.orderBy("section", "line").select("line").write.mode("overwrite").text(
        lake.path(REPORT)
    )
    log.info("The anomaly report is in %s", lake.path(REPORT))
    return report


def read_report(lake: Lake) -> DataFrame:
    """Read the lines of the latest report, with a ``place`` column as the sort key."""
    files = read_if_present(
        lake.spark, lake.path(REPORT), "value string", "text", wholetext=True
    )
    numbered_lines = posexplode(split("value", "\n")).alias("number", "line")
    lines = files.withColumn("file", input_file_name()).select("file", numbered_lines)
    return lines.filter(col("line") != "").select(
        struct("file", "number").alias("place"), "line"
    )


def sweep_thresholds(
    lake: Lake,
    mart: DataFrame,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    run_id: str | None = None,
) -> DataFrame:
    """Count high and low anomalies per series at each threshold, and log one run record per threshold."""
    run_id = resolve_run_id(run_id)
    counts = _materialize_counts(mart)
    thresholds = sorted({float(threshold) for threshold in thresholds})
    scored = anomalies.score_months(counts)
    anomaly_counts = lake.store(
        anomalies.sweep_thresholds(scored, thresholds), SCORING_RUNS, run_id, "sweep"
    )
    metrics = anomalies.compute_run_metrics(
        counts.withColumn("threshold_std", explode(lit(thresholds))),
        anomaly_counts.withColumn("anomaly_count", col("n_high") + col("n_low")),
        by=["threshold_std"],
    )
    run_records = _fill_missing_metrics(metrics, "threshold_std", thresholds)
    log_run(
        run_records,
        lake.path(SCORING_LOG),
        run_id,
        ["threshold_std"],
        model=MODEL,
        period=StlSettings.period,
    )
    return anomaly_counts


def backfill_history(lake: Lake, records: DataFrame) -> DataFrame:
    """Score the snapshots as of each ingest date missing from the scoring history, in a single pass.

    Returns the full history.
    """

    def read_history() -> DataFrame:
        return read_if_present(lake.spark, lake.path(SCORING_HISTORY), _HISTORY_SCHEMA)

    missing_dates = (
        records.select(col("ingest_date").alias("run_date"))
        .distinct()
        .join(read_history(), "run_date", "left_anti")
    )
    run_dates = [row.run_date for row in missing_dates.collect()]
    if run_dates:
        counts = materialize(counts_as_of(records, run_dates))
        keys = ["run_date", *SERIES_KEY]
        summary = anomalies.summarize_series(anomalies.score_months(counts, keys), keys)
        metrics = _fill_missing_metrics(
            anomalies.compute_run_metrics(counts, summary, by=["run_date"]),
            "run_date",
            run_dates,
        )
        parameters = {
            "model": MODEL,
            "period": StlSettings.period,
            "threshold_std": anomalies.THRESHOLD_STD,
        }
        runs = metrics.withColumns(
            {name: lit(value) for name, value in parameters.items()}
        )
        append_new(
            runs.to(read_history().schema), lake.path(SCORING_HISTORY), ["run_date"]
        )
    return read_history()


def _fill_missing_metrics(metrics: DataFrame, key: str, values: list) -> DataFrame:
    """Return one metrics row per key value, filling in zeros for runs that had nothing to score."""
    runs = metrics.sparkSession.range(1).select(explode(lit(values)).alias(key))
    return runs.join(metrics, key, "left").fillna(0)
