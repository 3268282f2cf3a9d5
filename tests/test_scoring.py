"""Tests for scoring queries against a naive reference implementation, and for the lake outputs of scoring runs."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoalmark.jobs import scoring as jobs
from shoalmark.lake import REPORT, SCORING_LOG, SCORING_RUNS, SUMMARY
from shoalmark.operators.anomalies import group_episodes
from shoalmark.operators.cleaning import standardize_columns
from shoalmark.plans import inputs, inputs_sql, scoring
from shoalmark.sources.summary_csv import SUMMARY_SCHEMA, read_summary, write_summary
from tests.naive_stl import ScoredSeries, score_all
from tests.support import (
    LOGGERHEAD,
    WEEKS,
    assert_same_rows,
    data_files,
    raw_record,
    rows,
    run_sql,
    table,
    to_tuples,
)

SERIES_KEY_SQL = "ocean_basin, scientific_name"


def counts(
    data_dir: str, keys: str = SERIES_KEY_SQL, facts: str = inputs_sql.FACTS
) -> list[tuple]:
    return to_tuples(
        run_sql(
            f"SELECT {keys}, year, month, count(*) FROM {facts} GROUP BY ALL", data_dir
        )
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scored(data_dir):
    series_by_key = score_all(counts(data_dir))
    assert any(any(series.sides()) for series in series_by_key.values())
    return series_by_key


def test_summary(spark, data_dir, scored):
    expected = [(*key, *series.summary()) for key, series in scored.items()]
    assert_same_rows(
        scoring.anomaly_scoring_run(spark, data_dir).collect(), expected, tolerance=6e-5
    )


def test_stl_components(spark, data_dir, scored):
    expected = [
        (*key, year, month, position, count, *components)
        for key, s in scored.items()
        for position, ((year, month, count), *components) in enumerate(
            zip(s.months, s.trend, s.season, s.residual), 1
        )
    ]
    assert_same_rows(
        scoring.stl_components(spark, data_dir).collect(), expected, tolerance=1e-6
    )


def test_anomalous_months(spark, data_dir, scored):
    expected = [
        (
            *key,
            *month,
            (residual - series.mean) / series.std,
            "high" if direction > 0 else "low",
        )
        for key, series in scored.items()
        for month, residual, direction in zip(
            series.months, series.residual, series.sides()
        )
        if direction
    ]
    assert_same_rows(
        scoring.anomalous_months(spark, data_dir).collect(), expected, tolerance=1e-6
    )


def test_episodes_group_consecutive_months_with_same_direction(spark):
    months = [
        (2019, 12, 5, 2.5),
        (2020, 1, 7, 3.0),
        (2020, 2, 0, -2.2),
        (2020, 3, 1, -4.0),
        (2020, 5, 1, -2.1),
    ]
    flagged = spark.createDataFrame(
        [("s", *month, "high" if month[-1] > 0 else "low") for month in months],
        "series string, year long, month long, sighting_count long, z_score double, direction string",
    )
    assert [
        tuple(map(str, episode[1:]))
        for episode in rows(group_episodes(flagged, ["series"]))
    ] == [
        ("high", "2019-12-01", "2020-01-01", "2", "12", "3.0"),
        ("low", "2020-02-01", "2020-03-01", "2", "1", "-4.0"),
        ("low", "2020-05-01", "2020-05-01", "1", "1", "-2.1"),
    ]


def test_episodes_cover_every_flagged_month(spark, data_dir, scored):
    episodes = scoring.anomaly_episodes(spark, data_dir).collect()
    assert sum(episode.n_months for episode in episodes) == sum(
        series.summary()[1] for series in scored.values()
    )


def test_report(spark, data_dir, scored):
    anomaly_counts = {key: series.summary()[1] for key, series in scored.items()}
    expected = [
        (*key, n, f"{key[0]} / {key[1]}: {n} anomalies", sum(anomaly_counts.values()))
        for key, n in anomaly_counts.items()
    ]
    assert_same_rows(scoring.anomaly_report(spark, data_dir).collect(), expected)


def test_threshold_sweep(spark, data_dir, scored):
    expected = [
        (
            *key,
            threshold,
            series.sides(threshold).count(1),
            series.sides(threshold).count(-1),
        )
        for key, series in scored.items()
        for threshold in (1.5, 2.0, 2.5, 3.0)
    ]
    assert_same_rows(
        scoring.anomaly_threshold_sweep(spark, data_dir).collect(), expected
    )


def test_calendar_scoring(spark, data_dir, scored):
    expected = []
    for key, observed in scored.items():
        monthly_counts = {
            year * 12 + month - 1: count for year, month, count in observed.months
        }
        calendar = [
            (index // 12, index % 12 + 1, monthly_counts.get(index, 0))
            for index in range(min(monthly_counts), max(monthly_counts) + 1)
        ]
        filled = ScoredSeries(
            calendar, 15 if 4 * len(monthly_counts) >= 3 * len(calendar) else 0
        )
        expected += [
            (*key, *month, r, direction != 0)
            for month, r, direction in zip(calendar, filled.residual, filled.sides())
        ]
    assert_same_rows(
        scoring.calendar_anomaly_scoring(spark, data_dir).collect(),
        expected,
        tolerance=1e-6,
    )


def test_cell_scoring(spark, data_dir):
    cell_keys = "species_key, floor(longitude / 5)::BIGINT, floor(latitude / 5)::BIGINT"
    expected = [
        (*key, *series.summary())
        for key, series in score_all(counts(data_dir, cell_keys)).items()
    ]
    assert_same_rows(
        scoring.cell_anomaly_scoring(spark, data_dir).collect(),
        expected,
        tolerance=6e-5,
    )


def test_attribution(spark, data_dir, scored):
    datasets, first_seen = defaultdict(list), {}
    for *key, dataset, year, month, n in counts(
        data_dir, f"{SERIES_KEY_SQL}, dataset_id"
    ):
        datasets[*key, year, month].append((-n, dataset is None, dataset))
        first_seen[*key, dataset] = min(
            (year, month), first_seen.get((*key, dataset), (year, month))
        )
    expected = [
        (
            *key,
            year,
            month,
            dataset,
            -neg_count,
            -neg_count / total,
            rank,
            first_seen[*key, dataset] == (year, month),
        )
        for key, series in scored.items()
        for (year, month, total), direction in zip(series.months, series.sides())
        for rank, (neg_count, _, dataset) in enumerate(
            sorted(datasets[*key, year, month]), 1
        )
        if direction
    ]
    assert_same_rows(scoring.anomaly_attribution(spark, data_dir).collect(), expected)


def test_run_history(spark, data_dir):
    expected = []
    for (run_date,) in to_tuples(
        run_sql("SELECT DISTINCT ingest_date FROM bronze_records", data_dir)
    ):
        latest_snapshots_sql = f"""(FROM {inputs_sql.CLEAN_SNAPSHOTS} SEMI JOIN (
            SELECT species_key, max(ingest_date) AS ingest_date FROM bronze_records WHERE ingest_date <= '{run_date}'
            GROUP BY ALL) USING (species_key, ingest_date))"""
        mart = counts(data_dir, facts=inputs_sql.facts(latest_snapshots_sql))
        anomaly_counts = [series.summary()[1] for series in score_all(mart).values()]
        expected.append(
            (
                run_date,
                "STL",
                12,
                2.0,
                len(mart),
                sum(anomaly_counts),
                len(anomaly_counts),
            )
        )
    assert_same_rows(scoring.scoring_run_history(spark, data_dir).collect(), expected)


def test_run_logs_metrics_and_persists_summary(spark, lake, data_dir, scored):
    mart = counts(data_dir)
    jobs.score_mart(lake, inputs.mart(spark, data_dir), "first")
    total_anomalies = sum(series.summary()[1] for series in scored.values())
    run_log = lake.read(SCORING_LOG).drop("recorded_at")
    assert rows(run_log) == [
        ("first", "STL", 12, 2.0, len(mart), total_anomalies, len(scored))
    ]
    assert rows(lake.read(SCORING_RUNS, "first", "summary")) == rows(
        read_summary(spark, lake.path(SUMMARY))
    )
    skipped = {row[:2] for row in mart if row[1] is not None} - set(scored)
    assert {
        row[:2] for row in rows(lake.read(SCORING_RUNS, "first", "skipped_series"))
    } == skipped


def test_run_without_eligible_series_overwrites_summary_with_header_only(
    spark, lake, sample_dir
):
    mart = inputs.mart(spark, sample_dir)
    jobs.score_mart(lake, mart, "full")
    jobs.score_mart(lake, mart.filter(col("year") == 2020), "short")
    assert [
        len(file.read_text().splitlines()) for file in data_files(lake.path(SUMMARY))
    ] == [1]
    assert jobs.write_report(lake).count() == 0
    assert lake.read(SCORING_RUNS, "full", "summary").count() > 0
    assert rows(lake.read(SCORING_LOG), "run_id") == [("full",), ("short",)]


def test_sweep_logs_one_record_per_threshold(spark, lake, sample_dir):
    anomaly_counts = jobs.sweep_thresholds(lake, inputs.mart(spark, sample_dir), [2, 3])
    totals = anomaly_counts.groupBy("threshold_std").agg(
        F.sum(col("n_high") + col("n_low")), F.count("*")
    )
    assert rows(
        lake.read(SCORING_LOG), "threshold_std", "total_anomalies", "groups_scored"
    ) == rows(totals)


def test_backfill_preserves_existing_records_and_adds_only_new_dates(spark, lake):
    def backfill(records):
        history = jobs.backfill_history(
            lake, standardize_columns(table(spark, "bronze_records", records))
        )
        return rows(history, "run_date", "total_rows")

    assert backfill([raw_record(None)]) == [(WEEKS[0], 0)]
    new_records = [
        raw_record("a"),
        raw_record("b", week=1, species_key=LOGGERHEAD, eventdate="2021-05-05"),
    ]
    assert (
        backfill(new_records) == backfill(new_records) == [(WEEKS[0], 0), (WEEKS[1], 2)]
    )


def test_summary_csv_round_trips_special_characters(spark, lake):
    names = [
        " outer ",
        'a "b", c',
        "two\nlines",
        "dos\r\nlines",
        "\r",
        "back\\",
        '\\"',
        '"',
        '""',
    ]
    names += ["#", "é 幼体", "", "null"]
    summary = [
        ("Indian Ocean", name, 24, index, -0.0001, 12345678.1234)
        for index, name in enumerate(names)
    ]
    write_summary(spark.createDataFrame(summary, SUMMARY_SCHEMA), lake.path(SUMMARY))
    assert rows(read_summary(spark, lake.path(SUMMARY))) == sorted(summary)


def test_report_is_written_as_text(spark, lake):
    assert jobs.write_report(lake).count() == 0
    write_summary(
        spark.createDataFrame([("Indian Ocean", "a", 30, 1, 0.0, 1.0)], SUMMARY_SCHEMA),
        lake.path(SUMMARY),
    )
    jobs.write_report(lake)
    lines = [
        "Anomaly report",
        "Indian Ocean / a: 1 anomalies",
        "Total anomalies detected: 1",
    ]
    assert (
        "".join(file.read_text() for file in data_files(lake.path(REPORT))).splitlines()
        == lines
    )
    assert [
        row.line for row in jobs.read_report(lake).orderBy("place").collect()
    ] == lines


@pytest.mark.parametrize(
    "query",
    [
        scoring.anomaly_report,
        scoring.anomaly_attribution,
        scoring.anomaly_threshold_sweep,
        scoring.calendar_anomaly_scoring,
        scoring.scoring_run_history,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
