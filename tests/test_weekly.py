"""End-to-end tests for the weekly refresh, including recovery from interrupted runs."""

from dataclasses import replace
from pathlib import Path

import pytest

from shoalmark.jobs import silver, warehouse, weekly
from shoalmark.lake import SCORING_LOG, SUMMARY
from shoalmark.plans.scoring import anomaly_alert_ledger
from shoalmark.plans.warehouse import (
    lasting_model_views,
    outage_safe_schedule,
    weekly_refresh,
)
from shoalmark.plans.warehouse_sql import WEEKLY_MART
from shoalmark.sources.filesystem import Folder
from tests.naive_stl import ScoredSeries, group_series
from tests.support import (
    GREEN,
    WEEKS,
    assert_matches_sql,
    assert_same_rows,
    make_json_record,
    occurrence,
    page,
    rows,
    run_sql,
    table,
    to_tuples,
    write_tables,
)


def test_every_series_is_scored_or_skipped(spark, sample_dir):
    mart_rows = [row[:5] for row in to_tuples(run_sql(WEEKLY_MART, sample_dir))]
    expected = []
    for key, months in group_series(mart_rows).items():
        scores = (
            ScoredSeries(months).summary()
            if len(months) >= 24
            else (len(months), None, None, None)
        )
        expected.append((*key, sum(count for _, _, count in months), *scores))
    assert_same_rows(
        weekly_refresh(spark, sample_dir).collect(), expected, tolerance=6e-5
    )


def test_interrupted_run_resumes_and_is_logged_once(
    spark, lake, sample_dir, monkeypatch
):
    original_publish_text = Folder.publish_text

    def run_until_publish(crash_prefix: str):
        def publish_or_crash(folder, name, text):
            if name.startswith(crash_prefix):
                raise KeyboardInterrupt
            original_publish_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Folder, "publish_text", publish_or_crash)
            weekly.run_weekly_refresh(spark, sample_dir, lake.root, "week-12")

    run_until_publish("log/")
    assert silver.silver_table(lake).read().count() == 0
    run_until_publish("score.done")
    assert weekly.run_weekly_refresh(
        spark.newSession(), sample_dir, lake.root, "week-12"
    ) == ["score", "report"]
    assert weekly.run_weekly_refresh(spark, sample_dir, lake.root, "week-12") == []
    assert rows(lake.read(SCORING_LOG), "run_id") == [("week-12",)]
    assert_matches_sql(warehouse.read_mart(lake), WEEKLY_MART, sample_dir)

    assert weekly.run_weekly_refresh(spark, sample_dir, lake.root, "week-13") == list(
        weekly.STAGES
    )
    assert rows(lake.read(SCORING_LOG), "run_id") == [("week-12",), ("week-13",)]
    assert_matches_sql(warehouse.read_mart(lake), WEEKLY_MART, sample_dir)


def test_failed_stage_is_retried_only_once(lake, monkeypatch):
    attempts = []

    def flaky_land(run):
        attempts.append("land")
        if len(attempts) < 2:
            raise OSError

    def failing_clean(run):
        attempts.append("clean")
        raise OSError

    monkeypatch.setattr(weekly.WeeklyRun, "land", flaky_land)
    monkeypatch.setattr(weekly.WeeklyRun, "clean", failing_clean)
    with pytest.raises(OSError):
        weekly.WeeklyRun(lake, None, None, "flaky").advance()
    assert attempts == ["land", "land", "clean", "clean"]


def test_failed_quality_check_stops_run_before_scoring(spark, lake, monkeypatch):
    for stage in ("land", "clean", "load"):
        monkeypatch.setattr(weekly.WeeklyRun, stage, lambda run: None)
    warehouse.load_warehouse(
        lake, table(spark, "occurrences", [occurrence(None)]), [GREEN]
    )
    with pytest.raises(warehouse.QualityGateFailed):
        weekly.WeeklyRun(lake, None, None, "faulty").advance()
    assert not Path(lake.path(SUMMARY)).exists()
    assert not Path(lake.path(SCORING_LOG)).exists()


def test_outage_preserves_last_successful_results_and_skips_partial_data(
    spark, tmp_path
):
    def make_response(request_id, week, taxon_id, n_records, **fields):
        records = [make_json_record(f"{week}-{i}") for i in range(n_records)]
        return page(
            request_id,
            0,
            records,
            run_date=WEEKS[week],
            taxon_id=taxon_id,
            page_size=99,
            **fields,
        )

    pages = [
        make_response(1, 0, 1, 1),
        make_response(2, 0, 2, 0, http_status=500),
        make_response(3, 1, 1, 50),
        make_response(4, 1, 2, 0, http_status=None),
        make_response(5, 2, 2, 3),
    ]
    summary_line = "Total anomalies detected: 0"
    assert rows(
        outage_safe_schedule(spark, write_tables(tmp_path, api_pages=pages))
    ) == [
        (WEEKS[0], "finished", 2, 1, 1, 1, 1, summary_line),
        (WEEKS[1], "failed", 2, 1, 1, 1, 1, summary_line),
        (WEEKS[2], "finished", 1, 0, 1, 4, 2, summary_line),
    ]


def test_resumed_run_recreates_views_in_new_catalog(spark, lake, monkeypatch):
    for stage in ("land", "clean", "load", "check"):
        monkeypatch.setattr(weekly.WeeklyRun, stage, lambda run: None)
    warehouse.load_warehouse(lake, table(spark, "occurrences", [occurrence()]), [GREEN])
    weekly.WeeklyRun(lake, None, None, "halted").advance("model")
    # A different table name simulates a new catalog: neither the table nor its views are registered.
    weekly.WeeklyRun(replace(lake, table="resumed"), None, None, "halted").advance(
        "check"
    )
    assert rows(
        spark.newSession().table("resumed_monthly_basin_mart"), "sighting_count"
    ) == [(1,)]


@pytest.mark.parametrize(
    "query", [outage_safe_schedule, lasting_model_views, anomaly_alert_ledger]
)
def test_empty_input_produces_no_runs(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
