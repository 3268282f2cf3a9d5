"""Tests for the CLI, covering individual stages and end-to-end runs."""

import pytest

from shoalmark.cli import main, get_named_queries
from shoalmark.jobs import bronze, warehouse
from shoalmark.lake import FEEDS, PROGRESS, REJECTS, SCORING_LOG
from shoalmark.plans.warehouse_sql import WEEKLY_MART
from tests.support import (
    GREEN,
    assert_matches_sql,
    make_json_record,
    occurrence,
    page,
    rows,
    table,
    write_tables,
)


def test_stages_run_individually(lake, sample_dir, capsys):
    refresh_flags = ["--until", "land", "--tolerate-failed-fetches"]
    assert (
        main(["refresh", "--lake", lake.root, "--input", sample_dir, *refresh_flags])
        == 0
    )
    for stage in ("land", "clean", "load"):
        assert main([stage, "--lake", lake.root, "--input", sample_dir]) == 0
    for stage in ("model", "check", "score", "report"):
        assert main([stage, "--lake", lake.root]) == 0
    stdout = capsys.readouterr().out
    assert "North Atlantic / Dermochelys coriacea: " in stdout
    assert stdout.splitlines()[-1].startswith("Total anomalies detected: ")
    assert_matches_sql(warehouse.read_mart(lake), WEEKLY_MART, sample_dir)
    assert main(["dashboard", "--lake", lake.root, "--life-stages", "adult"]) == 0
    assert rows(lake.read(FEEDS, "life_stage_counts"), "life_stage_clean") == [
        ("adult",)
    ]


def test_failed_check_returns_nonzero_exit_code(spark, lake):
    warehouse.load_warehouse(
        lake, table(spark, "occurrences", [occurrence(None)]), [GREEN]
    )
    assert [main([stage, "--lake", lake.root]) for stage in ("model", "check")] == [
        0,
        1,
    ]


def test_queries_are_listed_and_run_by_name(spark, sample_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
    assert (
        main(
            [
                "query",
                "quality_gate",
                "--input",
                sample_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7


def test_only_job_backed_queries_accept_lake_option(lake, sample_dir):
    assert (
        main(["query", "bronze_quarantine", "--input", sample_dir, "--lake", lake.root])
        == 0
    )
    assert lake.read(REJECTS).count() > 0
    with pytest.raises(SystemExit, match="no use for --lake"):
        main(["query", "map_points", "--input", sample_dir, "--lake", lake.root])


def test_refresh_fails_during_outage_and_succeeds_after_recovery(lake, tmp_path):
    def run_refresh(dir_name: str, status: int) -> int:
        data_dir = write_tables(
            tmp_path / dir_name,
            api_pages=[page(1, 0, [make_json_record()], http_status=status)],
        )
        return main(
            [
                "refresh",
                "--lake",
                lake.root,
                "--input",
                data_dir,
                "--run-id",
                "week",
                "--until",
                "clean",
            ]
        )

    assert run_refresh("down", 500) == 1
    assert not lake.folder(PROGRESS).exists() and not lake.folder(SCORING_LOG).exists()
    assert rows(bronze.read_audit(lake), "outcome") == [("failed",)]
    assert run_refresh("up", 200) == 0


def test_refresh_accepts_max_records_and_warns_of_incomplete_fetches(
    lake, tmp_path, caplog
):
    full_page = [make_json_record("a"), make_json_record("b")]
    data_dir = write_tables(
        tmp_path,
        api_pages=[
            page(1, 0, full_page),
            page(2, 2, full_page),
            page(3, 0, full_page, fetch_id=2),
        ],
    )
    assert (
        main(
            [
                "refresh",
                "--lake",
                lake.root,
                "--input",
                data_dir,
                "--max-records",
                "3",
                "--until",
                "land",
            ]
        )
        == 0
    )
    assert (
        "1 fetches were capped at 3 records" in caplog.text
        and "1 fetches were unfinished" in caplog.text
    )
