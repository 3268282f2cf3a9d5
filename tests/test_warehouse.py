"""Tests for warehouse loads, models, data quality checks and incremental merges."""

import pytest
from pyspark.sql.functions import lit

from shoalmark.jobs import incremental, warehouse
from shoalmark.lake import CHECKS, Lake
from shoalmark.operators import joins
from shoalmark.operators.merging import label_merge_actions, mart_from_totals
from shoalmark.operators.models import facts_of, to_monthly_mart, to_staging
from shoalmark.operators.quality import check_models
from shoalmark.plans.changes import mart_incremental_update
from shoalmark.plans.changes_sql import MART_INCREMENTAL_UPDATE
from shoalmark.plans.warehouse import lasting_model_views
from shoalmark.schemas import MART_KEY, RECORD_KEY
from shoalmark.sources.filesystem import Folder
from shoalmark.sources.keyed_table import KeyedTable
from shoalmark.sources.tables import read_table
from tests.support import (
    GREEN,
    LOGGERHEAD,
    WEEKS,
    assert_matches_sql,
    assert_same_rows,
    count_spark_jobs,
    occurrence,
    physical_plan,
    raw_record,
    rows,
    count_shuffled_rows,
    table,
    write_tables,
)


def occurrences(spark, *records):
    return table(spark, "occurrences", list(records))


def test_load_overwrites_catalog_table_and_keeps_duplicates(spark, lake):
    warehouse.load_warehouse(
        lake,
        occurrences(spark, occurrence("gone", species_key=LOGGERHEAD)),
        [LOGGERHEAD],
    )
    cleaned_df = occurrences(
        spark,
        occurrence(),
        occurrence(),
        occurrence(None),
        occurrence(species_key="unlisted"),
    )
    for _ in range(2):
        warehouse.load_warehouse(lake, cleaned_df, [GREEN, LOGGERHEAD])
    assert rows(spark.sql(f"SELECT occurrence_id FROM {lake.table}")) == [
        ("a",),
        ("a",),
        (None,),
    ]
    assert rows(warehouse.read_warehouse(lake)) == rows(spark.table(lake.table))


def test_rebuild_replaces_model_views(spark):
    warehouse.publish_temp_models(occurrences(spark, occurrence(longitude=50.0)))
    reloaded_df = occurrences(
        spark, occurrence(), occurrence(event_date="2020"), occurrence(latitude=91.0)
    )
    warehouse.publish_temp_models(reloaded_df)
    assert [
        spark.table(view).count() for view in ("staging_occurrences", "sighting_facts")
    ] == [3, 1]
    assert rows(
        spark.sql("SELECT ocean_basin, sighting_count FROM monthly_basin_mart")
    ) == [("North Atlantic", 1)]


def test_each_quality_check_detects_invalid_rows(spark):
    facts_df = spark.createDataFrame(
        [(None, None, None, None), ("", 0.0, 0.0, "Arctic"), ("a", 0.0, 0.0, "Other")],
        "occurrence_id string, latitude double, longitude double, ocean_basin string",
    )
    mart_df = spark.createDataFrame(
        [(None, None)], "ocean_basin string, sighting_count long"
    )
    assert (
        rows(check_models(facts_df, mart_df), "failures", "passed") == [(1, False)] * 7
    )


def test_enforce_quality_raises_on_failure_and_stores_results(spark, lake):
    valid_df, invalid_df = (
        facts_of(occurrences(spark, occurrence(record_id))) for record_id in ("a", None)
    )
    assert (
        warehouse.enforce_quality(lake, valid_df, to_monthly_mart(valid_df)).count()
        == 7
    )
    with pytest.raises(
        warehouse.QualityGateFailed, match="fact.occurrence_id not_null: 1 of 1 rows"
    ):
        warehouse.enforce_quality(lake, invalid_df, to_monthly_mart(invalid_df))
    assert lake.read(CHECKS).filter("passed").count() == 6


def test_repair_is_idempotent(spark, lake, awkward_dir):
    first_repair_df = warehouse.repair_warehouse(
        lake, read_table(spark, awkward_dir, "occurrences")
    ).drop("n_copies")
    second_repair_df = warehouse.repair_warehouse(Lake.at(spark, None), first_repair_df)
    assert rows(second_repair_df) == rows(
        first_repair_df.withColumn("n_copies", lit(1))
    )


def test_interrupted_merge_can_be_retried(spark, lake, monkeypatch):
    merged = incremental.merged_table(lake)
    incremental.merge_records(
        merged,
        occurrences(
            spark, occurrence("a", depth=1.0), occurrence("b"), occurrence("c")
        ),
    )
    initial_rows = rows(merged.read())
    source_df = occurrences(spark, occurrence("a"), occurrence("b"), occurrence("d"))

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "publish_text", raise_connection_error)
        incremental.merge_records(merged, source_df)
    assert rows(merged.read()) == initial_rows

    for actions in (
        ["updated", "unchanged", "kept", "inserted"],
        ["unchanged", "unchanged", "kept", "unchanged"],
    ):
        incremental.merge_records(merged, source_df)
        result = rows(
            incremental.read_merged(merged), "occurrence_id", "depth", "merge_action"
        )
        assert result == [
            (record_id, None, action) for record_id, action in zip("abcd", actions)
        ]


def test_mart_update_writes_only_affected_groups_and_is_idempotent(spark, lake):
    merged = incremental.merged_table(lake)
    mart = incremental.mart_totals_table(lake)

    def merge(**month_by_id):
        records = [
            occurrence(record_id, event_date=f"2020-{month}-1")
            for record_id, month in month_by_id.items()
        ]
        incremental.merge_records(merged, occurrences(spark, *records))

    merge(a=1, b=2, c=3, d=4)
    incremental.update_mart(mart, merged)
    merge(a=1, b=9)
    merge(b=5, c=13)
    for _ in range(2):
        incremental.update_mart(mart, merged)
    assert mart.version() == 1
    assert rows(mart.written_since(0), "month", "sighting_count") == [
        (2, 0),
        (3, 0),
        (5, 1),
    ]
    assert rows(mart_from_totals(mart.read()), "month") == [(1,), (4,), (5,)]


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ([0.1, 9.9e36], [0.1, 0.2]),
        ([0.1, 0.2, 0.0], [0.0, None, 0.0]),
        ([0.3, 0.1], [None, None]),
        ([1e308] * 3, [1.0] * 3),
    ],
)
def test_means_stay_exact_after_retractions(spark, lake, before, after):
    merged = incremental.merged_table(lake)
    mart = incremental.mart_totals_table(lake)
    for depths in (before, after):
        df = occurrences(
            spark, *(occurrence(str(i), depth=depth) for i, depth in enumerate(depths))
        )
        incremental.merge_records(merged, df)
        incremental.update_mart(mart, merged)
    assert_same_rows(
        mart_from_totals(mart.read()).collect(),
        to_monthly_mart(facts_of(df)).collect(),
        tolerance=0,
    )


def test_catalog_views_reflect_reload_across_sessions_and_sort_mart(spark, lake):
    warehouse.load_warehouse(lake, occurrences(spark, occurrence()), [GREEN])
    assert warehouse.build_mart(lake).count() == 1
    dates = ["2021-1-1", "2020-10-1", "2020-9-1"]
    new_records = [
        occurrence(event_date=date, longitude=lon)
        for lon in (-70.0, 50.0)
        for date in dates
    ]
    warehouse.load_warehouse(lake, occurrences(spark, *new_records), [GREEN])
    months = [(2020, 9), (2020, 10), (2021, 1)]
    expected = [
        (basin, *month)
        for basin in ("Indian Ocean", "North Atlantic")
        for month in months
    ]
    for session in (spark, spark.newSession()):
        assert (
            session.sql(
                "SELECT ocean_basin, year, month FROM monthly_basin_mart"
            ).collect()
            == expected
        )


def test_views_match_dataframe_operators(spark, awkward_dir):
    source_df = read_table(spark, awkward_dir, "occurrences")
    warehouse.publish_temp_models(source_df)
    for view, transform in (
        ("staging_occurrences", to_staging),
        ("sighting_facts", facts_of),
    ):
        assert rows(spark.table(view)) == rows(
            transform(source_df), *spark.table(view).columns
        )


def test_each_load_uses_latest_snapshot_per_species(spark, tmp_path):
    records = [
        raw_record("a"),
        raw_record("b", eventdate="2020"),
        raw_record("c", species_key=LOGGERHEAD, scientificname="Caretta caretta"),
        raw_record("d", species_key=LOGGERHEAD, scientificname="Caretta caretta"),
        raw_record("a", week=1, decimallatitude=95.0, scientificname=None),
        raw_record(None, week=2),
        raw_record(None, week=2, species_key=LOGGERHEAD),
    ]
    assert rows(
        lasting_model_views(spark, write_tables(tmp_path, bronze_records=records))
    ) == [
        (WEEKS[0], "fact", 3, 2, 3),
        (WEEKS[0], "mart", 2, 2, 3),
        (WEEKS[0], "staging", 4, 2, 3),
        (WEEKS[1], "fact", 2, 1, 2),
        (WEEKS[1], "mart", 1, 1, 2),
        (WEEKS[1], "staging", 3, 1, 3),
        *((WEEKS[2], model, 0, 0, 0) for model in ("fact", "mart", "staging")),
    ]


def test_merge_writes_only_changes_and_prunes_species_partitions(spark, lake):
    merged = incremental.merged_table(lake)
    incremental.merge_records(
        merged, occurrences(spark, occurrence("a"), occurrence(species_key=LOGGERHEAD))
    )
    source_df = occurrences(spark, occurrence("a"), occurrence("b"))
    for version, expected_writes in ((0, [("b",)]), (1, [])):
        incremental.merge_records(merged, source_df)
        assert rows(merged.written_since(version), "occurrence_id") == expected_writes
    assert "PartitionFilters: []" not in physical_plan(merged.lookup(source_df))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_merge_above_broadcast_threshold_does_not_shuffle_unaffected_rows(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    merged = incremental.merged_table(lake)
    incremental.merge_records(
        merged, occurrences(spark, *(occurrence(str(i)) for i in range(5_000)))
    )
    incoming_records = [
        occurrence(str(i), depth=1.0 if i < 30 else None) for i in range(-20, 80)
    ]
    source_df = occurrences(spark, *incoming_records)
    assert (
        0
        < count_shuffled_rows(label_merge_actions(source_df, merged.lookup(source_df)))
        < 400
    )

    incremental.merge_records(merged, source_df)
    result_df = incremental.read_merged(merged)
    assert 0 < count_shuffled_rows(result_df) < 1_000
    action_counts = rows(result_df.groupBy("merge_action").count())
    assert action_counts == [
        ("inserted", 20),
        ("kept", 4_920),
        ("unchanged", 50),
        ("updated", 30),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("max_bytes", "max_blocks", "scans"),
    [(joins.MAX_BROADCAST_BYTES, 64, 2), (0, 64, 3), (0, 1, 6)],
    ids=["broadcast", "one filter", "too many keys for one filter"],
)
def test_read_merged_limits_file_scans_and_triggers_no_jobs(
    spark, lake, monkeypatch, max_bytes, max_blocks, scans
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", max_blocks)
    merged = incremental.merged_table(lake)
    new_records = [occurrence(str(i)) for i in range(40)]
    incremental.merge_records(merged, occurrences(spark, *map(occurrence, "abc")))
    incremental.merge_records(
        merged,
        occurrences(spark, occurrence("a"), occurrence("b", depth=1.0), *new_records),
    )
    plan_lines = physical_plan(incremental.read_merged(merged)).splitlines()
    assert (
        sum("FileScan" in line and "latitude" in line for line in plan_lines) == scans
    )
    assert count_spark_jobs(spark, lambda: incremental.read_merged(merged)) == 0


@pytest.mark.parametrize(
    "max_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "filtered"]
)
def test_successive_merges_label_actions_correctly_for_edge_cases(
    spark, lake, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    merged = incremental.merged_table(lake)

    def merge(*records):
        invalid_records = [occurrence(None), occurrence("z", latitude=float("nan"))]
        incremental.merge_records(
            merged, occurrences(spark, *records, *records, *invalid_records)
        )
        return rows(
            incremental.read_merged(merged), "occurrence_id", "depth", "merge_action"
        )

    empty_key_record = occurrence("", species_key="", scientific_name=None)
    updated_a = occurrence("a", depth=1.0)
    merge(empty_key_record, occurrence("a"))
    result = merge(empty_key_record, updated_a, occurrence("b"))
    assert result == [
        ("", None, "unchanged"),
        ("a", 1, "updated"),
        ("b", None, "inserted"),
    ]
    assert merge(updated_a) == [
        ("", None, "kept"),
        ("a", 1, "unchanged"),
        ("b", None, "kept"),
    ]
    assert merge(updated_a, occurrence("b", depth=2.0)) == [
        ("", None, "kept"),
        ("a", 1, "unchanged"),
        ("b", 2, "updated"),
    ]
    assert merge() == [("", None, "kept"), ("a", 1, "kept"), ("b", 2, "kept")]


def test_mart_update_reuses_previous_rows_from_merge_lookup(
    spark, tmp_path, monkeypatch
):
    lookup_keys = []
    original_lookup = KeyedTable.lookup

    def spy_lookup(self, *args, **kwargs):
        lookup_keys.append(self.key)
        return original_lookup(self, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "lookup", spy_lookup)
    stored_records = [
        *map(occurrence, [*"aabc", None]),
        occurrence("d", event_date=None),
        occurrence("e", depth=1e36),
    ]
    incoming_records = [
        *map(raw_record, ["a", "d", "d", "new", None]),
        raw_record("b", scientificname=None),
        raw_record("c", eventdate=""),
        raw_record("e", depth=0.1),
    ]
    data_dir = write_tables(
        tmp_path, occurrences=stored_records, bronze_records=incoming_records
    )
    assert_matches_sql(
        mart_incremental_update(spark, data_dir), MART_INCREMENTAL_UPDATE, data_dir
    )
    assert lookup_keys == [RECORD_KEY, MART_KEY]


@pytest.mark.parametrize(
    ("merges", "given"),
    [
        ([[occurrence("a", depth=2.0)], [occurrence("b", depth=4.0)]], 0),
        ([[occurrence("a", depth=2.0)], [occurrence("b", depth=4.0)]], 1),
        ([[occurrence("c", species_key=None, depth=2.0)]], 0),
        ([[]], 0),
    ],
    ids=["a later merge", "an earlier merge", "no species", "no records"],
)
def test_mart_update_is_correct_given_any_merge_result(spark, lake, merges, given):
    merged = incremental.merged_table(lake)
    mart = incremental.mart_totals_table(lake)
    incremental.merge_records(
        merged,
        occurrences(spark, *map(occurrence, "ab"), occurrence("c", species_key="")),
    )
    incremental.update_mart(mart, merged)
    merge_results = [
        incremental.merge_records(merged, occurrences(spark, *records))
        for records in merges
    ]
    incremental.update_mart(mart, merged, merge_results[given])
    assert_same_rows(
        mart_from_totals(mart.read()).collect(),
        to_monthly_mart(facts_of(merged.read())).collect(),
    )
