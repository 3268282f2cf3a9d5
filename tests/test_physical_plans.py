"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, struct, when

from shoalmark.jobs.silver import refresh_snapshots
from shoalmark.operators import chunks, paging
from shoalmark.operators.cells import Box, join_within_distance
from shoalmark.operators.cleaning import clean_snapshots, parse_json_records
from shoalmark.operators.grids import stratified_sample
from shoalmark.plans import (
    audits,
    dashboard,
    inputs,
    scoring,
    series,
    spatial,
    warehouse,
)
from shoalmark.sources.chunk_files import read_chunks
from shoalmark.sources.scratch import materialize
from shoalmark.sources.tables import read_table
from tests.support import GREEN, physical_plan


def get_scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)", plan)
    ]


@pytest.fixture
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def test_mart_uses_one_filtered_scan_and_one_shuffle_with_partial_aggregation(
    spark, sample_dir
):
    plan = physical_plan(inputs.mart(spark, sample_dir))
    assert plan.count("Exchange") == plan.count("FileScan") == plan.count("RLIKE") == 1
    assert "partial_count" in plan
    assert "GreaterThanOrEqual(latitude,-90.0)" in plan


def test_scoring_scans_four_columns_and_uses_one_python_operator(spark, sample_dir):
    plan = physical_plan(scoring.anomalous_months(spark, sample_dir))
    assert get_scanned_columns(plan) == [
        ["scientific_name", "latitude", "longitude", "event_date"]
    ]
    assert re.findall(r"\w*(?:Arrow|Python|Pandas)\w*", plan) == [
        "FlatMapGroupsInArrow"
    ]


def test_quality_gate_checks_both_models_in_one_scan(spark, sample_dir):
    assert (
        physical_plan(warehouse.quality_gate(spark, sample_dir)).count("FileScan") == 1
    )


def test_map_points_does_not_shuffle(spark, sample_dir):
    plan = physical_plan(dashboard.map_points(spark, sample_dir))
    assert get_scanned_columns(plan) == [["latitude", "longitude"]]
    assert "Exchange" not in plan


def test_ids_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = physical_plan(clean_snapshots(inputs.raw_records(spark, sample_dir)))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_json_is_parsed_once_regardless_of_downstream_filters(spark, sample_dir):
    files = chunks.parse_file_paths(read_table(spark, sample_dir, "bronze_files"))
    lines = files.withColumnRenamed("file_text", "record_json")
    for records in (
        chunks.select_records(chunks.parse_files(files)),
        parse_json_records(lines),
    ):
        assert physical_plan(clean_snapshots(records)).count("from_json") == 1


def test_species_filter_prunes_silver_partitions(spark, lake, sample_dir):
    cleaned = refresh_snapshots(lake, inputs.raw_records(spark, sample_dir)).read()
    assert re.search(
        f"PartitionFilters: .*= {GREEN}",
        physical_plan(cleaned.where(col("species_key") == GREEN)),
    )


@pytest.mark.parametrize(
    "query",
    [
        warehouse.quality_gate,
        warehouse.warehouse_load,
        dashboard.life_stage_counts,
        dashboard.measure_histograms,
        audits.dataset_overlap,
        audits.coordinate_repairs,
        spatial.custom_basin_mart,
        spatial.outline_sightings,
        spatial.isolated_sightings,
        series.level_shifts,
    ],
)
def test_plan_avoids_nested_loop_joins_python_udfs_and_global_windows(
    spark, sample_dir, query
):
    plan = physical_plan(query(spark, sample_dir))
    assert not re.search(r"CartesianProduct|NestedLoop|Python|Arrow|Pandas", plan)
    assert not re.search(r"(Window|Sort) .*\n.*Exchange SinglePartition", plan)


def test_ingestion_parses_each_response_once_without_shuffling_records(
    spark, sample_dir
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    parsed = paging.parse_responses(
        read_table(spark, sample_dir, "api_pages"),
        read_table(spark, sample_dir, "taxa"),
    )
    # The second from_json is the branch for pages that contain non-object values.
    assert physical_plan(parsed).count("from_json") == 2
    responses = materialize(parsed)
    plan = physical_plan(
        paging.extract_fetched_records(responses, paging.resolve_pagination(responses))
    )
    assert "from_json" not in plan and "Exchange hashpartitioning" not in plan


def test_chunk_files_are_listed_only_on_executors(spark, tmp_path):
    (tmp_path / GREEN / "2026/03/01").mkdir(parents=True)
    (tmp_path / GREEN / "2026/03/01/_page_10:30.json").write_text("[]")
    files = read_chunks(spark, str(tmp_path), [GREEN])
    assert files.inputFiles() == [] and files.first().file_text == "[]"


def test_stratified_sample_sorts_only_sampled_bands(spark):
    coordinates = {"latitude": col("id") / 20_000, "longitude": lit(1.0)}
    points = spark.range(100_000).withColumns(
        {**coordinates, "occurrence_id": lit("a"), "scientific_name": lit("")}
    )
    sample = stratified_sample(points)
    assert sample.count() == 50
    assert spark.read.parquet(*sample.inputFiles()).count() < 3_000


def test_distance_join_splits_skewed_partition(spark):
    for name, value in {
        "shuffle.partitions": "64",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        spark.conf.set(f"spark.sql.{name}", value)

    def make_collinear_points(name: str, n_points: int, x):
        position = struct(
            x.cast("double").alias("x"), lit(5.0).alias("y"), lit(5.0).alias("z"), "id"
        )
        return spark.range(n_points, numPartitions=8).select(position.alias(name))

    skewed_points = make_collinear_points(
        "a", 60_000, when(col("id") % 3 > 0, 5).otherwise(5 + 10 * col("id"))
    )
    joined = join_within_distance(
        skewed_points,
        Box.at("a"),
        make_collinear_points("b", 1_000, 5 + 10 * col("id")),
        Box.at("b"),
        [],
        1,
        10,
    )
    assert len(joined.collect()) == 40_000 + 334
    assert "skew=true" in physical_plan(joined)
