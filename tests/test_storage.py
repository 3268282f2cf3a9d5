"""Tests for keyed tables, scratch directories and filesystem helpers."""

import random
from types import SimpleNamespace

import pytest

from shoalmark.operators.joins import measured
from shoalmark.sources.filesystem import Folder
from shoalmark.sources.keyed_table import KeyedTable
from shoalmark.sources.run_log import resolve_run_id
from shoalmark.sources.scratch import materialize, scratch_dir, scratch_scope
from shoalmark.sources.tables import read_table
from shoalmark.sources.versioned import SchemaMismatch
from tests.support import make_chunk_file, count_spark_jobs, rows, write_tables

SCHEMA = "key string, value int"


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["key"], max_segments=3)


def upsert(table, *records, **commit_metadata):
    table.upsert(
        table.spark.createDataFrame(records, SCHEMA).coalesce(1), **commit_metadata
    )


def test_upsert_replaces_all_rows_with_matching_keys(spark, keyed):
    assert rows(keyed.read()) == []
    upsert(keyed, ("a", 1), ("a", 2), ("b", 1), (None, 1), source="first")
    upsert(keyed, ("a", 3), ("c", 1))
    upsert(keyed, (None, 2), ("c", 2), ("c", 3))
    assert rows(keyed.read()) == [("a", 3), ("b", 1), ("c", 2), ("c", 3), (None, 2)]
    assert rows(keyed.read(version=1)) == [("a", 3), ("b", 1), ("c", 1), (None, 1)]
    assert rows(keyed.written_since(0)) == [("a", 3), ("c", 2), ("c", 3), (None, 2)]
    assert rows(
        keyed.lookup(spark.createDataFrame([("a",), (None,), ("z",)], "key string"))
    ) == [("a", 3), (None, 2)]
    assert keyed.commit_info()["source"] == "first"


@pytest.mark.parametrize(("n_keys", "base_is_kept"), [(2, False), (20_000, True)])
def test_compaction_does_not_rewrite_large_base_segment(keyed, n_keys, base_is_kept):
    expected = {f"k{i}": 0 for i in range(n_keys)}
    upsert(keyed, *expected.items())
    base_segment = keyed.commit_info()["segments"][0]
    for value in range(1, 6):
        expected[f"k{value % 3}"] = value
        upsert(keyed, (f"k{value % 3}", value))
        assert keyed.version() == value
        assert len(keyed.commit_info()["segments"]) <= 3
    assert rows(keyed.read()) == sorted(expected.items())
    assert (base_segment in keyed.commit_info()["segments"]) == base_is_kept
    expired = keyed.expired_folders(keep_versions=1)
    assert expired and not any(
        folder in file for folder in expired for file in keyed.read().inputFiles()
    )
    assert keyed.expired_folders(keep_versions=6) == []


@pytest.mark.parametrize("n_keys", [2, 20_000], ids=["base rewritten", "base kept"])
def test_read_planning_triggers_no_jobs_before_or_after_compaction(
    spark, keyed, n_keys
):
    upsert(keyed, *((f"k{i}", 0) for i in range(n_keys)))
    upsert(keyed, (None, 1), (None, 2))
    key_labels = measured(
        spark.createDataFrame(
            [("k0", "first"), (None, "later")], "key string, mark string"
        )
    )
    for value in range(3):
        upsert(keyed, ("k1", value))
        assert count_spark_jobs(spark, keyed.read) == 0
        labeled = keyed.read(marks=key_labels).filter("mark IS NOT NULL OR key = 'k1'")
        assert rows(labeled) == [
            ("k0", 0, "first"),
            ("k1", value, None),
            (None, 1, "later"),
            (None, 2, "later"),
        ]


def test_commit_without_key_sizes_is_readable(keyed):
    upsert(keyed, ("a", 1), ("b", 1))
    upsert(keyed, ("a", 2))
    keyed._commit(
        {
            name: value
            for name, value in keyed.commit_info().items()
            if name != "key_sizes"
        }
    )
    assert rows(keyed.read()) == [("a", 2), ("b", 1)]
    upsert(keyed, ("c", 3))
    assert rows(keyed.read()) == [("a", 2), ("b", 1), ("c", 3)]


def test_read_rejects_schema_mismatch(spark, keyed, tmp_path):
    upsert(keyed, ("a", 1))
    with pytest.raises(SchemaMismatch):
        KeyedTable(
            spark, str(tmp_path / "keyed"), "key string, value double", ["key"]
        ).read()


def test_large_document_row_group_is_repartitioned_to_default_parallelism(
    spark, tmp_path
):
    files = [
        make_chunk_file(f"{i}.json", random.Random(i).randbytes(10_000).hex())
        for i in range(200)
    ]
    documents = read_table(
        spark, write_tables(tmp_path, bronze_files=files), "bronze_files"
    )
    assert documents.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert documents.count() == 200


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("log/0.json", "first é")
    with pytest.raises(FileExistsError):
        folder.publish_text("log/0.json", "second")
    assert folder.read_text("log/0.json") == "first é"


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized = materialize(spark.range(0, 10, numPartitions=2))
    checkpoint_dir = Folder(
        spark,
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir(),
    )
    assert materialized.count() == 10
    assert [
        Folder(spark, file).uri().startswith(checkpoint_dir.uri())
        for file in materialized.inputFiles()
    ] == [True, True]


def test_scratch_scope_removes_only_its_own_dirs(spark):
    before = scratch_dir(spark, "test")
    with scratch_scope():
        inside = scratch_dir(spark, "test")
    after = scratch_dir(spark, "test")
    assert [Folder(spark, path).exists() for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(cluster_session, "rows")


@pytest.mark.parametrize("run_id", ["", "..", "../other", "a/b", "_hidden"])
def test_invalid_run_id_is_rejected(run_id):
    with pytest.raises(ValueError):
        resolve_run_id(run_id)
