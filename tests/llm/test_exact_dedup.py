"""Tests for exact deduplication: parity with the reference SQL, multiple batches, replays and hash collisions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from shoalmark.llm.exact_dedup import ExactDeduplicator
from shoalmark.llm.queries import exact_copies
from shoalmark.llm.queries_sql import EXACT_COPIES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    document_table,
    documents,
    prose,
    write_corpus,
)
from tests.support import rows

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
NEAR_DUPLICATE_TEXTS = ["Text", "text", "text ", "é", "é"]


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            *EDGE_CASE_TEXTS * 2,
            *NEAR_DUPLICATE_TEXTS,
            *["hot"] * 700,
            *[prose(0, 50_000)] * 2,
        ],
    ],
    ids=["empty", "odd"],
)
def test_query_matches_reference_sql(spark, tmp_path, texts):
    data_dir = write_corpus(tmp_path, texts)
    assert_columns_match_sql(exact_copies(spark, data_dir), EXACT_COPIES, data_dir)


def test_state_survives_restarts_and_replays_and_hash_collisions_are_resolved_by_content(
    spark, tmp_path
):
    table_dir = tmp_path / "my documents"
    state_dir = tmp_path / "state"
    table_dir.mkdir()

    def ingest_batch(name: str, texts: dict) -> list[tuple]:
        pq.write_table(
            document_table(list(texts.values()), list(texts)),
            table_dir / f"{name}.parquet",
        )
        schema = spark.read.parquet(str(table_dir)).schema
        deduplicator = ExactDeduplicator(
            spark, str(table_dir), schema, str(state_dir), digest=length
        )
        return rows(deduplicator.catch_up().decisions(), *DECISION_COLUMNS)

    original_conf = dict(spark.conf.getAll)
    assert ingest_batch("first", {5: "aa", 2: "bbb", 3: "bbb"}) == [
        (2, 3, 2, False),
        (3, 3, 2, True),
        (5, 5, 1, True),
    ]
    assert list(
        state_dir.glob("checkpoint/state/**/*.zip")
    ), "RocksDB uploads its snapshots as archives"
    # Simulate a crash between the sink write and the checkpoint commit.
    for name in ("0", ".0.crc"):
        Path(state_dir, "checkpoint", "commits", name).unlink(missing_ok=True)
    assert ingest_batch("second", {1: "aa", 9: "bbb", 7: "zz"}) == [
        (1, 5, 2, False),
        (2, 9, 3, False),
        (3, 9, 3, False),
        (5, 5, 2, True),
        (7, 7, 1, True),
        (9, 9, 3, True),
    ]
    assert spark.conf.getAll == original_conf


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(spark):
    docs = documents(
        spark, ["a", "a", "a", "b", None, "", "c"], ids=[1, 1, None, 1, 3, 2, None]
    )
    docs = docs.withColumns(
        {name: lit("clash") for name in ("digest", "locator", "row", "_metadata")}
    )
    deduplicated = ExactDeduplicator.over(docs).catch_up().kept_rows()
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == [
        (1, "a"),
        (1, "b"),
        (3, None),
        (None, "c"),
    ]


def test_batch_skips_earlier_files_without_digest_matches(spark, tmp_path):
    (table_dir := tmp_path / "documents").mkdir()
    pq.write_table(document_table(["old"], [1]), table_dir / "first.parquet")
    deduplicator = ExactDeduplicator(
        spark,
        str(table_dir),
        spark.read.parquet(str(table_dir)).schema,
        str(tmp_path / "state"),
    )
    deduplicator.catch_up()
    (table_dir / "first.parquet").write_text(
        "Spoilt for the test: opening this file would fail the stream."
    )
    pq.write_table(document_table(["new", "new"], [2, 3]), table_dir / "second.parquet")
    assert rows(deduplicator.catch_up().decisions(), "doc_id", "keep_id") == [
        (1, 1),
        (2, 3),
        (3, 3),
    ]
