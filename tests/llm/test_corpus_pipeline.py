"""End-to-end pipeline tests on a synthetic corpus with injected low-quality text, duplicates and a fake password."""

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from shoalmark.llm.tables import read_table
from shoalmark.sources.scratch import materialize
from tests.llm.corpus import junk, prose, tokenizer_file, write_corpus
from tests.support import rows


@pytest.fixture(autouse=True)
def tokenizer():
    return tokenizer_file()


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean = [prose(seed, 120) for seed in range(200)]
    injected = [
        clean[0],
        f"{clean[1]} Baren.",
        f"{prose('leak', 200)} password = hunterhunterhunter",
    ]
    data_dir = write_corpus(
        tmp_path,
        [*clean, *injected, *map(junk, range(60))],
        dict.fromkeys(range(150), 1),
    )
    docs = read_table(spark, data_dir, "documents").withColumns(
        {name: lit("clash") for name in ("score", "digest")}
    )

    expected_ids, expected_dtypes = set(range(263)), docs.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(203, 263)), {0}, {201}, set()]
    ):
        docs, expected_ids = (
            materialize(stage(spark, docs, data_dir)),
            expected_ids - dropped_ids,
        )
        assert docs.dtypes == expected_dtypes
        assert rows(docs, "doc_id") == [(doc_id,) for doc_id in sorted(expected_ids)]
    assert rows(docs.filter(col("text").endswith("password = [SECRET]")), "doc_id") == [
        (202,)
    ]
    assert docs.filter(length("text") != col("n_chars")).isEmpty()
    assert {
        segment.doc_id
        for segment in corpus_pipeline.pack(spark, docs, data_dir).collect()
    } == expected_ids


@pytest.mark.parametrize(
    ("texts", "ids", "packed"),
    [
        ([], [], set()),
        (
            [None, "", "same", "same", prose(0, 30_000)],
            [2, 1, 3, 3, None],
            {2, 3, None},
        ),
    ],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_case_tables(spark, tmp_path, texts, ids, packed):
    segments = corpus_pipeline.run(spark, write_corpus(tmp_path, texts, ids=ids))
    assert sorted(rows(segments.filter("start = 0"), "doc_id"), key=str) == sorted(
        ((n,) for n in packed), key=str
    )
