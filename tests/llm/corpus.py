"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support import assert_same_table

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
SYLLABLES = "ka ren to mi sol ba dur ne li é ö ing the of an".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "\x00 \x1c\x85\xa0 ",
    "İSTANBUL ΟΔΟΣ ſ K é 🐢 海龟",
    "x" * 5000,
]


def prose(seed: object, n_words: int = 80) -> str:
    """Generate sentences of random synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of four ways."""
    words = prose(seed).split()
    corrupted_variants = [
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
        [word for word in words[:4] for _ in range(20)],
    ]
    return " ".join(corrupted_variants[seed % 4])


def document_table(texts, ids=None, sources=None) -> pa.Table:
    columns = [
        list(ids or range(len(texts))),
        texts,
        [None] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    return pa.table(columns, schema=DOCUMENTS)


def documents(spark, texts, ids=None, sources=None) -> DataFrame:
    return spark.createDataFrame(document_table(texts, ids, sources))


def write_corpus(data_dir, texts, labels=None, **columns) -> str:
    """Write the ``documents`` and ``labels`` tables as Parquet. ``labels`` maps document ids to quality labels."""
    labels = labels or {}
    pq.write_table(document_table(texts, **columns), data_dir / "documents.parquet")
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema=LABELS),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_columns_match_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB query result, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(df.select(*expected.column_names).toArrow(), expected)
