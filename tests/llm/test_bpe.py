"""Tests that BPE encoding and decoding exactly match the tokenizers library's output for the unsplit text."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shoalmark.llm.bpe import concatenate_tree, decode_ids, encode_texts
from shoalmark.llm.codec import Codec
from shoalmark.llm.queries import bpe_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    tokenizer_file,
    write_corpus,
)
from tests.support import rows

FRAGMENTS = [
    "the",
    "Ünï",
    "'s",
    "'",
    "''ll",
    " ",
    "\n\n",
    "12",
    ".,",
    "<|endoftext|>",
    "<|",
    "🐢",
    "각",
    "ß",
]
REPEATED_SEQUENCES = ["×××", "a" * 150, " " * 250, "ab" * 200]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS + REPEATED_SEQUENCES), max_size=120
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_file(request.param)


@pytest.fixture(scope="module")
def codec(path):
    return Codec.load(path)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        tricky_texts | st.text() | st.text(st.characters(max_codepoint=255)),
        min_size=1,
        max_size=4,
    )
)
def test_batch_encoding_matches_library(codec, library_ids, texts):
    ids, offsets = codec.encode(pa.array(texts))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))


def test_latin_character_encoding_matches_library_across_contexts(codec, library_ids):
    text = " ".join(
        f"{chr(codepoint)} a{chr(codepoint)}s .{chr(codepoint)}!"
        for codepoint in range(0x250)
    )
    assert codec.encode(pa.array([text]))[0].tolist() == library_ids(text)


@settings(max_examples=200, deadline=None)
@given(tricky_texts, st.lists(st.floats(0, 1), max_size=7))
def test_concatenated_leaves_match_full_encoding_for_any_split(
    codec, library_ids, text, split_fractions
):
    offsets = [
        0,
        *sorted(int(fraction * len(text)) for fraction in split_fractions),
        len(text),
    ]
    leaves = [text[start:stop] for start, stop in zip(offsets, offsets[1:])]
    assert concatenate_tree(
        codec, leaves, list(map(codec.encode_text, leaves))
    ).tolist() == library_ids(text)


def test_long_edge_case_and_duplicate_rows_round_trip(
    spark, path, codec, library_ids, as_on_a_cluster
):
    combining_marks = "e" + "̖" * 900 + "́"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 3000),
        prose(2, 500).replace(" ", ""),
        "<|endoftext|>" * 90,
        "a🐢" * 999,
        combining_marks,
    ]
    texts, ids = [*texts, texts[-4], prose(3, 200)], [
        None,
        *range(1, len(texts)),
        len(texts) - 4,
        len(texts) - 4,
    ]
    docs = documents(spark, texts, ids).withColumns(
        {name: lit("clash") for name in ("ids", "key", "leaf")}
    )
    expected = [(doc_id, library_ids(text)) for doc_id, text in zip(ids, texts)]
    expected = [
        (doc_id, tokens, codec.tokenizer.decode(tokens, False))
        for doc_id, tokens in expected
    ]
    actual = decode_ids(encode_texts(docs, path, leaf_chars=300), path).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_decoding_skips_null_and_unknown_ids(spark, path, codec):
    ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 10**6, 64],)], "ids array<int>"
    )
    assert rows(decode_ids(ids_df, path), "decoded") == [
        ("",),
        (codec.tokenizer.decode([64]),),
    ]


@pytest.mark.parametrize(
    "texts", [[], [None, prose(0), prose(1, 20_000)]], ids=["empty", "filled"]
)
def test_round_trip_query_returns_digests(spark, tmp_path, texts):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert rows(bpe_round_trip(spark, write_corpus(tmp_path, texts))) == [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in enumerate(encoded)
    ]
