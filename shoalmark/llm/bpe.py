"""BPE encoding by tree concatenation, and decoding.

A long text is recursively split at its midpoint, regardless of token boundaries. The leaves are encoded in parallel
across executors, then merged bottom-up by re-encoding a window around each split point and expanding it until its
tokens match both halves exactly. Splits do not need to fall on whitespace or any other safe boundary.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    format_string,
    from_json,
    get,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract_all,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from shoalmark.llm.arrays import to_list_array, lengths_to_offsets
from shoalmark.llm.codec import ENCODING_SLICE_BYTES, Codec
from shoalmark.llm.texts import apply_text_udf, sanitize_utf8
from shoalmark.llm.workers import CachedBroadcast
from shoalmark.operators.joins import repartition_across_cores

LEAF_CHARS = 32_768
INITIAL_WINDOW_CHARS = 96
MIN_MATCHING_TOKENS = 8


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:length] != b[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _common_suffix_length(a: np.ndarray, b: np.ndarray) -> int:
    return _common_prefix_length(a[::-1], b[::-1])


def join_halves(
    codec: Codec, text: str, boundary: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the token ids of ``text`` by merging those of the halves before and after ``boundary``.

    A window around the boundary is encoded both whole and as two separate sides. Each side aligns with its half at the
    boundary and with the window at its outer end, so no character offsets are needed. A token sequence is a valid BPE
    encoding if every adjacent pair is, so two encodings can be spliced wherever their tokens overlap. The overlap must
    be longer than any special token so that it cannot fall inside one.
    """
    min_overlap = max(MIN_MATCHING_TOKENS, codec.longest_added_token)
    radius = INITIAL_WINDOW_CHARS
    while True:
        start = max(boundary - radius, 0)
        stop = min(boundary + radius, len(text))
        window = codec.encode_text(text[start:stop])
        window_left = codec.encode_text(text[start:boundary])
        window_right = codec.encode_text(text[boundary:stop])
        prefix_length = _common_prefix_length(window, window_left)
        suffix_length = _common_suffix_length(window[prefix_length:], window_right)
        trim_left = len(window_left) - prefix_length
        trim_right = len(window_right) - suffix_length
        left_matches = (
            start == 0
            or _common_suffix_length(left, window_left) - trim_left >= min_overlap
        )
        right_matches = (
            stop == len(text)
            or _common_prefix_length(right, window_right) - trim_right >= min_overlap
        )
        if left_matches and right_matches:
            boundary_ids = window[prefix_length : len(window) - suffix_length]
            return np.concatenate(
                [left[: len(left) - trim_left], boundary_ids, right[trim_right:]]
            )
        radius *= 2


def concatenate_tree(
    codec: Codec, leaves: list[str], leaf_token_ids: list[np.ndarray]
) -> np.ndarray:
    """Recursively merge per-leaf token ids into the encoding of the concatenated text."""
    if len(leaves) == 1:
        return leaf_token_ids[0]
    mid = len(leaves) // 2
    left = concatenate_tree(codec, leaves[:mid], leaf_token_ids[:mid])
    right = concatenate_tree(codec, leaves[mid:], leaf_token_ids[mid:])
    return join_halves(codec, "".join(leaves), sum(map(len, leaves[:mid])), left, right)


def _concatenate_document(codec: CachedBroadcast[Codec], leaves: pa.Table) -> pa.Table:
    """Merge one document's leaves. Duplicate input rows repeat every leaf, so merge once and emit a row per copy."""
    _, unique_indices = np.unique(leaves["leaf_no"].to_numpy(), return_index=True)
    n_copies, leaves = len(leaves) // len(unique_indices), leaves.take(unique_indices)
    ids = concatenate_tree(
        codec.value,
        leaves["leaf"].to_pylist(),
        [ids.values.to_numpy() for ids in leaves["ids"]],
    )
    return pa.table(
        {
            "key": leaves["key"][:1],
            "ids": to_list_array(ids, lengths_to_offsets([len(ids)])),
        }
    ).take([0] * n_copies)


def _split_into_leaves(text: Column, leaf_chars: int) -> Column:
    """Split a text into leaves, halving the leaf size until it is at most ``leaf_chars``.

    Combining marks stay with their base character because Unicode normalization may reorder them.
    """
    n_leaves = F.pow(2, ceil(log2(F.length(text) / leaf_chars)))
    return regexp_extract_all(
        text, format_string(r"(?s).{1,%d}+\p{M}*+", ceil(F.length(text) / n_leaves)), 0
    )


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Tokenize each row's full text without adding special tokens, returning ``id_column`` and the token ``ids``.

    Null or empty text yields no tokens. Null and duplicate document ids are preserved; other columns are dropped.
    Texts of up to ``leaf_chars`` characters fit in a single leaf and are encoded without a shuffle.
    """
    codec = CachedBroadcast(docs.sparkSession, Codec.load(tokenizer_path))

    def encode_column(column: str) -> Column:
        return apply_text_udf(
            lambda texts: to_list_array(*codec.value.encode(texts)),
            "array<int>",
            column,
            ENCODING_SLICE_BYTES,
        )

    texts = docs.select(
        col(id_column).alias("key"), sanitize_utf8(text_column).alias("text")
    )
    is_long = (octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)

    indexed_leaves = posexplode(_split_into_leaves(col("text"), leaf_chars)).alias(
        "leaf_no", "leaf"
    )
    leaves = (
        texts.filter(is_long)
        .withColumn("text_hash", xxhash64("text"))
        .select("key", "text_hash", indexed_leaves)
    )
    output_schema = (
        StructType()
        .add("key", texts.schema["key"].dataType)
        .add("ids", ArrayType(IntegerType()))
    )
    encoded_long = (
        repartition_across_cores(leaves, "key", "text_hash", "leaf_no")
        .withColumn("ids", encode_column("leaf"))
        .groupBy("key", "text_hash")
        .applyInArrow(
            lambda document: _concatenate_document(codec, document), output_schema
        )
    )
    encoded_short = texts.filter(~is_long).select(
        "key", encode_column("text").alias("ids")
    )
    return encoded_short.unionByName(encoded_long).withColumnRenamed("key", id_column)


def decode_ids(
    df: DataFrame, tokenizer_path: str | None = None, ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's token ids, including special tokens, into a ``decoded`` column.

    Null and unknown ids are skipped, and a null array decodes to an empty string. If the tokenizer has no decoder,
    tokens are joined with spaces, which avoids a Python UDF.
    """
    codec = Codec.load(tokenizer_path)
    token_ids = coalesce(ids_column, array().cast("array<int>"))
    if not codec.has_decoder:
        vocabulary_json = json.dumps(
            [codec.tokenizer.id_to_token(token_id) for token_id in range(codec.n_ids)]
        )
        vocabulary = from_json(lit(vocabulary_json), "array<string>")
        tokens = transform(token_ids, lambda token_id: get(vocabulary, token_id))
        return df.withColumn("decoded", array_join(tokens, " "))

    broadcast_codec = CachedBroadcast(df.sparkSession, codec)

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        tokenizer = broadcast_codec.value.tokenizer
        return pa.array(
            [tokenizer.decode(ids.as_py(), skip_special_tokens=False) for ids in batch],
            pa.string(),
        )

    return df.withColumn(
        "decoded",
        decode(
            F.filter(token_ids, lambda token_id: token_id.between(0, codec.n_ids - 1))
        ),
    )
