"""Rule-based quality filtering using per-text metrics and similarity to a trusted target corpus.

Similarity is the log-likelihood ratio between two multinomials over hashed word n-grams, one fitted on the target and
one on the raw corpus (Xie, Santurkar, Ma and Liang, 2023), divided by the text's n-gram count. Every document is
compared with the same fixed threshold; there is no random sampling.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmark.llm.arrays import from_binary_array, lengths_to_segment_ids
from shoalmark.llm.texts import apply_text_udf, sanitize_utf8, slice_by_bytes
from shoalmark.llm.words import Words, build_byte_class_table, count_repeated_lines
from shoalmark.llm.workers import CachedBroadcast

N_BUCKETS = 1 << 18
NGRAM_WORDS = (1, 2)
PSEUDO_COUNT = 1.0
# Reject a text if its n-grams are, on average, less than half as likely in the target as in the raw corpus.
MIN_LOG_RATIO = math.log(0.5)

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
REPEAT_WORDS = 5
MAX_REPEAT_PERCENT = 20
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _ngram_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash bucket and text index. Tokenisation is case-sensitive and splits off punctuation."""
    words = Words.split_off_punctuation(texts)
    hashes = np.concatenate([words.ngram_hashes(n) for n in NGRAM_WORDS])
    text_ids = np.concatenate(
        [lengths_to_segment_ids(words.ngram_counts(n)) for n in NGRAM_WORDS]
    )
    return (hashes % n_buckets).astype(np.int64), text_ids


def _count_partition(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_buckets, np.int64)
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            counts += np.bincount(
                _ngram_buckets(batch["text"][chunk], n_buckets)[0], minlength=n_buckets
            )
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def count_ngrams(
    docs: DataFrame, text_col: str = "text", n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts."""
    texts = docs.select(sanitize_utf8(text_col).alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_partition, n_buckets), "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), minlength=n_buckets
    )


def fit_log_ratios(
    target: DataFrame,
    raw: DataFrame,
    text_col: str = "text",
    n_buckets: int = N_BUCKETS,
) -> np.ndarray:
    """Compute the log ratio of each bucket's probability in the target corpus to that in the raw corpus.

    Raw counts are scaled to the target's size before smoothing, so a text is not penalised for an n-gram that is too
    rare to be expected in a small target. If either corpus has no words, all log ratios are 0.
    """
    target_counts = count_ngrams(target, text_col, n_buckets)
    raw_counts = count_ngrams(raw, text_col, n_buckets)
    expected_counts = (
        raw_counts * (target_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else target_counts
    )
    return np.log((target_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT))


def _compute_quality_metrics(
    log_ratios: CachedBroadcast[np.ndarray], texts: pa.Array
) -> pa.Array:
    words = Words.split(texts)
    data, offsets = from_binary_array(texts, np.uint8)
    buckets, text_ids = _ngram_buckets(texts, len(log_ratios.value))
    ngram_counts = np.bincount(text_ids, minlength=len(texts))
    metrics = [
        words.counts,
        words.sum_per_text(pc.utf8_length(words.vocabulary).to_numpy()[words.ids]),
        np.diff(
            np.searchsorted(
                np.flatnonzero(build_byte_class_table(SYMBOLS)[data]), offsets
            )
        ),
        count_repeated_lines(texts),
        words.words_in_repeats(REPEAT_WORDS),
        np.bincount(text_ids, log_ratios.value[buckets], minlength=len(texts))
        / np.maximum(ngram_counts, 1),
    ]
    return pa.StructArray.from_arrays(metrics, [*COUNT_COLUMNS, "log_ratio"])


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    text_col: str = "text",
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add the count columns, ``base_failed``, ``log_ratio`` (in nats per n-gram) and the ``kept`` flag.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a repeated 5-gram). A text fails the base rules if it has too few words or too many repeated words;
    otherwise it is kept if its log ratio is at least ``min_log_ratio``. A null or empty text gets 0 for every metric
    and fails.
    """
    result_type = ", ".join(
        [*(f"{name} bigint" for name in COUNT_COLUMNS), "log_ratio double"]
    )
    metrics = apply_text_udf(
        partial(
            _compute_quality_metrics, CachedBroadcast(docs.sparkSession, log_ratios)
        ),
        result_type,
        text_col,
    )
    failed = (metrics.n_words < min_words) | (
        100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
    )
    flags = {
        "base_failed": failed,
        "kept": ~failed & (metrics.log_ratio >= min_log_ratio),
    }
    return docs.withColumns(
        {name: metrics[name] for name in (*COUNT_COLUMNS, "log_ratio")} | flags
    )
