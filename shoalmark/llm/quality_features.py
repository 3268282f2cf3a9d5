"""Features for the quality classifier: character classes, repetition statistics and hashed word frequencies."""

import string

import numpy as np
import pyarrow as pa

from shoalmark.llm.arrays import from_binary_array, lengths_to_segment_ids
from shoalmark.llm.words import Words, build_byte_class_table, count_repeated_lines

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "\"'`()[]{}",
    "#*$%&@^~",
    "|<>",
    "=_\\/+-",
)
N_STATISTICS = len(CHARACTER_CLASSES) + 6
WORD_BUCKETS = 128
N_FEATURES = N_STATISTICS + WORD_BUCKETS
FEATURE_TYPE = np.float16


def _shares(class_ids: np.ndarray, n_classes: int, lengths: np.ndarray) -> np.ndarray:
    counts = np.bincount(
        lengths_to_segment_ids(lengths) * n_classes + class_ids,
        minlength=len(lengths) * n_classes,
    )
    return counts.reshape(len(lengths), n_classes) / np.maximum(lengths, 1)[:, None]


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: ``N_STATISTICS`` style features, then hashed word frequencies, all in [0, 1]."""
    data, offsets = from_binary_array(texts, np.uint8)
    char_freqs = _shares(
        build_byte_class_table(*CHARACTER_CLASSES)[data],
        len(CHARACTER_CLASSES) + 1,
        np.diff(offsets),
    )

    words = Words.split(texts)
    equals_next_word = np.zeros(len(words.ids), bool)
    bigram_starts = words.ngram_starts(2)
    equals_next_word[bigram_starts] = (
        words.ids[bigram_starts] == words.ids[bigram_starts + 1]
    )
    word_bytes = np.diff(from_binary_array(words.vocabulary, np.uint8)[1])
    anomaly_counts = [
        words.sum_per_text(equals_next_word),
        words.sum_per_text(~words.is_first_in_text()),
        words.words_in_repeats(5),
        words.sum_per_text(word_bytes[words.ids] > 30),
        count_repeated_lines(texts),
    ]
    anomaly_rates = (
        np.column_stack(anomaly_counts) / np.maximum(words.counts, 1)[:, None]
    )
    word_freqs = _shares(
        (words.ngram_hashes(1) % WORD_BUCKETS).astype(np.int64),
        WORD_BUCKETS,
        words.counts,
    )
    return np.hstack([np.sqrt(char_freqs), anomaly_rates, np.sqrt(word_freqs)]).astype(
        FEATURE_TYPE
    )
