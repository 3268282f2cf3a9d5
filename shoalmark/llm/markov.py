"""Character-level Markov models that distinguish random strings from ordinary identifiers."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from shoalmark.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from shoalmark.llm.words import build_byte_class_table

ALPHABET = string.ascii_letters + string.digits + "+/_-"
ORDER = 2
BACKOFF_COUNT = 20.0
SHAPE_WEIGHT = 0.4

# Symbol 0 represents both start-of-string padding and any character outside the alphabet.
_SYMBOL_OF_BYTE = build_byte_class_table(*ALPHABET)
_SHAPE = (len(ALPHABET) + 1,) * (ORDER + 1)
_CASE_OF_BYTE = build_byte_class_table(
    string.ascii_lowercase, string.ascii_uppercase, string.digits
)
_CASE_OF_SYMBOL = _CASE_OF_BYTE[list(f" {ALPHABET}".encode())]
_START_PADDING = " " * ORDER


def _compute_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return the log probability of each symbol given each context. Rare contexts back off to the next shorter one.

    The result is interpolated with a character-class model (lowercase, uppercase, digits and punctuation), so that a
    word from a language missing from the samples is not classified as random based on its letters alone.
    """
    probs = np.full(_SHAPE[-1], 1 / _SHAPE[-1])
    for context_length in range(ORDER + 1):
        ngram_counts = counts.sum(axis=tuple(range(ORDER - context_length)))
        probs = (ngram_counts + BACKOFF_COUNT * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + BACKOFF_COUNT
        )
    same_class = (_CASE_OF_SYMBOL[:, None] == _CASE_OF_SYMBOL).astype(float)
    class_counts = (
        same_class @ counts.sum(axis=tuple(range(ORDER - 1))) @ same_class + 1
    ) / same_class.sum(axis=0)
    return np.log(
        (1 - SHAPE_WEIGHT) * probs
        + SHAPE_WEIGHT * class_counts / class_counts.sum(axis=1, keepdims=True)
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Holds the log-likelihood ratio of each transition in random strings versus ordinary identifiers."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit the model by counting transitions in (``sample``, ``is_random``) rows, ignoring rows where either is null.

        The model size is bounded by the alphabet. Unless both classes have samples, every string scores 0.
        """
        padded = concat(
            lit(_START_PADDING), regexp_replace("sample", f"[^{ALPHABET}]", " ")
        )
        transition = explode(regexp_extract_all(padded, lit(f"(?=(.{{{ORDER + 1}}}))")))
        transitions = samples.dropna(subset="is_random").select(
            "is_random", transition.alias("transition")
        )
        totals = transitions.groupBy("is_random", "transition").count().toArrow()

        symbols = _SYMBOL_OF_BYTE[
            from_binary_array(totals["transition"].combine_chunks(), np.uint8)[0]
        ]
        counts = np.zeros((2, *_SHAPE))
        counts[
            totals["is_random"].to_numpy().astype(int),
            *symbols.reshape(-1, ORDER + 1).T,
        ] = totals["count"]
        if not (counts[0].any() and counts[1].any()):
            return cls(np.zeros(_SHAPE, np.float32))
        return cls(
            (_compute_log_probs(counts[1]) - _compute_log_probs(counts[0])).astype(
                np.float32
            )
        )

    def scores(self, strings: list[str]) -> np.ndarray:
        """Return the log-likelihood ratio of each string, in nats per character. Positive scores suggest randomness."""
        lengths = np.array([len(text) for text in strings], np.int64)
        padded = "".join(_START_PADDING + text for text in strings).encode(
            "ascii", "replace"
        )
        symbols = _SYMBOL_OF_BYTE[np.frombuffer(padded, np.uint8)]
        starts = concat_ranges(lengths_to_offsets(lengths + ORDER)[:-1], lengths)
        ratios = self.log_ratios[
            tuple(symbols[starts + offset] for offset in range(ORDER + 1))
        ]
        return np.bincount(
            lengths_to_segment_ids(lengths), ratios, minlength=len(strings)
        ) / np.maximum(lengths, 1)
