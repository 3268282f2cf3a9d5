"""Tokenise a batch of texts into words and word n-grams, stored as flat arrays."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoalmark.llm.arrays import (
    to_binary_array,
    dense_ids,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


def build_byte_class_table(*char_classes: str) -> np.ndarray:
    """Build a lookup table from each byte to the 1-based ID of its ASCII character class, or 0 if it has none."""
    table = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(char_classes, 1):
        table[list(characters.encode())] = class_id
    return table


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, as ``ids`` into a ``vocabulary``, with per-text word ``counts``."""

    ids: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, tokens: pa.ListArray) -> "Words":
        """Build from one list of tokens per text, dropping empty tokens."""
        flat = tokens.flatten()
        non_empty = pc.binary_length(flat).to_numpy() > 0
        encoded = flat.dictionary_encode()
        counts = np.diff(
            lengths_to_offsets(non_empty)[
                lengths_to_offsets(tokens.value_lengths().to_numpy())
            ]
        )
        return cls(
            encoded.indices.to_numpy()[non_empty].astype(np.int64),
            encoded.dictionary,
            counts,
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace (space and U+0009 to U+000D)."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @classmethod
    def split_off_punctuation(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace, treating each run of ASCII punctuation as a separate word."""
        data, offsets = from_binary_array(texts, np.uint8)
        byte_classes = build_byte_class_table(string.whitespace, string.punctuation)[
            data
        ]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = byte_classes[boundaries[:-1]] != 1
        encoded = to_binary_array(data, boundaries).filter(is_word).dictionary_encode()
        counts = np.diff(np.searchsorted(boundaries[:-1][is_word], offsets))
        return cls(
            encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, counts
        )

    def padded_to(self, n: int) -> "Words":
        """Pad texts shorter than ``n`` words with a blank token, so that each has one n-gram."""
        pad_counts = np.maximum(n - self.counts, 0)
        ids = np.insert(
            self.ids, np.repeat(self.offsets[1:], pad_counts), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([" "], self.vocabulary.type)]
        )
        return type(self)(ids, vocabulary, self.counts + pad_counts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in ``ids``, followed by the end offset of the last text."""
        return lengths_to_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans within each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def ngram_counts(self, n: int) -> np.ndarray:
        """Return the number of n-grams in each text."""
        return np.maximum(self.counts - n + 1, 0)

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the start index of every n-gram that does not cross a text boundary."""
        return concat_ranges(self.offsets[:-1], self.ngram_counts(n))

    def ngram_ids(self, n: int) -> np.ndarray:
        """Return an ID for every n-gram. Two n-grams share an ID only if their words are equal."""
        starts = self.ngram_starts(n)
        ids = self.ids[starts]
        for shift in range(1, n):
            ids = dense_ids(ids * len(self.vocabulary) + self.ids[starts + shift])
        return ids

    def ngram_hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of every n-gram that is stable across processes."""
        hashes = self._word_hashes
        for shift in range(1, n):
            hashes = mix64(hashes[:-1]) + self._word_hashes[shift:]
        return hashes[self.ngram_starts(n)]

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]

    def repeated_ngram_starts(self, n: int) -> np.ndarray:
        """Return the start index of every n-gram that repeats within its text, using exact matching, not hashes.

        An n-gram can only repeat if its prefix does, so extending candidates one word at a time prunes them quickly.
        """
        starts = self.ngram_starts(n)
        prefixes = self.owners[starts]
        for shift in range(n):
            prefixes = dense_ids(
                prefixes * len(self.vocabulary) + self.ids[starts + shift]
            )
            is_repeated = np.bincount(prefixes)[prefixes] > 1
            starts = starts[is_repeated]
            prefixes = prefixes[is_repeated]
        return starts

    def words_in_repeats(self, n: int) -> np.ndarray:
        """Count the words in each text that are covered by an n-gram repeated within that text."""
        starts = self.repeated_ngram_starts(n)
        covered = np.zeros(len(self.ids), bool)
        for shift in range(n):
            covered[starts + shift] = True
        return self.sum_per_text(covered)

    def is_first_in_text(self) -> np.ndarray:
        """Flag the first occurrence of each distinct word within its text."""
        text_word_ids = dense_ids(self.owners * len(self.vocabulary) + self.ids)
        return np.diff(np.maximum.accumulate(text_word_ids), prepend=-1) > 0


def count_repeated_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = Words.of(pc.split_pattern(texts, "\n"))
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    return lines.sum_per_text(non_blank[lines.ids] & ~lines.is_first_in_text())
