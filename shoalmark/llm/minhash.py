"""MinHash signatures and LSH banding for word n-gram sets (Broder, 1997; Indyk and Motwani, 1998)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoalmark.llm.arrays import mix64, lengths_to_offsets
from shoalmark.llm.words import Words


class Banding(NamedTuple):
    """LSH parameters. Two texts are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that reaches ``recall`` at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def shingle_words(texts: pa.Array, n: int) -> Words:
    """Lowercase and split on whitespace. Texts under ``n`` words, including empty ones, are padded to one n-gram."""
    return Words.of(pc.utf8_split_whitespace(pc.utf8_lower(texts))).padded_to(n)


def band_hashes(words: Words, n: int, banding: Banding) -> np.ndarray:
    """Return a (texts, bands) matrix of LSH hashes. Each band has its own seed, so all can share one column."""
    ngram_hashes = (words.ngram_hashes(n) >> np.uint64(32)).astype(np.uint32)
    starts = lengths_to_offsets(words.ngram_counts(n))[:-1]
    # Multiplying by an odd number permutes the 32-bit hashes.
    multipliers = (
        mix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.column_stack(
        [
            np.minimum.reduceat(ngram_hashes * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    hashes = mix64(np.arange(1, banding.bands + 1, dtype=np.uint64))
    for row in range(banding.rows):
        hashes = mix64(hashes + signatures[:, row :: banding.rows])
    return hashes.view(np.int64)


def ngram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (n-gram id, text index) pairs as two arrays. The ids are exact, not hashes."""
    n_texts = len(words.counts)
    pair_keys = np.sort(
        words.ngram_ids(n) * n_texts + words.owners[words.ngram_starts(n)]
    )
    return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_texts)


def jaccard_matrix(
    words: Words, n: int, left: np.ndarray, right: np.ndarray, block_size: int = 4096
) -> np.ndarray:
    """Compute the exact Jaccard similarity between the full n-gram sets of every left and right text.

    Intersection sizes are products of incidence matrices, computed ``block_size`` n-grams at a time over only the
    n-grams that occur in at least two texts.
    """
    n_texts = len(words.counts)
    ngram_ids, text_ids = ngram_sets(words, n)
    set_sizes = np.bincount(text_ids, minlength=n_texts)
    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    columns = np.cumsum(np.diff(ngram_ids[is_shared], prepend=-1) > 0) - 1
    text_ids = text_ids[is_shared]

    intersections = np.zeros((len(left), len(right)))
    for start in range(0, columns.max(initial=-1) + 1, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        incidence = np.zeros((n_texts, columns[block][-1] - start + 1), np.float32)
        incidence[text_ids[block], columns[block] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
