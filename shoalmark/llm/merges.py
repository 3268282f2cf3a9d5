"""Vectorised byte-pair encoding (BPE) merges over batches of words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoalmark.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets


def build_byte_alphabet() -> list[str]:
    """Return the byte-level BPE character for each byte: Latin-1, with space and unprintables mapped from U+0100 up."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


class MergeTable:
    """Merge rules of a byte-level BPE model that uses an end-of-word suffix."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._inner_bytes = np.array(
            [vocabulary[byte] for byte in build_byte_alphabet()], np.int32
        )
        self._last_bytes = np.array(
            [vocabulary[byte + suffix] for byte in build_byte_alphabet()], np.int32
        )
        self._pairs = pa.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs],
            pa.int64(),
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the total number of merges if the pair has no merge rule."""
        ranks = pc.index_in(
            pa.array((left.astype(np.int64) << 32 | right).ravel()), self._pairs
        )
        return ranks.fill_null(len(self._pairs)).to_numpy().reshape(left.shape)

    def encode(self, words: pa.Array) -> pa.BinaryArray:
        """Encode non-empty words as 32-bit token ids.

        Words of equal length are processed as one matrix, longest first. Each row applies its lowest-ranked merge
        (leftmost on ties) and moves to the matrix of words one symbol shorter. A row is finished when no merge applies.
        """
        data, offsets = from_binary_array(words, np.uint8)
        lengths = np.diff(offsets)
        max_length = lengths.max(initial=1)
        rows = np.zeros(0, np.int64)
        symbols = np.zeros((0, max_length), np.int32)
        done_rows, done_symbols = [], []
        for length in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            word_bytes = data[offsets[new_rows, None] + np.arange(length)]
            unmerged = np.hstack(
                [
                    self._inner_bytes[word_bytes[:, :-1]],
                    self._last_bytes[word_bytes[:, -1:]],
                ]
            )
            rows = np.concatenate([rows, new_rows])
            symbols = np.vstack([symbols, unmerged])
            if length == 1:
                break
            ranks = self._ranks(symbols[:, :-1], symbols[:, 1:])
            merge_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(rows)), merge_pos]
            has_merge = best_rank < len(self._pairs)
            done_rows.append(rows[~has_merge])
            done_symbols.append(symbols[~has_merge])
            rows = rows[has_merge]
            symbols = symbols[has_merge]
            merge_pos = merge_pos[has_merge]
            symbols = np.where(
                np.arange(length - 1) < merge_pos[:, None],
                symbols[:, :-1],
                symbols[:, 1:],
            )
            symbols[np.arange(len(rows)), merge_pos] = self._merged[
                best_rank[has_merge]
            ]

        done_symbols.append(symbols)
        sizes = np.repeat(
            np.arange(max_length, 0, -1), [len(group) for group in done_symbols]
        )
        encoded = to_binary_array(
            np.concatenate([group.ravel() for group in done_symbols]),
            lengths_to_offsets(sizes),
        )
        return encoded.take(np.argsort(np.concatenate([*done_rows, rows])))
