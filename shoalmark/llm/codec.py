"""A BPE tokenizer as tasks use it: where its rules allow, each distinct word of a slice of texts is encoded once."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoalmark.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets
from shoalmark.llm.merges import MergeTable, build_byte_alphabet
from shoalmark.llm.words import Words

WORD_BPE = "word_bpe_49k.json"
MAX_PLAIN_BYTES = 28
# The more text is encoded at once, the more of its words repeat.
ENCODING_SLICE_BYTES = 6 << 20

# The normaliser and split pattern of word-level BPE vocabularies. Under them no token reaches across white space.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN = r"<\|\w+\|>"
# Latin-1 letters, and ASCII punctuation but for "'" and "<". Such a word is in normal form, holds no contraction or
# special token, and splits exactly where letters and punctuation meet.
_PLAIN_WORD = r"^[!-&(-/:;=-~À-ÖØ-öø-ÿ]*$"


class Codec:
    """Encodes exactly as the ``tokenizers`` library does without special tokens added, truncation or padding."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        added = settings["added_tokens"]
        if model["type"] != "BPE" or model.get("dropout"):
            raise ValueError("The tokenizer must be a BPE model without dropout")
        self._definition = definition
        self.n_ids = 1 + max(
            [*model["vocab"].values(), *(token["id"] for token in added)]
        )
        self.longest_added_token = max(
            (len(token["content"].encode()) for token in added), default=0
        )
        self.has_decoder = settings["decoder"] is not None
        self.encodes_word_by_word = (
            settings["normalizer"]
            == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
            and settings["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
            and all(re.fullmatch(_SPECIAL_TOKEN, token["content"]) for token in added)
            and not (model["continuing_subword_prefix"] or model.get("ignore_merges"))
            and bool(suffix := model["end_of_word_suffix"])
            and all(
                byte in model["vocab"] and byte + suffix in model["vocab"]
                for byte in build_byte_alphabet()
            )
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Codec":
        """Read a tokenizer file, by default the word-level one in ``$TOKENIZER_DIR``. Executors need no copy of it."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], WORD_BPE)).read_text(
                encoding="utf-8"
            )
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's tokenizer."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_text(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many texts laid end to end, and the offsets of each text's."""
        if not self.encodes_word_by_word:
            encoded = [self.encode_text(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        words = Words.split(texts)
        ids, word_offsets = from_binary_array(
            self._encode_words(words.vocabulary).take(words.ids), np.int32
        )
        return ids, word_offsets[words.offsets]

    @cached_property
    def _merges(self) -> MergeTable:
        return MergeTable(json.loads(self._definition)["model"])

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Each word's ids. Plain words are merged in bulk; the few others go through the library one by one."""
        is_short = pc.less_equal(pc.binary_length(words), MAX_PLAIN_BYTES)
        is_plain = pc.and_(is_short, pc.match_substring_regex(words, _PLAIN_WORD))
        pieces = Words.split_off_punctuation(
            pc.utf8_lower(pc.if_else(is_plain, words, ""))
        )
        ids, offsets = from_binary_array(
            self._merges.encode(pieces.vocabulary).take(pieces.ids), np.int32
        )
        others = [
            self.encode_text(word).tobytes()
            for word in words.filter(pc.invert(is_plain)).to_pylist()
        ]
        plain = to_binary_array(ids, offsets[pieces.offsets])
        return pc.replace_with_mask(
            plain, pc.invert(is_plain), pa.array(others, pa.binary())
        )
