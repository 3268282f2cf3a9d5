"""Detect and mask secrets: known formats, and any token that a Markov model classifies as random."""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from shoalmark.llm.markov import ALPHABET, RandomnessModel
from shoalmark.llm.texts import apply_text_udf
from shoalmark.llm.workers import CachedBroadcast

MIN_LOG_RATIO = 0.5
MASK = "[SECRET]"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "log_ratio": pa.float64(),
    }
)


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret. The pattern must be valid in both Python and RE2.

    The secret value is the last capture group, or the whole match if there are no groups. Matches are leftmost and
    non-overlapping, and are reported only if the value meets ``min_length`` and ``min_log_ratio``.
    """

    kind: str
    pattern: str
    min_length: int = 0
    min_log_ratio: float = -np.inf


# Names that secrets are commonly assigned to, matched case-insensitively (ASCII only).
_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_SECRET_KEYWORD_PATTERN = re.sub(
    "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", _SECRET_KEYWORDS
)

KNOWN_FORMAT_RULES = (
    SecretRule(
        "assign",
        rf"""({_SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
RULES = (
    *KNOWN_FORMAT_RULES,
    SecretRule("random", f"([{ALPHABET}]{{16,}})={{0,2}}", min_log_ratio=MIN_LOG_RATIO),
)


def _iter_matches(rule: SecretRule, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs for a rule. Arrow prefilters the texts so Python only scans those that match."""
    pattern = re.compile(rule.pattern)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, rule.pattern)
    ).to_pylist():
        for match in pattern.finditer(texts[row].as_py()):
            if len(match[pattern.groups]) >= rule.min_length:
                yield row, match


def _find_secrets(
    model: RandomnessModel, rules: Sequence[SecretRule], texts: pa.Array
) -> list[list[tuple[str, re.Match, float]]]:
    """Return each text's secrets as (kind, match, log ratio), sorted by start offset and then by rule order."""
    secrets_by_row = [[] for _ in range(len(texts))]
    for rule in rules:
        matches = list(_iter_matches(rule, texts))
        for (row, match), ratio in zip(
            matches, model.scores([match[match.re.groups] for _, match in matches])
        ):
            if ratio >= rule.min_log_ratio:
                secrets_by_row[row].append((rule.kind, match, ratio))
    return [
        sorted(secrets, key=lambda secret: secret[1].start())
        for secrets in secrets_by_row
    ]


def _find_secret_spans(
    model: CachedBroadcast[RandomnessModel],
    rules: Sequence[SecretRule],
    texts: pa.Array,
) -> pa.Array:
    secrets_by_row = _find_secrets(model.value, rules, texts)
    return pa.array(
        [
            [(kind, *match.span(), ratio) for kind, match, ratio in row]
            for row in secrets_by_row
        ],
        pa.list_(_SPAN_TYPE),
    )


def _mask_texts(
    model: CachedBroadcast[RandomnessModel],
    rules: Sequence[SecretRule],
    mask: str,
    texts: pa.Array,
) -> pa.Array:
    """Return each text with its secret values masked, or null if it contains no secrets."""
    results = []
    for text, secrets in zip(texts, _find_secrets(model.value, rules, texts)):
        text = text.as_py() if secrets else ""
        segments = []
        cursor = 0
        for start, end in sorted(
            (match.start(match.re.groups), match.end()) for _, match, _ in secrets
        ):
            if start > cursor or not segments:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        results.append(mask.join([*segments, text[cursor:]]) if secrets else None)
    return pa.array(results, pa.string())


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_col: str = "text",
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``, ``log_ratio``), sorted by start and then by rule order.

    Offsets are zero-based, measured in code points, and end-exclusive. Spans of different kinds may overlap. Null or
    empty text produces an empty array.
    """
    find_spans = partial(
        _find_secret_spans, CachedBroadcast(docs.sparkSession, model), rules
    )
    result_type = (
        "array<struct<kind: string, start: bigint, end: bigint, log_ratio: double>>"
    )
    return docs.withColumn("secrets", apply_text_udf(find_spans, result_type, text_col))


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_col: str = "text",
    rules: Sequence[SecretRule] = RULES,
    mask: str = MASK,
    length: str | None = None,
) -> DataFrame:
    """Replace each secret value with ``mask``, merging overlaps. Nulls and texts without secrets are unchanged.

    If ``length`` names an existing column, it is updated to the length in code points of each masked text.
    """
    masked = apply_text_udf(
        partial(_mask_texts, CachedBroadcast(docs.sparkSession, model), rules, mask),
        "string",
        text_col,
    )
    updates = {text_col: masked} | (
        {length: F.length(masked)} if length in docs.columns else {}
    )
    return docs.withColumns(
        {name: coalesce(value, name) for name, value in updates.items()}
    )
