"""Tests for secret scanning. All keys and passwords in this file are fake."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from shoalmark.llm.markov import ALPHABET, BACKOFF_COUNT, SHAPE_WEIGHT, RandomnessModel
from shoalmark.llm.queries import secret_spans
from shoalmark.llm.secret_samples import build_labelled_samples
from shoalmark.llm.secret_scan import MIN_LOG_RATIO, mask_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, write_corpus

SECRET_KEYWORDS = ["token", "PassWord", "API_key", "\u017fecret", "to\u212aen"]
FRAGMENTS = [
    *SECRET_KEYWORDS,
    " = ",
    ":",
    '"',
    " ",
    "🐢",
    "AKIA",
    "Q7Z2M4X",
    "0a1b2c3d",
    "x.",
]
IDENTIFIERS = """
    getUserAccountBalance internationalization MAX_CONNECTION_RETRIES src/main/resources/logging annual-report-2024-03
    convertToUpperCaseString number_of_training_steps Donaudampfschifffahrt 20240301120000123 AbstractSingletonProxyBean
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        build_labelled_samples(documents(spark, list(map(prose, range(1500)))))
    )


def find_known_secret_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *match.span())
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 12
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 18
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 16
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_secret_patterns_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=400)) for _ in range(300)),
        "🐢 " * 10**5 + "ab" * 8,
    ]
    results = sorted(secret_spans(spark, write_corpus(tmp_path, texts)).collect())
    for text, row in zip(texts, results, strict=True):
        spans = find_known_secret_spans(text or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == serialized_spans
    assert all(sum(row[column] for row in results) > 0 for column in (1, 2, 3))


def test_model_distinguishes_unseen_random_keys_from_identifiers(model):
    rng = random.Random(1)
    for letters in (string.ascii_letters + "+/", string.ascii_uppercase, "abcdef"):
        keys = ["".join(rng.choices(letters + string.digits, k=32)) for _ in range(300)]
        assert (model.scores(keys) >= MIN_LOG_RATIO).mean() >= 0.97
    assert model.scores(IDENTIFIERS).max() < MIN_LOG_RATIO


def test_single_character_log_ratio_matches_manual_calculation(spark):
    samples_df = spark.createDataFrame(
        [("a", True), ("b", False), (None, True), ("a", None)], ["sample", "is_random"]
    )
    p_seen = p_unseen = 1 / (len(ALPHABET) + 1)
    for _ in range(3):
        p_seen = (1 + BACKOFF_COUNT * p_seen) / (1 + BACKOFF_COUNT)
        p_unseen = BACKOFF_COUNT * p_unseen / (1 + BACKOFF_COUNT)
    # In both shape Markov chains, lowercase is observed once; add-one smoothing over the four shapes gives 2/5.
    shape_term = SHAPE_WEIGHT * 2 / 5 / 26
    log_ratio = math.log(
        ((1 - SHAPE_WEIGHT) * p_seen + shape_term)
        / ((1 - SHAPE_WEIGHT) * p_unseen + shape_term)
    )
    assert RandomnessModel.fit(samples_df).scores(["a", "b", ""]) == pytest.approx(
        [log_ratio, -log_ratio, 0]
    )


def test_detects_and_masks_key_with_no_known_pattern(spark, model):
    texts = [
        "é use xQ9fZk2LwP7vJh4TnB8yRc5M now",
        f'token = "{"3fa9" * 10}" and AKIAQ7Z2M4XQ7Z2M4X',
        prose(0),
        None,
    ]
    docs_df = documents(spark, texts * 2, ids=[0, 1, 2, None] * 2).withColumn(
        "secrets", lit("clash")
    )
    assert [span[:3] for span in scan_secrets(docs_df, model).first().secrets] == [
        ("random", 6, 30)
    ]
    expected_texts = [
        "é use [SECRET] now",
        'token = "[SECRET]" and [SECRET]',
        prose(0),
        None,
    ] * 2
    results = mask_secrets(docs_df, model, length="n_chars").collect()
    assert [(row.text, row.n_chars) for row in results] == [
        (text, text and len(text)) for text in expected_texts
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert secret_spans(spark, write_corpus(tmp_path, [])).collect() == []
