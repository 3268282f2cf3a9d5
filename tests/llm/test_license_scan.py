"""Tests for license scanning: name matching against reference SQL, and fuzzy matching of edited notices."""

import re

import pytest
from pyspark.sql.functions import lit, size

from shoalmark.llm.license_scan import WORD_PATTERN, scan_licenses
from shoalmark.llm.license_templates import NOTICES, Template
from shoalmark.llm.queries import license_labels
from shoalmark.llm.queries_sql import LICENSE_NAMES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    documents,
    prose,
    write_corpus,
)
from tests.support import physical_plan, rows

MIT = next(notice.text for notice in NOTICES if notice.label == "mit")
LICENSE_MENTIONS = [
    "MIT license",
    "cc-by CC BY cc_by by cc",
    "The GNU\nGeneral  Public-License; the Apache License.",
    "gnu general license, general public license, gnu general lesser public license, mit the license",
    "MİT license, émit license, mit licenses, mit\xa0license",
    f"{prose(0, 30_000)} Apache License",
]


def get_inexact_match_labels(spark, texts, **options) -> list[list[str]]:
    results = scan_licenses(documents(spark, texts), **options).collect()
    return [
        [match.label for match in row.matches if not match.exact]
        for row in sorted(results)
    ]


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS + LICENSE_MENTIONS], ids=["empty", "odd"]
)
def test_license_names_match_sql(spark, tmp_path, texts):
    data_dir = write_corpus(tmp_path, texts)
    assert_columns_match_sql(license_labels(spark, data_dir), LICENSE_NAMES, data_dir)


def test_sample_matches_sql_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    result_df = license_labels(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    assert physical_plan(result_df).count("Exchange hashpartitioning") == 1
    assert_columns_match_sql(result_df, LICENSE_NAMES, sample_dir)


def test_each_notice_matches_only_its_own_label(spark):
    texts = [f"{prose(1)} {notice.text.upper()} {prose(2)}" for notice in NOTICES]
    assert get_inexact_match_labels(spark, texts) == [
        [notice.label] for notice in NOTICES
    ]


def test_fuzzy_matching_tolerates_small_edits_but_rejects_fragments(spark):
    words = MIT.split()
    edited = " ".join(
        [
            *words[:12],
            "kindly",
            *words[12:30],
            *words[32:45],
            "and",
            "more",
            *words[45:],
        ]
    )
    reordered = " ".join(
        words[i] for i in sorted(range(len(words)), key=lambda i: i ^ 4)
    )
    texts = [edited, f"{edited} {MIT}", " ".join(words[:25]), reordered, prose(3)]
    assert get_inexact_match_labels(spark, texts) == [
        ["mit"],
        ["mit", "mit"],
        [],
        [],
        [],
    ]
    assert get_inexact_match_labels(spark, [edited], max_drift=0) == [[]]


def test_match_includes_span_and_score(spark):
    template = Template("own", "one two three four five six seven eight nine")
    docs_df = documents(spark, ["x one two three four AND five six seven eight nine"])
    (row,) = scan_licenses(docs_df, [template]).collect()
    assert row.matches == [(1, 10, "own", False, 0.9)]


def test_preserves_rows_with_duplicates_null_ids_and_column_name_collisions(spark):
    docs_df = documents(
        spark, ["CC BY", "CC BY", "no licence", None], ids=[1, 1, 1, None]
    ).withColumn("words", lit(0))
    result_df = scan_licenses(docs_df).select("doc_id", "n_words", size("matches"))
    assert rows(result_df) == [(1, 2, 0), (1, 2, 1), (1, 2, 1), (None, 0, 0)]


def test_tokenizes_without_regex_and_filters_before_hashing_ngrams(spark, tmp_path):
    plan = physical_plan(
        license_labels(spark, write_corpus(tmp_path, LICENSE_MENTIONS[:2]))
    )
    assert "regexp_extract_all" not in plan
    assert re.search(
        r"Generate posexplode\(array\(xxhash64.*Filter [^\n]* INSET .*FileScan",
        plan,
        re.S,
    )


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    characters = [*map(chr, range(256)), *"\u0130\u212a\u2028\u3000\ufffd🐢"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{char}O{char}{char}K O{char}" for char in characters),
    ]
    results = sorted(
        scan_licenses(
            documents(spark, texts), [Template("ok", "ok"), Template("oé", "Oé")]
        ).collect()
    )
    for text, row in zip(texts, results, strict=True):
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        assert row.n_words == len(words)
        expected = [
            (position, word)
            for position, word in enumerate(words)
            if word in ("ok", "oé")
        ]
        assert [(match.first_word, match.label) for match in row.matches] == expected


@pytest.mark.parametrize(("k", "shortest"), [(1, 2), (3, 1), (3, 2), (3, 4), (6, 4)])
def test_templates_of_any_length_match_at_text_boundaries(spark, k, shortest):
    short = " ".join("abcd"[:shortest])
    long = "one two three four five"
    templates = [
        Template("short", short, exact=True),
        Template("long", long, exact=True),
    ]
    result_df = scan_licenses(
        documents(spark, [f"{short} {long}", f"{long}, {short}"]), templates, k=k
    )
    assert [
        [match[:3] for match in row.matches] for row in sorted(result_df.collect())
    ] == [
        [(0, shortest - 1, "short"), (shortest, shortest + 4, "long")],
        [(0, 4, "long"), (5, shortest + 4, "short")],
    ]
