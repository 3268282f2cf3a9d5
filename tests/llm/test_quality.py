"""Tests for the quality classifier and quality rules, using held-out labels, synthetic junk text and reference SQL."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from shoalmark.llm import pu_risk
from shoalmark.llm.quality_classifier import fit_quality_model
from shoalmark.llm.quality_rules import (
    apply_quality_rules,
    count_ngrams,
    fit_log_ratios,
)
from shoalmark.llm.queries import quality_scores, quality_verdicts
from shoalmark.llm.queries_sql import TEXT_QUALITY_METRICS
from shoalmark.llm.tables import read_table, get_trusted_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    documents,
    junk,
    prose,
    write_corpus,
)
from tests.support import physical_plan, rows

REPETITIVE_TEXTS = [
    "a a a a a a",
    "a b c d e x a b c d e",
    "one\n \n \none\none \none",
    "a b c d e\n" * 3 + "#*$%&|<> !?",
]


def test_non_negative_risk_gradients_match_finite_differences():
    def negative_risk(prior, margins):
        return (
            pu_risk.sigmoid(margins[5:]).mean()
            - prior * pu_risk.sigmoid(margins[:5]).mean()
        )

    def objective(prior, margins):
        risk = negative_risk(prior, margins)
        return (
            prior * pu_risk.sigmoid(-margins[:5]).mean() + risk if risk >= 0 else -risk
        )

    margins = np.linspace(2, -2, 12)
    steps = 1e-6 * np.eye(12)
    assert negative_risk(0.1, margins) > 0 > negative_risk(0.9, margins)
    for prior in (0.1, 0.9):
        numeric_grad = [
            (objective(prior, margins + step) - objective(prior, margins - step)) / 2e-6
            for step in steps
        ]
        assert np.concatenate(
            pu_risk.non_negative_slopes(prior, margins[:5], margins[5:])
        ) == pytest.approx(numeric_grad)


def test_pu_learning_recovers_prior_and_labels_regardless_of_partitioning(spark):
    trusted_df = documents(spark, [prose(f"trusted {i}") for i in range(600)])
    web_df = documents(
        spark, [*map(prose, range(900)), *map(junk, range(600)), *[junk(0)] * 1000]
    )
    model = fit_quality_model(trusted_df, web_df, shard_rows=900)
    assert model.prior == pytest.approx(0.6, abs=0.08)

    unseen_df = documents(
        spark, [*map(prose, range(5000, 5100)), *map(junk, range(5000, 5100))]
    )
    assert [
        score >= 0.3 for _, score in rows(unseen_df.select("doc_id", model.score()))
    ] == [True] * 100 + [False] * 100
    refit_model = fit_quality_model(
        trusted_df.repartition(3), web_df.repartition(5), shard_rows=900
    )
    assert refit_model.weights.tolist() == model.weights.tolist()

    edge_case_df = documents(spark, [*EDGE_CASE_TEXTS, prose(0, 300_000)])
    scores = [score for _, score in rows(edge_case_df.select("doc_id", model.score()))]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    predictions = (
        quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean([row.predicted == row.quality for row in predictions if row.held_out])
        >= 0.97
    )


def test_trusted_documents_exclude_held_out_null_and_negative_labels(spark, tmp_path):
    labels = {doc_id: [1, 0, None][doc_id % 3] for doc_id in range(60)}
    data_dir = write_corpus(tmp_path, ["text"] * 60, labels)
    expected = [
        (doc_id,)
        for doc_id in labels
        if labels[doc_id] and zlib.crc32(str(doc_id).encode()) % 5
    ]
    assert (
        rows(
            get_trusted_documents(read_table(spark, data_dir, "documents"), data_dir),
            "doc_id",
        )
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None, "text"]])
def test_score_defaults_to_one_half_without_labels(spark, tmp_path, texts):
    assert rows(
        quality_scores(spark, write_corpus(tmp_path, texts)), "score", "predicted"
    ) == [(0.5, 1)] * len(texts)


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, *REPETITIVE_TEXTS, junk(3), prose(0, 40_000)]],
    ids=["empty", "odd"],
)
def test_quality_metrics_match_sql(spark, tmp_path, texts):
    data_dir = write_corpus(tmp_path, texts)
    assert_columns_match_sql(
        quality_verdicts(spark, data_dir), TEXT_QUALITY_METRICS, data_dir
    )


def test_rules_keep_good_documents_and_drop_junk_that_passes_base_checks(
    spark, sample_dir
):
    verdicts_df = quality_verdicts(spark, sample_dir)
    assert physical_plan(verdicts_df).count("compute_in_slices") == 1
    assert_columns_match_sql(verdicts_df, TEXT_QUALITY_METRICS, sample_dir)
    passed_df = verdicts_df.filter(~col("base_failed")).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        passed_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] <= 0.05 and keep_rates[1] == 1


def test_log_ratio_matches_manual_calculation(spark):
    target_df = documents(spark, ["a b"])
    raw_df = documents(spark, ["a b", "c!", "c!", None], ids=[1, 2, 2, None])
    assert sorted(filter(None, count_ngrams(raw_df))) == [1, 1, 1, 2, 2, 2]
    result_df = apply_quality_rules(
        raw_df.withColumn("kept", lit("clash")),
        fit_log_ratios(target_df, raw_df),
        "text",
        0,
        1,
    )
    in_domain_ratio = pytest.approx(np.log(2 / (1 + 1 / 3)))
    out_of_domain_ratio = pytest.approx(np.log(1 / (1 + 2 / 3)))
    assert rows(result_df, "doc_id", "kept", "log_ratio") == [
        (1, True, in_domain_ratio),
        (2, False, out_of_domain_ratio),
        (2, False, out_of_domain_ratio),
        (None, False, 0),
    ]
