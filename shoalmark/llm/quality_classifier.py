"""A quality classifier trained on trusted documents and unlabelled text, with no negative labels (PU learning).

All distinct unlabelled texts are hash-partitioned into shards of bounded size. Each shard runs gradient descent from
the current weights, and the results are averaged (iterative parameter mixing; McDonald, Hall and Mann, 2010). A ranking
model is trained first to estimate the class prior, which is then used to minimise the non-negative PU risk.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shoalmark.functions.columns import ColumnOrName
from shoalmark.llm import pu_risk
from shoalmark.llm.arrays import to_binary_array, from_binary_array
from shoalmark.llm.quality_features import (
    FEATURE_TYPE,
    N_FEATURES,
    N_STATISTICS,
    WORD_BUCKETS,
    extract_quality_features,
)
from shoalmark.llm.texts import null_to_empty, apply_text_udf
from shoalmark.llm.workers import CachedBroadcast
from shoalmark.operators.joins import repartition_across_cores
from shoalmark.sources.scratch import materialize, scratch_scope

MIN_SCORE = 0.3
MAX_POSITIVES = 20_000
SHARD_ROWS = 8_192
AVERAGING_PASSES = 2
SCORE_BINS = 1_000
# L2 penalties, divided by the number of positives. The many word weights are regularised much more strongly.
STYLE_PENALTY = 0.003
WORD_PENALTY = 20.0


@dataclass(frozen=True)
class QualityModel:
    """A linear model over centred features, with its bias as the last weight, and the class prior it assumes."""

    centre: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix by centring the features and appending a bias column."""
        return np.column_stack([features - self.centre, np.ones(len(features))])

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Score each feature row. A score does not depend on the other rows in the batch."""
        return pu_risk.sigmoid((self.inputs(features) * self.weights).sum(axis=1))

    def score(self, text_col: ColumnOrName = "text") -> Column:
        """Score each full text from 0 to 1 by similarity to the trusted texts. Nulls are scored as empty strings."""
        return apply_text_udf(
            lambda texts: pa.array(self.chances(extract_quality_features(texts))),
            "double",
            text_col,
        )


def _extract_distinct_features(docs: DataFrame, text_col: str) -> DataFrame:
    """Return one feature row per distinct text, so that duplicates bias neither the prior nor the risk."""

    def encode_features(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            extract_quality_features(texts).ravel(),
            np.arange(len(texts) + 1) * N_FEATURES,
        )

    rows = docs.select(
        xxhash64(null_to_empty(text_col)).alias("lot"),
        apply_text_udf(encode_features, "binary", text_col).alias("features"),
    )
    return rows.distinct()


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return from_binary_array(features, FEATURE_TYPE)[0].reshape(-1, N_FEATURES)


def _pack_shard(rows: pa.Table) -> pa.Table:
    features = _to_feature_matrix(rows.sort_by("lot")["features"].combine_chunks())
    return pa.table({"shard": rows["shard"][:1], "features": [features.tobytes()]})


def _sum_over_shards(
    shards: DataFrame, shard_fn: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the vectors that ``shard_fn`` returns for each shard. Decimals make the sum order-independent."""

    def compute_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shard_id in enumerate(batch["shard"].to_pylist()):
                values = shard_fn(
                    shard_id, _to_feature_matrix(batch["features"][row : row + 1])
                )
                yield pa.record_batch(
                    {"place": np.arange(len(values)), "value": values.astype(float)}
                )

    by_position = shards.mapInArrow(
        compute_vectors, "place bigint, value double"
    ).groupBy("place")
    totals = by_position.agg(F.sum(col("value").cast("decimal(28,9)"))).collect()
    return np.array([total for _, total in sorted(totals)], float)


def _train_and_average(
    model: QualityModel,
    gradient_fn: pu_risk.GradientFn,
    positives: np.ndarray,
    shards: DataFrame,
) -> QualityModel:
    """Run one parameter mixing pass: train on every shard, then average the results weighted by shard size."""
    penalties = np.repeat(
        [STYLE_PENALTY, WORD_PENALTY, 0], [N_STATISTICS, WORD_BUCKETS, 1]
    ) / len(positives)
    broadcast_positives = CachedBroadcast(shards.sparkSession, positives)

    def train_shard(shard_id: int, unlabelled: np.ndarray) -> np.ndarray:
        inputs = model.inputs(broadcast_positives.value), model.inputs(unlabelled)
        return len(unlabelled) * np.append(
            pu_risk.minimize_risk(
                gradient_fn, model.weights, penalties, *inputs, seed=shard_id
            ),
            1,
        )

    totals = _sum_over_shards(shards, train_shard)
    return replace(model, weights=totals[:-1] / totals[-1])


def _score_histogram(model: QualityModel, features: np.ndarray) -> np.ndarray:
    return np.histogram(model.chances(features), SCORE_BINS, (0, 1))[0]


def fit_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    text_col: str = "text",
    prior: float | None = None,
    max_positives: int = MAX_POSITIVES,
    shard_rows: int = SHARD_ROWS,
) -> QualityModel:
    """Fit a model on trusted texts and an unlabelled corpus of mixed quality. Only ``text_col`` is used.

    The ``max_positives`` distinct trusted texts with the lowest hashes are sampled and broadcast to every shard.
    ``prior`` is the fraction of good texts in the corpus and is estimated if omitted. If either input is empty, the
    returned model scores every text 0.5. The model is independent of the input partitioning.
    """
    sample = (
        _extract_distinct_features(positives, text_col)
        .orderBy("lot")
        .limit(max_positives)
        .toArrow()
    )
    n_unlabelled = unlabelled.count()
    if not len(sample) or not n_unlabelled:
        return QualityModel(np.zeros(N_FEATURES), np.zeros(N_FEATURES + 1), 0.5)

    trusted = _to_feature_matrix(sample["features"].combine_chunks())
    with scratch_scope():
        rows = _extract_distinct_features(unlabelled, text_col).withColumn(
            "shard", pmod("lot", lit(-(-n_unlabelled // shard_rows)))
        )
        shards = materialize(
            repartition_across_cores(rows, "shard")
            .groupBy("shard")
            .applyInArrow(_pack_shard, "shard long, features binary")
        )
        model = QualityModel(
            trusted.mean(axis=0, dtype=float), np.zeros(N_FEATURES + 1), 0.5
        )
        # Hold out half of the positives for estimating the prior, as scores on the training half are optimistic.
        ranker = _train_and_average(
            model, pu_risk.ranking_slopes, trusted[: (len(trusted) + 1) // 2], shards
        )
        if prior is None:
            unlabelled_counts = _sum_over_shards(
                shards, lambda _, features: _score_histogram(ranker, features)
            )
            prior = pu_risk.estimate_prior(
                _score_histogram(ranker, trusted[len(trusted) // 2 :]),
                unlabelled_counts,
            )
        model = replace(ranker, prior=prior)
        for _ in range(AVERAGING_PASSES):
            model = _train_and_average(
                model, partial(pu_risk.non_negative_slopes, prior), trusted, shards
            )
    return model
