"""Random forest classifiers that predict a sighting's life stage and species."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    lit,
    lower,
    map_from_arrays,
    trim,
    when,
)

from shoalmark.learning.features import (
    FIRST_TEST_YEAR,
    fit_target_encoding,
    data_split,
    build_context_features,
)
from shoalmark.operators.joins import join_null_safe
from shoalmark.sources.scratch import materialize
from shoalmark.sources.taxa import species_keys

LIFE_STAGES = ["hatchling", "juvenile", "subadult", "adult"]
FOREST_SETTINGS = {
    "numTrees": 16,
    "maxDepth": 8,
    "maxBins": 64,
    "featureSubsetStrategy": "0.5",
    "seed": 0,
}

_MIN_PARTITIONS = 8
_EXAMPLES_PER_PARTITION = 100_000


def _aggregate_examples(train_df: DataFrame, *columns: str) -> DataFrame:
    """Group the training rows by context features and ``columns`` into examples weighted by ``count``.

    This greatly reduces the rows scanned in each training pass without discarding any data.
    """
    context_features = build_context_features()
    return materialize(
        train_df.withColumns(context_features)
        .groupBy(*context_features, *columns)
        .count()
    )


def _with_probabilities(
    df: DataFrame,
    examples: DataFrame,
    label: str,
    classes: Sequence[str],
    categorical_columns: Sequence[str] = (),
) -> DataFrame:
    """Fit a forest on context and categorical features and add class ``probabilities`` (null if no examples exist)."""
    n_examples = examples.count()
    if not n_examples:
        return df.withColumn("probabilities", lit(None).cast("array<double>"))
    context_features = build_context_features()
    sort_keys = examples.columns
    features_df, feature_arrays = df.withColumns(context_features), [
        array(*context_features)
    ]
    for column, (encoding, priors) in [
        (column, fit_target_encoding(examples, column, label, classes))
        for column in categorical_columns
    ]:
        examples, features_df = (
            join_null_safe(left_df, encoding, [column], "left")
            for left_df in (examples, features_df)
        )
        feature_arrays.append(coalesce(f"{column}_shares", lit(priors)))
    features = array_to_vector(concat(*feature_arrays)).alias("features")
    # Declare at least three classes: a binary model's summary references the SparkSession and cannot always be
    # serialized to tasks. Unused classes get probability 0.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 3)}}
    label_index = (array_position(lit(list(classes)), col(label)) - 1.0).alias(
        "label", metadata=label_metadata
    )
    estimator = RandomForestClassifier(
        weightCol="count", predictionCol="", rawPredictionCol="", **FOREST_SETTINGS
    )
    # Bootstrap sampling depends on row position, so partition and sort by the data alone to get reproducible
    # results on any cluster.
    n_partitions = _MIN_PARTITIONS + n_examples // _EXAMPLES_PER_PARTITION
    sorted_examples = examples.repartition(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    model = estimator.fit(sorted_examples.select(features, label_index, "count"))
    scored = model.transform(features_df.select(*df.columns, features))
    return scored.select(
        *df.columns, vector_to_array(col("probability")).alias("probabilities")
    )


def predict_life_stages(
    facts: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict each fact row's life stage from its species, context features and basis of record."""
    normalized_stage = trim(lower("life_stage"))
    df = facts.withColumn(
        "known_stage", when(normalized_stage.isin(LIFE_STAGES), normalized_stage)
    )
    df = df.withColumn("data_split", data_split("known_stage", first_test_year))
    categorical_columns = ["species_key", "basis_of_record"]
    examples = _aggregate_examples(
        df.filter(col("data_split") == "train"), "known_stage", *categorical_columns
    )
    predicted_index = array_position("probabilities", array_max("probabilities")).cast(
        "int"
    )
    return _with_probabilities(
        df, examples, "known_stage", LIFE_STAGES, categorical_columns
    ).select(
        "occurrence_id",
        "species_key",
        "event_date",
        "data_split",
        "known_stage",
        element_at(lit(LIFE_STAGES), predicted_index).alias("predicted_stage"),
    )


def life_stage_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the train and test set sizes and the test accuracy."""
    is_test = col("data_split") == "test"
    return predictions.agg(
        count_if(col("data_split") == "train").alias("n_train"),
        count_if(is_test).alias("n_test"),
        avg(
            when(is_test, (col("known_stage") == col("predicted_stage")).cast("int"))
        ).alias("test_accuracy"),
    )


def predict_species_mix(
    facts: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """For each test row, predict the probability of every species seen in training from the row's context features."""
    examples = _aggregate_examples(
        facts.filter(col("year") < first_test_year), "species_key"
    )
    species = species_keys(examples.select("species_key").distinct())
    test_df = facts.filter(col("year") >= first_test_year)
    probability_map = map_from_arrays(
        lit(species).cast("array<string>"), F.slice("probabilities", 1, len(species))
    )
    return _with_probabilities(test_df, examples, "species_key", species).select(
        "occurrence_id",
        "species_key",
        "event_date",
        explode(probability_map).alias("candidate_species", "probability"),
    )


def species_mix_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of facts scored and their mean Brier score."""
    is_true_species = (col("candidate_species") == col("species_key")).cast("int")
    per_candidate = predictions.groupBy("candidate_species").agg(
        count("*").alias("n"),
        avg(F.pow(col("probability") - is_true_species, 2)).alias("error"),
    )
    return per_candidate.agg(
        coalesce(F.max("n"), lit(0)).alias("n_test"),
        F.sum("error").alias("brier_score"),
    )
