"""Turn raw documents into packed training sequences: quality filter, exact and fuzzy dedup, secret masking, packing.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. ``sf_dir``
is the input table directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from shoalmark.llm.exact_dedup import ExactDeduplicator
from shoalmark.llm.jaccard_join import JaccardJoin
from shoalmark.llm.markov import RandomnessModel
from shoalmark.llm.packing import pack_documents
from shoalmark.llm.quality_classifier import MAX_POSITIVES, MIN_SCORE, fit_quality_model
from shoalmark.llm.secret_samples import build_labelled_samples
from shoalmark.llm.secret_scan import mask_secrets
from shoalmark.llm.tables import read_table, get_trusted_documents
from shoalmark.sources.scratch import scratch_dir, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the trusted documents. If there are none, keep all rows."""
    model = fit_quality_model(get_trusted_documents(docs, sf_dir, MAX_POSITIVES), docs)
    return docs.filter(model.score() >= MIN_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null and empty texts are treated as equal."""
    return ExactDeduplicator.over(docs).catch_up().kept_rows()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each connected component of near-duplicates."""
    return JaccardJoin().keep_one_per_class(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and adjust ``n_chars`` by the change in length. No rows are dropped, and null texts stay null."""
    return mask_secrets(
        docs, RandomnessModel.fit(build_labelled_samples(docs)), length="n_chars"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences that mix the sources evenly. Return one row per segment, with its token ids."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in shared scratch storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
