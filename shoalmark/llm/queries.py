"""Named queries: each applies one operator, with its production settings, to a whole table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from shoalmark.llm.bpe import decode_ids, encode_texts
from shoalmark.llm.exact_dedup import ExactDeduplicator
from shoalmark.llm.jaccard_join import JaccardJoin
from shoalmark.llm.license_scan import scan_licenses
from shoalmark.llm.markov import RandomnessModel
from shoalmark.llm.packing import pack_documents
from shoalmark.llm.quality_classifier import MAX_POSITIVES, MIN_SCORE, fit_quality_model
from shoalmark.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    fit_log_ratios,
)
from shoalmark.llm.secret_samples import build_labelled_samples
from shoalmark.llm.secret_scan import KNOWN_FORMAT_RULES, scan_secrets
from shoalmark.llm.style_tree import extract_main_text
from shoalmark.llm.tables import (
    is_held_out,
    read_table,
    table_path,
    get_trusted_documents,
)
from shoalmark.sources.scratch import scratch_dir


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and the decoded text."""
    return decode_ids(encode_texts(read_table(spark, data_dir, "documents"))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on the trusted documents and the unlabelled corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        get_trusted_documents(docs, data_dir, MAX_POSITIVES), docs
    )
    scored_docs = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate exact licence name matches (the baseline) in each document, and list labels for all names and notices."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches.label)), ",")

    exact_matches = F.filter("matches", lambda match: match.exact)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches.first_word).cast("long").alias("first_word"),
        array_max(exact_matches.first_word).cast("long").alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and the size of each document's exact-duplicate group."""
    path = table_path(data_dir, "documents")
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    decisions = (
        ExactDeduplicator(spark, path, schema, scratch_dir(spark, "dedup-state"))
        .catch_up()
        .decisions()
    )
    return decisions.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its similarity to the trusted documents, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = apply_quality_rules(
        docs, fit_log_ratios(get_trusted_documents(docs, data_dir), docs)
    )
    return scored_docs.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for known formats (the baseline)."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_table(spark, data_dir, "documents")
    known_kinds = [rule.kind for rule in KNOWN_FORMAT_RULES]
    return scan_secrets(docs, RandomnessModel.fit(build_labelled_samples(docs))).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences with a consistent source mix, and return the position of each piece."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing site template boilerplate."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))
