"""Exact deduplication as a stateful streaming query, using only built-in DataFrame functions.

The state is keyed by the SHA-256 digest of the text, is stored in RocksDB and never expires. For each digest it holds
the row count and the id and locator (file and row index) of the row to keep; it does not store texts. When a digest
occurs more than once, the texts are fetched by locator and compared byte by byte, so even a hash collision cannot
merge different texts.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoalmark.llm.lookups import skew_aware_join
from shoalmark.llm.texts import null_to_empty
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.sources.filesystem import Folder, escape_glob
from shoalmark.sources.scratch import materialize, scratch_dir
from shoalmark.sources.tables import empty_table
from shoalmark.streaming.base import foreach_batch_writer

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Batches are large and infrequent, so an executor should not keep hundreds of RocksDB instances open between them.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
MAX_LISTED_FILES = 1_000


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text as 32 bytes."""
    return unhex(sha2(text, 256))


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. A streaming query retains the config it was started with."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _row_locator(scan: DataFrame) -> Column:
    """Return the locator of a scanned row: a hash of its file path and its row index in that file."""
    metadata = scan.metadataColumn("_metadata")
    # Normalize the path, as batch and streaming scans format an empty URI authority differently.
    path = regexp_replace(metadata.file_path, "^([^/]*:)/+", "$1/")
    return struct(xxhash64(path).alias("file"), metadata.row_index.alias("row"))


def _mark_rows(df: DataFrame, locators: DataFrame) -> DataFrame:
    """Add a ``marked`` flag for rows whose locator is in ``locators``, which are joined as 64-row bitmasks."""
    block_keys = {"file": col("locator.file"), "block": shiftright("locator.row", 6)}
    bit = expr("shiftleft(1L, int(locator.row & 63))")
    masks = materialize(
        locators.withColumns(block_keys)
        .groupBy(*block_keys)
        .agg(bit_or(bit).alias("mask"))
    )
    joined = df.withColumns(block_keys).join(
        broadcast_if_small(masks), list(block_keys), "left"
    )
    return joined.select(
        *df.columns, (coalesce("mask", lit(0)).bitwiseAND(bit) != 0).alias("marked")
    )


def _group_aggregates() -> list[Column]:
    """Return aggregates for the group size and the row to keep: largest id, with ties broken by largest locator."""
    return [
        count("*").alias("group_size"),
        F.max(struct("doc_id", "locator")).alias("keeper"),
    ]


def _join_groups(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    return skew_aware_join(df, materialize(groups), join_key, "group_size", "left")


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incrementally deduplicates a Parquet table with ``doc_id`` and ``text`` columns. Its files must be immutable.

    ``state_dir`` is a directory on shared storage for the checkpoint and the ledger of per-batch results. Texts are
    duplicates only if they are byte-identical; null is treated as empty. Among duplicates, the row with the largest id
    is kept. Null ids sort lowest, and exactly one copy of identical rows is kept.
    """

    spark: SparkSession
    table_path: str
    schema: StructType
    state_dir: str
    digest: Callable[[Column], Column] = sha256

    @classmethod
    def over(cls, docs: DataFrame) -> "ExactDeduplicator":
        """Create a one-off deduplicator for any DataFrame, staging it in scratch files that locators can reference."""
        spark = docs.sparkSession
        path = scratch_dir(docs.sparkSession, "documents")
        docs.write.mode("append").parquet(path, compression="zstd")
        return cls(spark, path, docs.schema, scratch_dir(spark, "dedup-state"))

    def start(
        self, interval: str | None = None, bytes_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` (e.g. "1 hour"), or ``availableNow`` if unset."""
        reader = self.spark.readStream.schema(self.schema)
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # The streaming file source rejects a plain path to a single file, but accepts a glob that matches it.
        parent, _, name = escape_glob(self.table_path.rstrip("/")).rpartition("/")
        events = self._events(reader.parquet(f"{parent or '.'}/{{{name}}}"))
        writer = foreach_batch_writer(events, self._record_batch).outputMode("update")
        writer = writer.trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        with _override_conf(self.spark, STATE_STORE_CONF):
            return writer.option(
                "checkpointLocation", f"{self.state_dir}/checkpoint"
            ).start()

    def catch_up(self, bytes_per_batch: int | None = None) -> "ExactDeduplicator":
        """Process the files that have arrived since the last run, and stop."""
        self.start(bytes_per_batch=bytes_per_batch).awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per processed row."""
        events = self._read_ledger("events", self._events(self._scan()).schema)
        docs = events.filter(isnull("group_size")).select("doc_id", "digest", "locator")
        latest = [F.max(name).alias(name) for name in ("group_size", "keeper")]
        resolved = _join_groups(
            docs,
            events.filter(col("group_size") > 1).groupBy("digest").agg(*latest),
            "digest",
        )

        collisions = self._read_ledger("collisions", docs.select("digest").schema)
        if not collisions.isEmpty():
            texts = self._fetch(docs.join(collisions, "digest", "left_semi"))
            by_text = _join_groups(
                texts, texts.groupBy("text").agg(*_group_aggregates()), "text"
            ).drop("text")
            resolved = resolved.join(collisions, "digest", "left_anti").unionByName(
                by_text
            )

        canonical = coalesce("keeper", struct("doc_id", "locator"))
        return resolved.select(
            "doc_id",
            canonical.doc_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (canonical.locator == col("locator")).alias("kept"),
            "digest",
            "locator",
        )

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated rows with all columns of the table."""
        scan = self._scan()
        rows = scan.select(
            struct("*").alias("row"), _row_locator(scan).alias("locator")
        )
        return (
            _mark_rows(rows, self.decisions().filter("kept"))
            .filter("marked")
            .select("row.*")
        )

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(escape_glob(self.table_path))

    def _located(self, scan: DataFrame) -> DataFrame:
        return scan.select(
            "doc_id",
            null_to_empty("text").alias("text"),
            _row_locator(scan).alias("locator"),
        )

    def _events(self, scan: DataFrame) -> DataFrame:
        """Return one row per incoming document, plus one with the updated state of each duplicated digest.

        ``witness`` locates a reference row from the digest's first batch. All later occurrences are compared with it.
        """
        docs = self._located(scan).select(
            "doc_id", self.digest(col("text")).alias("digest"), "locator"
        )
        reference_locator = F.min(struct("batch_time", "locator")).locator.alias(
            "witness"
        )
        timestamped = docs.withColumn("batch_time", current_timestamp())
        state = timestamped.groupBy("digest").agg(
            *_group_aggregates(), reference_locator
        )
        return docs.unionByName(
            state.filter(col("group_size") > 1), allowMissingColumns=True
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the documents at the given locators. If they span only a few files, the other files are pruned."""
        rows = self._located(self._scan())
        files = (
            locators.select("locator.file")
            .distinct()
            .limit(MAX_LISTED_FILES + 1)
            .collect()
        )
        if len(files) <= MAX_LISTED_FILES:
            rows = rows.filter(col("locator.file").isin([row.file for row in files]))
        return (
            _mark_rows(rows, locators)
            .filter("marked")
            .drop("marked")
            .withColumn("digest", self.digest(col("text")))
        )

    def _record_batch(self, events: DataFrame, batch_id: int) -> None:
        """Write a batch's events to the ledger, along with any digest collisions it found.

        Each attempt writes to a new directory. The batch's commit marker (``receipt``) names the first one to finish.
        """
        ledger = Folder(self.spark, f"{self.state_dir}/ledger")
        attempt = (
            f"{batch_id}/attempt-{len(ledger.subfolders(f'{batch_id}/attempt-*'))}"
        )
        events.write.parquet(f"{ledger.path}/{attempt}/events")
        if ledger.exists(f"{batch_id}/receipt"):
            return
        events = self.spark.read.schema(events.schema).parquet(
            f"{ledger.path}/{attempt}/events"
        )
        duplicate_groups = events.filter(col("group_size") > 1).select(
            "digest", "group_size", "witness"
        )
        new_docs = events.filter(isnull("group_size")).select("digest", "locator")
        duplicates = _join_groups(new_docs, duplicate_groups, "digest").filter(
            isnotnull("witness")
        )
        texts = self._fetch(
            materialize(
                duplicates.select(explode(array("locator", "witness")).alias("locator"))
            )
        )
        # Partial aggregation deduplicates before the shuffle, so each task emits a text once regardless of its copies.
        variants = texts.select("digest", "text").distinct().groupBy("digest").count()
        variants.filter(col("count") > 1).select("digest").write.parquet(
            f"{ledger.path}/{attempt}/collisions"
        )
        ledger.publish_text(f"{batch_id}/receipt", attempt)

    def _read_ledger(self, table: str, schema: StructType) -> DataFrame:
        ledger = Folder(self.spark, f"{self.state_dir}/ledger")
        commit_markers = [f"{batch}/receipt" for batch in ledger.subfolders("*")]
        paths = [
            f"{ledger.path}/{ledger.read_text(name)}/{table}"
            for name in commit_markers
            if ledger.exists(name)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )
