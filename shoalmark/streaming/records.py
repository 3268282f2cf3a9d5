"""Streams that incrementally maintain a cleaned table, a mart or a feed of new ids from raw records."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shoalmark.functions.columns import min_row_struct
from shoalmark.jobs.incremental import compute_updated_totals, mart_totals_table
from shoalmark.lake import Lake
from shoalmark.operators import merging
from shoalmark.operators.cleaning import (
    is_valid,
    standardize_columns,
    filter_valid_records,
)
from shoalmark.schemas import OCCURRENCES_SCHEMA, RECORD_KEY, VALUE_COLUMNS
from shoalmark.sources.keyed_table import KeyedTable
from shoalmark.sources.scratch import materialize
from shoalmark.sources.tables import read_if_present
from shoalmark.streaming.base import (
    LargeStateStream,
    foreach_batch_writer,
    is_batch_committed,
)


class SilverUpsert(LargeStateStream):
    """Upserts the most recently fetched version of each record. A late-arriving older version never overwrites it.

    The state store tracks each key's latest version and emits only newer ones, so no table lookup is needed.
    """

    name = "silver_upsert"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.records = self._table("records")

    def _table(self, name: str) -> KeyedTable:
        schema = f"{OCCURRENCES_SCHEMA}, fetched_at timestamp"
        return KeyedTable(
            self.home.spark,
            self.home.path(name),
            schema,
            RECORD_KEY,
            partition_by=["species_key"],
        )

    def _more_state(self) -> list[Column]:
        return []

    def writer(self, source: DataFrame) -> DataStreamWriter:
        ordering_columns = {
            "age": -unix_micros("fetched_at"),
            "batch_time": current_timestamp(),
        }
        latest = min_row_struct(
            ["age", *VALUE_COLUMNS, "fetched_at", "batch_time"]
        ).alias("latest")
        grouped = (
            filter_valid_records(standardize_columns(source))
            .withColumns(ordering_columns)
            .groupBy(*RECORD_KEY)
        )
        states = grouped.agg(
            latest, F.max("batch_time").alias("now"), *self._more_state()
        )
        updates = states.filter(col("latest.batch_time") == col("now"))
        fields = {name: col("latest")[name] for name in [*VALUE_COLUMNS, "fetched_at"]}
        return foreach_batch_writer(
            updates.withColumns(fields).drop("latest"), self.apply_batch
        ).outputMode("update")

    def apply_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the latest row for each updated key. A replayed batch only updates the state store."""
        if is_batch_committed(self.records, batch_id):
            updates.write.format("noop").mode("append").save()
        else:
            self.records.upsert(
                updates.select(*self.records.schema.names), batch_id=batch_id
            )

    def read(self) -> DataFrame:
        return self.records.read()


class MonthlyMart(SilverUpsert):
    """Maintains the monthly mart over the current record versions, retracting versions superseded by a correction.

    The previous version is found without reading the records table: it is the key's first version, also held in the
    state store, unless the key is in the small table of records that have been corrected since.
    """

    name = "monthly_mart"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.mart = mart_totals_table(self.home)
        self._corrected = self._table("corrected")

    def _more_state(self) -> list[Column]:
        return [min_row_struct(["batch_time", "age", *VALUE_COLUMNS]).alias("first")]

    def apply_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Commit the records, mart and corrections, in that order. A replay skips the writes already committed."""
        updates = materialize(updates, self.home.spark)
        super().apply_batch(updates, batch_id)
        if self.mart.version() < 0:
            self.mart.upsert(merging.compute_mart_totals(updates), batch_id=batch_id)
            return

        first = col("first")
        first_fields = struct(*(first[name].alias(name) for name in VALUE_COLUMNS))
        original_values = when(first.batch_time < col("now"), first_fields)
        joined = merging.join_stored_records(updates, self._corrected.lookup(updates))
        changed = materialize(
            joined.withColumn("old", coalesce("old", original_values)).filter(
                "NOT old <=> new"
            )
        )
        if not is_batch_committed(self.mart, batch_id):
            updated_totals = compute_updated_totals(
                self.mart, merging.to_signed_changes(changed), self.records
            )
            self.mart.upsert(updated_totals, batch_id=batch_id)
        if not is_batch_committed(self._corrected, batch_id):
            corrections = changed.filter(isnotnull("old")).select(
                *self._corrected.schema.names
            )
            self._corrected.upsert(corrections, batch_id=batch_id)

    def read(self) -> DataFrame:
        return merging.mart_from_totals(self.mart.read())


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew from hot ids, since streaming deduplication shuffles every row."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


class NewOccurrences(LargeStateStream):
    """Appends each (species, occurrence id) pair to a feed exactly once, when it is first seen."""

    name = "new_occurrences"
    _SCHEMA = "species_key string, occurrence_id string"

    def writer(self, source: DataFrame) -> DataStreamWriter:
        keys = (
            standardize_columns(source)
            .filter(is_valid())
            .select("species_key", "occurrence_id")
        )
        first_seen = keys.mapInArrow(
            _deduplicate_locally, self._SCHEMA
        ).dropDuplicates()
        return first_seen.writeStream.format("parquet").option(
            "path", self.home.path("feed")
        )

    def read(self) -> DataFrame:
        return read_if_present(self.home.spark, self.home.path("feed"), self._SCHEMA)
