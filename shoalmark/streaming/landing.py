"""Streaming ingestion of raw input: API pages and chunk files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from shoalmark.lake import Lake
from shoalmark.operators import chunks, paging
from shoalmark.operators.cleaning import is_valid
from shoalmark.operators.ranking import first_per_group
from shoalmark.schemas import SILVER_SCHEMA
from shoalmark.sources.keyed_table import KeyedTable
from shoalmark.sources.scratch import materialize
from shoalmark.sources.tables import read_if_present, overwrite_partitions
from shoalmark.streaming.base import Stream, foreach_batch_writer, is_batch_committed

_RESPONSE_SCHEMA = (
    "fetch_id bigint, taxon_id bigint, species_key string, run_date date, page_offset bigint, "
    "requested_at timestamp, request_id bigint"
)


class PageLanding(Stream):
    """Ingests the records from each page's latest valid response, so that retried requests never create duplicates."""

    name = "page_landing"

    def __init__(self, lake: Lake, taxa: DataFrame):
        super().__init__(lake)
        self._taxa = taxa
        schema = f"{_RESPONSE_SCHEMA}, record_no bigint, occurrence_id string, record_json string"
        partition_by = ["species_key", "run_date"]
        self.table = KeyedTable(
            lake.spark,
            self.home.path("pages"),
            schema,
            paging.PAGE_KEY,
            partition_by=partition_by,
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return foreach_batch_writer(
            paging.parse_responses(source, self._taxa), self.apply_batch
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine invalid responses and upsert each page that has a newer valid response."""
        if is_batch_committed(self.table, batch_id):
            return
        responses = materialize(batch_df, self.home.spark)
        invalid_df = (
            responses.filter(isnull("length"))
            .drop("length", "records")
            .withColumn("batch_id", lit(batch_id))
        )
        overwrite_partitions(invalid_df, self.home.path("bad_responses"), ["batch_id"])

        valid_df = responses.filter(isnotnull("length"))
        recency = struct("requested_at", "request_id")
        # An empty page is stored as one placeholder row, so that an older response cannot overwrite it.
        existing_df = self.table.lookup(valid_df.select(*paging.PAGE_KEY).distinct())
        existing_pages = existing_df.filter(coalesce("record_no", lit(1)) == 1)
        updates_df = (
            first_per_group(valid_df, paging.PAGE_KEY, [recency.desc()])
            .join(
                existing_pages.select(*paging.PAGE_KEY, recency.alias("landed")),
                paging.PAGE_KEY,
                "left",
            )
            .filter(isnull("landed") | (recency > col("landed")))
        )
        self.table.upsert(
            paging.explode_records(updates_df).select(*self.table.schema.names),
            batch_id=batch_id,
        )

    def read(self) -> DataFrame:
        records = self.table.read().filter(isnotnull("record_no"))
        return records.drop("taxon_id", "requested_at", "request_id")

    def bad_responses(self) -> DataFrame:
        """Return the responses whose status is not 200 or whose body is not a JSON object."""
        schema = f"{_RESPONSE_SCHEMA}, http_status int, response_body string"
        return read_if_present(self.home.spark, self.home.path("bad_responses"), schema)


class FileCleaning(Stream):
    """Parses chunk files into typed records and validates them as they arrive.

    Valid records and corrupt files go to separate partitions of one file sink, which commits both exactly once.
    """

    name = "file_cleaning"

    def __init__(self, lake: Lake, taxa: DataFrame):
        super().__init__(lake)
        self._taxa = taxa

    def writer(self, source: DataFrame) -> DataStreamWriter:
        kind = when(isnotnull("broken_text"), "broken_file").when(is_valid(), "record")
        parsed_df = chunks.parse_files(
            chunks.filter_files_by_taxa(source, self._taxa)
        ).withColumn("kind", kind)
        sink = (
            parsed_df.filter(isnotnull("kind"))
            .writeStream.format("parquet")
            .partitionBy("kind")
        )
        return sink.option("path", self.home.path("rows"))

    def read(self) -> DataFrame:
        return self._rows("record").drop("broken_text")

    def broken_files(self) -> DataFrame:
        """Return the quarantined corrupt files."""
        return chunks.select_corrupt_files(self._rows("broken_file"))

    def _rows(self, kind: str) -> DataFrame:
        schema = f"{SILVER_SCHEMA}, file_path string, record_no bigint, broken_text string, kind string"
        df = read_if_present(self.home.spark, self.home.path("rows"), schema)
        return df.filter(col("kind") == kind).drop("kind")
