"""Fetchers take a taxa table and a record limit and return API responses with the ``api_pages`` schema."""

import datetime
import http.client
import math
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    current_timestamp,
    explode,
    format_string,
    lit,
)

from shoalmark.operators.paging import page_record_count
from shoalmark.sources.scratch import materialize

Fetcher = Callable[[DataFrame, int], DataFrame]
HttpGet = Callable[[str], tuple[int | None, str | None]]

PAGE_SIZE = 10_000
TIMEOUT_SECONDS = 60


@dataclass(frozen=True)
class StoredPageFetcher:
    """Returns stored responses, optionally filtered to one run date, for replays and tests."""

    pages: DataFrame
    run_day: datetime.date | None = None

    def __call__(self, taxa: DataFrame, max_records: int) -> DataFrame:
        return (
            self.pages.filter(col("run_date") == self.run_day)
            if self.run_day
            else self.pages
        )


def http_get(url: str) -> tuple[int | None, str | None]:
    """Return the status and body of a GET request. Both are ``None`` if no complete response was received."""
    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


def _fetch_responses(
    get: HttpGet, attempts: int, requests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch each request with retries, yielding one row at a time because a response body can be several megabytes."""
    for batch in requests:
        for row_index, url in enumerate(batch["url"].to_pylist()):
            for _ in range(attempts):
                status, body = get(url)
                if status == 200:
                    break
            response_row = batch.slice(row_index, 1).append_column(
                "http_status", pa.array([status], pa.int32())
            )
            yield response_row.append_column(
                "response_body", pa.array([body], pa.string())
            )


@dataclass(frozen=True)
class ServiceFetcher:
    """Requests ``url?taxonid=&size=&offset=`` from the executors, one task per page.

    Pages are fetched in batches of ``pages_per_wave`` per taxon. Pagination stops for a taxon after a partial or failed
    page, so less than one batch of requests goes past the end of its results. Each batch is materialized before use,
    so losing an executor never causes a page to be refetched with different content partway through a job.
    """

    url: str
    run_date: datetime.date
    page_size: int = PAGE_SIZE
    pages_per_wave: int = 5
    max_connections: int = 16
    attempts: int = 2
    get: HttpGet = http_get

    def __call__(self, taxa: DataFrame, max_records: int) -> DataFrame:
        page_numbers = range(math.ceil(max_records / self.page_size))
        is_full = coalesce(page_record_count() >= self.page_size, lit(False))
        pending_taxa, batches = taxa, []
        for start_page in page_numbers[:: self.pages_per_wave]:
            page_no = explode(
                lit(list(page_numbers[start_page:][: self.pages_per_wave]))
            ).alias("page_no")
            batches.append(
                materialize(
                    self._request(
                        pending_taxa.select("taxon_id", page_no), len(page_numbers)
                    )
                )
            )
            pending_taxa = (
                batches[-1]
                .groupBy("taxon_id")
                .agg(bool_and(is_full).alias("goes_on"))
                .filter("goes_on")
            )
            if pending_taxa.isEmpty():
                break
        return reduce(DataFrame.unionByName, batches)

    def _request(self, pages_df: DataFrame, pages_per_taxon: int) -> DataFrame:
        offset = col("page_no").cast("long") * self.page_size
        url = format_string(
            f"%s?taxonid=%d&size={self.page_size}&offset=%d",
            lit(self.url),
            "taxon_id",
            offset,
        )
        requests = pages_df.withColumn("url", url).repartition(
            self.max_connections, "url"
        )
        schema = f"{requests.schema.toDDL()}, http_status int, response_body string"
        responses = requests.mapInArrow(
            partial(_fetch_responses, self.get, self.attempts), schema
        )
        return responses.select(
            (col("taxon_id") * pages_per_taxon + col("page_no")).alias("request_id"),
            col("taxon_id").alias("fetch_id"),
            "taxon_id",
            lit(self.run_date).alias("run_date"),
            current_timestamp().alias("requested_at"),
            offset.alias("page_offset"),
            lit(self.page_size).alias("page_size"),
            "http_status",
            "response_body",
        )
