"""Extract records from paginated API responses.

A fetch paginates through one listing of one taxon in offset order. It stops after a short page or once the record
cap is reached; pages are never truncated. Reaching an invalid page fails the whole fetch. Pagination is resolved
from lightweight request metadata, and each response body is parsed once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from shoalmark.functions.columns import prevent_inlining
from shoalmark.functions.json_records import page_length, page_records, record_id
from shoalmark.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from shoalmark.operators.ranking import with_running_totals
from shoalmark.sources.scratch import materialize

MAX_RECORDS = 500_000

FETCH_KEY = ["fetch_id", "taxon_id", "species_key", "run_date"]
PAGE_KEY = [*FETCH_KEY, "page_offset"]


def filter_pages_by_taxa(pages: DataFrame, taxa: DataFrame) -> DataFrame:
    """Keep the requests for the given taxa and add their ``species_key``."""
    return pages.join(
        broadcast_if_small(taxa.select("taxon_id", "species_key")), "taxon_id"
    )


def page_record_count() -> Column:
    """Return the record count of a valid response (status 200 and a JSON object), or null for an invalid one."""
    return when(col("http_status") == 200, page_length("response_body"))


def count_response_records(pages: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return the requests for the given taxa with their record count as ``length`` (null for invalid responses)."""
    return filter_pages_by_taxa(pages, taxa).withColumn("length", page_record_count())


def parse_responses(pages: DataFrame, taxa: DataFrame) -> DataFrame:
    """Like ``count_response_records``, but replace each valid response body with its parsed ``records``."""
    records = prevent_inlining(
        when(col("http_status") == 200, page_records("response_body"))
    )
    parsed = filter_pages_by_taxa(pages, taxa).withColumn("records", records)
    invalid_body = when(isnull("records"), col("response_body"))
    return parsed.withColumns(
        {"length": array_size("records"), "response_body": invalid_body}
    )


def resolve_pagination(
    responses: DataFrame, max_records: int = MAX_RECORDS
) -> DataFrame:
    """Return one status row per page of each fetch, based on the page's latest request.

    ``is_reached`` marks the pages that pagination reaches, and ``n_records_before`` counts the records on earlier
    pages. ``outcome`` is set on the page that ends the fetch. ``is_taken`` marks reached pages whose fetch did not fail.
    """
    response = struct("requested_at", "request_id", "page_size", "length").alias(
        "answer"
    )
    length = col("answer.length")
    latest_responses = (
        responses.select(*PAGE_KEY, response)
        .groupBy(*PAGE_KEY)
        .agg(F.max("answer").alias("answer"), count("*").alias("n_requests"))
        .select(
            *PAGE_KEY,
            "answer.request_id",
            "n_requests",
            length.isNull().alias("is_bad"),
            coalesce(length, lit(0)).alias("n_records"),
            (length.isNull() | (length < col("answer.page_size")))
            .cast("int")
            .alias("stops"),
        )
    )
    is_reached = (col("stops_before") == 0) & (col("n_records_before") < max_records)
    outcome = (
        when(col("is_bad"), "failed")
        .when(col("n_records_before") + col("n_records") >= max_records, "capped")
        .when((col("stops") == 1) & (col("n_records") == 0), "empty_page")
        .when(col("stops") == 1, "short_page")
    )
    page_status = with_running_totals(
        latest_responses, FETCH_KEY, ["page_offset"], ["n_records", "stops"]
    ).select(
        *PAGE_KEY,
        "request_id",
        "n_requests",
        "n_records",
        "n_records_before",
        is_reached.alias("is_reached"),
        when(is_reached, outcome).alias("outcome"),
    )
    # Only the reached pages of a fetch share a window partition, so the record cap bounds its size.
    reached_window = Window.partitionBy(
        *FETCH_KEY, when(~col("is_reached"), col("page_offset"))
    )
    fetch_failed = bool_or(col("outcome").eqNullSafe("failed")).over(reached_window)
    return materialize(
        page_status.withColumn("is_taken", col("is_reached") & ~fetch_failed)
    )


def audit_fetches(page_status: DataFrame) -> DataFrame:
    """Return one row per fetch with its request count, accepted page and record counts, and outcome."""
    outcome = coalesce(F.max("outcome"), lit("unfinished"))

    def sum_accepted(amount: Column) -> Column:
        return when(
            outcome != "failed", F.sum(when(col("is_reached"), amount).otherwise(0))
        ).otherwise(0)

    audit = page_status.groupBy(*FETCH_KEY).agg(
        F.sum("n_requests").alias("n_requests"),
        sum_accepted(lit(1)).alias("n_pages"),
        sum_accepted(col("n_records")).alias("n_records"),
        outcome.alias("outcome"),
    )
    return audit.drop("taxon_id")


def explode_records(pages: DataFrame) -> DataFrame:
    """Explode ``records`` into one row per record, with a 1-based ``record_no``, ``record_json`` and ``occurrence_id``.

    A page without records keeps one row in which all three columns are null.
    """
    return (
        pages.select("*", posexplode_outer("records").alias("record_no", "record_json"))
        .withColumns(
            {
                "record_no": col("record_no").cast("long") + 1,
                "occurrence_id": record_id("record_json"),
            }
        )
        .drop("records")
    )


def extract_fetched_records(responses: DataFrame, page_status: DataFrame) -> DataFrame:
    """Extract the records of accepted pages from the output of ``parse_responses``, without deduplicating.

    Responses are filtered with a semi join on the accepted request ids or an anti join on the rest, whichever set is
    smaller. That set is broadcast, so the records are only shuffled if both sets contain millions of ids.
    """
    n_accepted, n_requests = page_status.agg(
        count_if("is_taken"), coalesce(F.sum("n_requests"), lit(0))
    ).first()
    request_ids = page_status.filter("is_taken").select("request_id")
    join_type = "left_semi"
    if 2 * n_accepted > n_requests:
        request_ids = materialize(
            responses.select("request_id").join(request_ids, "request_id", "left_anti")
        )
        join_type = "left_anti"
    can_broadcast = 8 * min(n_accepted, n_requests - n_accepted) <= MAX_BROADCAST_BYTES
    accepted_responses = responses.join(
        broadcast(request_ids) if can_broadcast else request_ids,
        "request_id",
        join_type,
    )
    return accepted_responses.select(
        "species_key", "run_date", explode("records").alias("record_json")
    )


def extract_fetched_ids(
    pages: DataFrame, taxa: DataFrame, max_records: int = MAX_RECORDS
) -> DataFrame:
    """Extract the record ids of accepted pages, numbered within each fetch. Only ids are materialized and shuffled."""
    responses = materialize(
        parse_responses(pages, taxa).withColumn(
            "records", transform("records", record_id)
        )
    )
    accepted_pages = (
        resolve_pagination(responses, max_records)
        .filter("is_taken")
        .select("request_id", "n_records_before")
    )
    records = responses.join(accepted_pages, "request_id").select(
        "*", posexplode("records").alias("place", "occurrence_id")
    )
    record_no = (col("n_records_before") + col("place") + 1).alias("record_no")
    return records.select(
        "fetch_id", "species_key", "run_date", record_no, "page_offset", "occurrence_id"
    )
