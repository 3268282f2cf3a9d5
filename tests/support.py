"""Test data builders and helpers for comparing results."""

import datetime
import io
import json
import math
import re
import uuid
from collections import defaultdict
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shoalmark.sources.tables import TABLE_SCHEMAS

GREEN = "chelonia_mydas"
LOGGERHEAD = "caretta_caretta"
TAXA = [
    {"taxon_id": 1, "species_key": GREEN},
    {"taxon_id": 2, "species_key": LOGGERHEAD},
]
WEEKS = [
    datetime.date(2026, 2, 1) + datetime.timedelta(weeks=week) for week in range(6)
]

_JSON_COLUMNS = {"record_json", "raw_text"}


def make_timestamp(minutes: float = 0) -> datetime.datetime:
    return datetime.datetime(2026, 2, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        minutes=minutes
    )


def occurrence(occurrence_id="a", **fields) -> dict:
    defaults = {
        "scientific_name": "Chelonia mydas",
        "latitude": 10.0,
        "longitude": -70.0,
        "event_date": "2020-01-05",
    }
    return {
        "occurrence_id": occurrence_id,
        "dataset_id": "d1",
        "species_key": GREEN,
        **defaults,
        **fields,
    }


def raw_record(record_id="a", week=0, **fields) -> dict:
    defaults = {
        "scientificname": "Chelonia mydas",
        "decimallatitude": 10.0,
        "decimallongitude": -70.0,
    }
    ingest_metadata = {
        "ingest_date": WEEKS[week],
        "fetched_at": make_timestamp(week * 7 * 24 * 60),
    }
    return {
        "id": record_id,
        "eventdate": "2020-01-05",
        "species_key": GREEN,
        **defaults,
        **ingest_metadata,
        **fields,
    }


def make_json_record(record_id="a", **fields) -> dict:
    defaults = {
        "scientificName": "Chelonia mydas",
        "decimalLatitude": 10.0,
        "decimalLongitude": -70.0,
    }
    return {"id": record_id, "eventDate": "2020-01-05", **defaults, **fields}


def page(request_id: int, offset: int, results: list, **fields) -> dict:
    fetch = {"fetch_id": 1, "taxon_id": 1, "run_date": WEEKS[0], "page_size": 2}
    response = {
        "http_status": 200,
        "response_body": json.dumps({"total": 99, "results": results}),
    }
    request = {
        "request_id": request_id,
        "page_offset": offset,
        "requested_at": make_timestamp(request_id),
    }
    return {**fetch, **request, **response, **fields}


def make_chunk_file(path: str, content: list | str) -> dict:
    text = content if isinstance(content, str) else json.dumps(content, indent=2)
    return {"file_path": path, "written_at": make_timestamp(), "file_text": text}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = TABLE_SCHEMAS[name].replace("timestamp", "timestamptz")
    columns = columns.replace(
        "array<struct<lon: double, lat: double>>", "struct(lon double, lat double)[]"
    )
    with duckdb.connect() as connection:
        schema = (
            connection.sql(f"CREATE TABLE shape ({columns}); FROM shape")
            .to_arrow_table()
            .schema
        )
    return pa.Table.from_pylist(rows, schema)


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame for the named input table, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except ``taxa``, which defaults to ``TAXA``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, {"taxa": TAXA, **tables}.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return [
        non_float_keys,
        [float(f"{round(value, 7):.9g}") for value in row if isinstance(value, float)],
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted ascending with nulls last, optionally selecting only the given columns."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(actual, expected, tolerance: float = 2e-9) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance), (
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (actual_row, expected_row)


def _normalize_value(column_name: str, value):
    if isinstance(value, datetime.datetime):
        return (
            value.astimezone(datetime.UTC).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
    if column_name in _JSON_COLUMNS:
        try:
            return json.dumps(json.loads(value))
        except ValueError:
            return value
    return value


def to_tuples(result: pa.Table) -> list[tuple]:
    return [
        tuple(_normalize_value(*item) for item in row.items())
        for row in result.to_pylist()
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def data_files(folder: str) -> list[Path]:
    """List data files recursively, skipping the hidden and metadata files that Spark ignores."""
    return sorted(
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and not path.name.startswith((".", "_"))
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute the DataFrame and sum the rounded row counts reported for its shuffle stages."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


def count_spark_jobs(spark, action) -> int:
    """Call ``action`` and return the number of Spark jobs it triggers."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context._jsc.sc().statusTracker().getJobIdsForTag(tag))


def find_connected_components(edges) -> set[frozenset]:
    """Return the node set of each connected component, using breadth-first search."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    components = set()
    while adjacency:
        visited, frontier = set(), {next(iter(adjacency))}
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(adjacency.pop(node) for node in frontier)) - visited
            )
        components.add(frozenset(visited))
    return components


def group_nodes_by_label(node_labels) -> set[frozenset]:
    """Group (node, label) pairs into one node set per label, excluding null labels."""
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return {
        frozenset(nodes) for label, nodes in nodes_by_label.items() if label is not None
    }
