"""Staging, fact and mart models as chained, non-materialized SQL views that reflect their source at query time."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from shoalmark.functions.dates import DATE_ONLY_PATTERN
from shoalmark.functions.labels import BASINS, OTHER
from shoalmark.operators.models import MEASURE_COLUMNS, STAGING_COLUMNS
from shoalmark.schemas import MART_KEY


class ModelViews(NamedTuple):
    """Names of the staging, fact and mart views."""

    staging: str = "staging_occurrences"
    fact: str = "sighting_facts"
    mart: str = "monthly_basin_mart"


def _is_finite_sql(column: str) -> str:
    return f"{column} > double('-inf') AND {column} < double('inf')"


def _build_staging_sql(source: str) -> str:
    derived_columns = {
        "event_date": "event_day",
        "year": "bigint(year(event_day))",
        "month": "bigint(month(event_day))",
        **{
            name: f"if({_is_finite_sql(name)}, {name}, NULL)"
            for name in MEASURE_COLUMNS.values()
        },
    }
    date_expr = f"if(event_date RLIKE r'{DATE_ONLY_PATTERN}', try_cast(event_date AS date), NULL)"
    # The explode prevents Spark from re-parsing the date in every downstream filter.
    return f"""
        SELECT {", ".join(f"{derived_columns.get(name, name)} AS {name}" for name in STAGING_COLUMNS)}
        FROM (SELECT *, depth AS depth_m FROM {source})
        LATERAL VIEW explode(array({date_expr})) AS event_day
        WHERE {_is_finite_sql("latitude")} AND {_is_finite_sql("longitude")}"""


def _build_fact_sql(staging_view: str) -> str:
    basin_cases = " ".join(
        f"WHEN longitude BETWEEN {west} AND {east} AND latitude BETWEEN {south} AND {north} THEN '{name}'"
        for name, west, east, south, north in BASINS
    )
    return f"""
        SELECT *, CASE {basin_cases} ELSE '{OTHER}' END AS ocean_basin
        FROM {staging_view}
        WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND event_date IS NOT NULL"""


def _build_mart_sql(fact_view: str) -> str:
    group_keys = ", ".join(MART_KEY)
    avg_exprs = ", ".join(
        f"avg({column}) AS avg_{name}" for name, column in MEASURE_COLUMNS.items()
    )
    return f"""
        SELECT {group_keys}, count(*) AS sighting_count, {avg_exprs}
        FROM {fact_view}
        WHERE ocean_basin != '{OTHER}'
        GROUP BY {group_keys} ORDER BY {group_keys}"""


def publish_views(
    spark: SparkSession,
    source: str,
    views: ModelViews = ModelViews(),
    temporary: bool = False,
) -> None:
    """Create or replace the model views over the ``source`` table, as catalog views or session-scoped temporary views.

    Any temporary view with the same name is dropped, since it would shadow the catalog view.
    """
    for name, query in zip(
        views,
        (
            _build_staging_sql(source),
            _build_fact_sql(views.staging),
            _build_mart_sql(views.fact),
        ),
    ):
        if not temporary:
            spark.catalog.dropTempView(name)
        spark.sql(
            f"CREATE OR REPLACE {'TEMPORARY' if temporary else ''} VIEW {name} AS {query}"
        )
