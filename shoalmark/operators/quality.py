"""Declarative data quality checks. All checks on a table are evaluated in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from shoalmark.functions.labels import BASINS, OTHER
from shoalmark.operators.models import is_in_mart, aggregate_monthly


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls."""

    column: str
    name = "not_null"

    def offends(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues:
    """Check that a column contains only the listed values. Nulls pass; use ``NotNull`` to catch them."""

    column: str
    values: tuple[str, ...]
    name = "accepted_values"

    def offends(self) -> Column:
        return isnotnull(self.column) & ~col(self.column).isin(*self.values)


Check = NotNull | AcceptedValues

FACT_CHECKS = (
    NotNull("occurrence_id"),
    NotNull("latitude"),
    NotNull("longitude"),
    NotNull("ocean_basin"),
    AcceptedValues("ocean_basin", (*(box.name for box in BASINS), OTHER)),
)
MART_CHECKS = (NotNull("ocean_basin"), NotNull("sighting_count"))
RAW_RECORD_CHECKS = (
    NotNull("id"),
    NotNull("decimallatitude"),
    NotNull("decimallongitude"),
    NotNull("eventdate"),
    NotNull("scientificname"),
    AcceptedValues(
        "basisofrecord", ("HumanObservation", "MachineObservation", "PreservedSpecimen")
    ),
)


def _build_check_result(check: Check, n_rows: Column, n_failures: Column) -> Column:
    return struct(
        lit(check.name).alias("check_name"),
        lit(check.column).alias("column_name"),
        n_rows.alias("n_rows"),
        n_failures.alias("failures"),
        (n_failures == 0).alias("passed"),
    )


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check and ``by`` group, with ``n_rows``, ``failures`` and ``passed``."""
    results = [
        _build_check_result(check, count("*"), count_if(check.offends()))
        for check in checks
    ]
    return (
        df.groupBy(*by)
        .agg(array(*results).alias("outcomes"))
        .select(*by, inline("outcomes"))
    )


def check_models(facts: DataFrame, mart: DataFrame) -> DataFrame:
    """Run ``FACT_CHECKS`` on the facts and ``MART_CHECKS`` on the mart, and union the results."""
    fact_results = run_checks(facts, FACT_CHECKS).select(
        lit("fact").alias("model"), "*"
    )
    mart_results = run_checks(mart, MART_CHECKS).select(lit("mart").alias("model"), "*")
    return fact_results.unionByName(mart_results)


def check_facts_and_derived_mart(facts: DataFrame) -> DataFrame:
    """Like ``check_models``, but without a stored mart. Fact failures are counted in the same pass that derives it."""
    checks_by_alias = {
        f"failures_{index}": check for index, check in enumerate(FACT_CHECKS)
    }
    monthly = aggregate_monthly(
        facts,
        extra=[
            count_if(check.offends()).alias(name)
            for name, check in checks_by_alias.items()
        ],
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    in_mart = is_in_mart()
    fact_results = [
        _build_check_result(check, sum_or_zero("sighting_count"), sum_or_zero(name))
        for name, check in checks_by_alias.items()
    ]
    mart_results = [
        _build_check_result(
            check, count_if(in_mart), count_if(in_mart & check.offends())
        )
        for check in MART_CHECKS
    ]
    results_by_model = create_map(
        lit("fact"), array(*fact_results), lit("mart"), array(*mart_results)
    )
    results = monthly.agg(results_by_model.alias("by_model")).select(
        explode("by_model").alias("model", "outcomes")
    )
    return results.select("model", inline("outcomes"))
