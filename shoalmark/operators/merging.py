"""Change detection for record upserts, and incremental maintenance of the monthly mart."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from shoalmark.operators.joins import join_null_safe
from shoalmark.operators.models import MEASURE_COLUMNS, facts_of
from shoalmark.schemas import MART_KEY, RECORD_KEY, VALUE_COLUMNS

# The mart stores sums and counts instead of means so that a record's contribution can be retracted.
MART_TOTALS_SCHEMA = ", ".join(
    [
        "ocean_basin string, scientific_name string, year bigint, month bigint, sighting_count bigint",
        *(
            f"sum_{name} double, n_{name} bigint, n_nonzero_{name} bigint"
            for name in MEASURE_COLUMNS
        ),
    ]
)

# A sum this small relative to the magnitude of its terms has lost too much precision to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


def join_stored_records(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a ``new`` struct of each incoming row's values and an ``old`` struct of its stored values (null if none)."""
    stored_values = stored.select(*RECORD_KEY, struct(*VALUE_COLUMNS).alias("old"))
    # Use the same null-safe join keys as the table lookup to avoid shuffling its rows a second time.
    return join_null_safe(incoming, stored_values, RECORD_KEY, "left").withColumn(
        "new", struct(*VALUE_COLUMNS)
    )


def label_merge_actions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Label each row as ``inserted``, ``updated`` or ``unchanged``. Unchanged rows keep only their unique key.

    Updated rows also carry their previous values in ``old``.
    """
    is_changed = ~col("old").eqNullSafe(col("new"))
    action = (
        when(isnull("old"), "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged")
    )
    changed_values = {name: when(is_changed, col(name)) for name in VALUE_COLUMNS}
    joined = join_stored_records(incoming, stored).withColumns(changed_values)
    return joined.select(
        *incoming.columns,
        action.alias("merge_action"),
        when(is_changed, col("old")).alias("old"),
    )


def to_signed_changes(joined: DataFrame) -> DataFrame:
    """Explode each changed row into its ``new`` values with ``sign`` 1 and its ``old`` values with ``sign`` -1."""
    changes = array(
        col("new").withField("sign", lit(1)), col("old").withField("sign", lit(-1))
    )
    return joined.filter(~col("new").eqNullSafe(col("old"))).select(
        inline(array_compact(changes))
    )


def _compute_contributions(records: DataFrame, sign: Column) -> DataFrame:
    contributions = [sign.alias("sighting_count")]
    for name, column in MEASURE_COLUMNS.items():
        value = coalesce(column, lit(0.0))
        contributions += [
            (sign * value).alias(f"sum_{name}"),
            when(isnotnull(column), sign).otherwise(0).alias(f"n_{name}"),
            when(value != 0, sign).otherwise(0).alias(f"n_nonzero_{name}"),
        ]
    return facts_of(records).select(*MART_KEY, *contributions)


def _sum_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in totals.columns if name not in MART_KEY]
    return totals.groupBy(*MART_KEY).agg(*sums, *extra_aggs)


def compute_mart_totals(records: DataFrame) -> DataFrame:
    """Aggregate records into the sums and counts from which the monthly mart is derived."""
    return _sum_totals(_compute_contributions(records, lit(1)))


def compute_mart_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate signed changes into up to two delta rows per mart group: one for additions and one for retractions."""
    contributions = _compute_contributions(changes, col("sign"))
    sums = [
        F.sum(name).alias(name)
        for name in contributions.columns
        if name not in MART_KEY
    ]
    return (
        contributions.groupBy(*MART_KEY, col("sighting_count").alias("sign"))
        .agg(*sums)
        .drop("sign")
    )


def apply_mart_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the output of ``compute_mart_deltas`` to the stored totals.

    ``is_inexact`` flags groups whose sums are numerically unreliable, e.g. after a very large fill value is corrected.
    """

    def is_inexact(name: str) -> Column:
        total = F.sum(f"sum_{name}")
        abs_sum = F.sum(F.abs(f"sum_{name}"))
        return (F.sum(f"n_nonzero_{name}") > 0) & (
            isnan(total) | (F.abs(total) <= _CANCELLATION_TOLERANCE * abs_sum)
        )

    def clear_rounding_error(name: str) -> Column:
        return when(col(f"n_nonzero_{name}") > 0, col(f"sum_{name}")).otherwise(0.0)

    updated = _sum_totals(
        stored.unionByName(deltas),
        reduce(or_, map(is_inexact, MEASURE_COLUMNS)).alias("is_inexact"),
    )
    return updated.withColumns(
        {f"sum_{name}": clear_rounding_error(name) for name in MEASURE_COLUMNS}
    )


def mart_from_totals(totals: DataFrame) -> DataFrame:
    """Build the monthly mart from totals by computing means and dropping groups with no sightings."""
    means = [
        try_divide(f"sum_{name}", f"n_{name}").alias(f"avg_{name}")
        for name in MEASURE_COLUMNS
    ]
    return totals.filter(col("sighting_count") > 0).select(
        *MART_KEY, "sighting_count", *means
    )
