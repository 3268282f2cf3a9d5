"""Helpers for naming, comparing and ordering columns."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, explode, isnull, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def prevent_inlining(value: Column) -> Column:
    """Keep Spark from inlining an expensive expression into downstream filters. Use the result as a new column."""
    return explode(array(value))


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def min_row_struct(columns: Sequence[str]) -> Column:
    """Aggregate a group to its first row in ``nulls_last`` order, as a struct containing the given columns."""
    fields = [
        field
        for name in columns
        for field in (isnull(name).alias(f"_no_{name}"), col(name))
    ]
    return F.min(struct(*fields))
