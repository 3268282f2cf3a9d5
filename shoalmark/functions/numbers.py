"""Numeric parsing and validation. The pipeline treats non-finite values as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from shoalmark.functions.columns import ColumnOrName, as_column

# Stricter than Spark's cast, which also accepts "1d", "0x1p3", "NaN" and "Infinity".
_DECIMAL = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, or return null. Exponents and surrounding spaces are allowed."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL), finite(text.try_cast("double")))
