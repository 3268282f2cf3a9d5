"""Apply vectorised Python functions to a text column in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from shoalmark.functions.columns import ColumnOrName

SLICE_BYTES = 1 << 20


def null_to_empty(text_col: ColumnOrName) -> Column:
    """Replace nulls with empty strings."""
    return coalesce(text_col, lit(""))


def sanitize_utf8(text_col: ColumnOrName) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(null_to_empty(text_col))


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` each over a string or binary array. Oversized values are never split."""
    ends = np.cumsum(pc.binary_length(values).to_numpy() + 64, dtype=np.int64)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, (ends[start - 1] if start else 0) + max_bytes, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text_col: ColumnOrName,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives an array of non-null texts and must return one result per text."""

    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, max_bytes):
                yield func(texts[chunk])

    return arrow_udf(compute_in_slices, result_type)(sanitize_utf8(text_col))
