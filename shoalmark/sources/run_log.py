"""Append-only run logs: one row per run, with its parameters and metrics as columns."""

import datetime
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from shoalmark.sources.tables import append_new


def resolve_run_id(run_id: str | None = None) -> str:
    """Return ``run_id`` after validating that it is a safe directory name, or generate a time-sortable ID."""
    if run_id is None:
        return f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", run_id):
        raise ValueError(
            f"A run id may hold only letters, digits, dots, hyphens and underscores: {run_id!r}"
        )
    return run_id


def log_run(
    metrics: DataFrame,
    path: str,
    run_id: str | None = None,
    key: Sequence[str] = (),
    **parameters,
) -> None:
    """Append a run's parameters and metrics to the log, unless the run is already logged.

    For a run with multiple rows, ``key`` lists the columns that uniquely identify each row.
    """
    records = metrics.select(
        lit(resolve_run_id(run_id)).alias("run_id"),
        current_timestamp().alias("recorded_at"),
        *(lit(value).alias(name) for name, value in parameters.items()),
        "*",
    )
    append_new(records, path, ["run_id", *key])
