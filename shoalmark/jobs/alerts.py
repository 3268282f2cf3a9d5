"""Anomaly alert change log: each weekly run records only newly raised, reversed or withdrawn alerts."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    when,
)

from shoalmark.lake import ALERTS, Lake
from shoalmark.operators import anomalies
from shoalmark.operators.ranking import first_per_group
from shoalmark.operators.snapshots import counts_as_of, get_snapshot_dates_by_species
from shoalmark.schemas import MART_KEY, SERIES_KEY
from shoalmark.sources.keyed_table import KeyedTable
from shoalmark.sources.scratch import materialize

_SCHEMA = (
    "run_date date, ocean_basin string, scientific_name string, year bigint, month bigint, "
    "change_type string, direction string, sighting_count bigint"
)
_ALERT = ["run_date", *MART_KEY]


def _table(lake: Lake) -> KeyedTable:
    """Return the alert table, keyed by run date.

    Each run also writes a placeholder row, so that a rerun with no changes still overwrites its previous output.
    """
    return KeyedTable(lake.spark, lake.path(ALERTS), _SCHEMA, ["run_date"])


def read_alert_log(lake: Lake) -> DataFrame:
    """Read all recorded alert changes, excluding placeholder rows."""
    return _table(lake).read().filter(isnotnull("change_type"))


def get_active_alerts(alert_log: DataFrame) -> DataFrame:
    """Return the alerts that are still active after replaying the given log rows."""
    latest = first_per_group(alert_log, MART_KEY, [desc("run_date")])
    return latest.filter(col("change_type") != "withdrawn").select(
        *MART_KEY, "direction"
    )


def _compute_alert_changes(
    counts: DataFrame, active_alerts: DataFrame, run_dates: Sequence[datetime.date]
) -> DataFrame:
    """Score all runs in one pass and diff each against the previous run, or ``active_alerts`` for the first."""
    keys = ["run_date", *SERIES_KEY]
    alerts = anomalies.list_anomalies(anomalies.score_months(counts, keys), keys)
    alerts = materialize(alerts.select(*_ALERT, "direction"))
    next_run = get(
        lit(list(run_dates)),
        array_position(lit(list(run_dates)), col("run_date")).cast("int"),
    )
    previous_alerts = alerts.withColumn("run_date", next_run).filter(
        isnotnull("run_date")
    )
    previous_alerts = previous_alerts.unionByName(
        active_alerts.withColumn("run_date", lit(run_dates[0]))
    )

    direction = col("direction")
    prev_direction = col("before")
    joined = alerts.join(
        previous_alerts.withColumnRenamed("direction", "before"), _ALERT, "full"
    )
    changed = joined.filter(~direction.eqNullSafe(prev_direction))
    return changed.join(counts, _ALERT, "left").select(
        *_ALERT,
        when(prev_direction.isNull(), "raised")
        .when(direction.isNull(), "withdrawn")
        .otherwise("reversed")
        .alias("change_type"),
        coalesce(direction, prev_direction).alias("direction"),
        coalesce("sighting_count", lit(0)).alias("sighting_count"),
    )


def record_alert_changes(lake: Lake, records: DataFrame) -> DataFrame:
    """Record a run for each unprocessed ingest date and return the alert log. ``records`` must hold all snapshots.

    A run uses each species' latest snapshot as of the run date. A late-arriving snapshot affects all runs on or after
    its date, so those runs are recomputed in the same commit.
    """
    table, snapshot_dates = _table(lake), get_snapshot_dates_by_species(records)
    processed = table.commit_info().get("days", {})
    if new_dates := {
        day
        for species in snapshot_dates
        for day in snapshot_dates[species]
        if day not in processed.get(species, ())
    }:
        snapshot_dates = {
            species: sorted(
                {*processed.get(species, ()), *snapshot_dates.get(species, ())}
            )
            for species in {*processed, *snapshot_dates}
        }
        pending_dates = {
            day
            for dates in snapshot_dates.values()
            for day in dates
            if day >= min(new_dates)
        }
        run_dates = sorted(map(datetime.date.fromisoformat, pending_dates))
        active_alerts = get_active_alerts(
            read_alert_log(lake).filter(col("run_date") < run_dates[0])
        )
        changes = _compute_alert_changes(
            materialize(counts_as_of(records, run_dates)), active_alerts, run_dates
        )
        run_placeholders = lake.spark.range(1).select(
            explode(lit(run_dates)).alias("run_date")
        )
        table.upsert(
            changes.unionByName(run_placeholders, allowMissingColumns=True),
            days=snapshot_dates,
        )
    return read_alert_log(lake)
