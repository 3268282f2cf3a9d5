"""Streaming monitors for the data quality of incoming records and for spikes in sightings.

Their state is one count per species and period, so it stays small even though it is never evicted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from shoalmark.functions.dates import parse_day
from shoalmark.functions.numbers import is_finite
from shoalmark.lake import Lake
from shoalmark.operators.anomalies import find_spikes
from shoalmark.operators.cleaning import is_valid, standardize_columns
from shoalmark.operators.models import facts_of
from shoalmark.operators.series import monthly_counts
from shoalmark.sources.keyed_table import KeyedTable
from shoalmark.streaming.base import Stream


class QualityWindows(Stream):
    """Counts raw records and data quality issues per species in one-hour windows that slide every 30 minutes."""

    name = "quality_windows"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = (
            "species_key string, window_start timestamp, "
            "n_records bigint, n_rejected bigint, n_undated bigint, n_no_sst bigint"
        )
        self.table = KeyedTable(
            lake.spark,
            self.home.path("windows"),
            schema,
            ["species_key", "window_start"],
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        windows = (
            standardize_columns(source)
            .groupBy("species_key", window("fetched_at", "1 hour", "30 minutes"))
            .agg(
                count("*").alias("n_records"),
                count_if(~is_valid()).alias("n_rejected"),
                count_if(parse_day("event_date").isNull()).alias("n_undated"),
                count_if(~is_finite("sea_surface_temp")).alias("n_no_sst"),
            )
            .withColumn("window_start", col("window.start"))
        )
        return (
            windows.select(*self.table.schema.names)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
        )

    def apply_batch(self, updated_windows: DataFrame, batch_id: int) -> None:
        """Upsert the updated windows. Each row holds the window's full counts, so replaying a batch is idempotent."""
        self.table.upsert(updated_windows, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class SurgeAlerts(Stream):
    """Maintains active alerts: monthly counts per basin and species far above that month in the previous five years."""

    name = "surge_alerts"
    _SERIES = ["ocean_basin", "species_key"]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = (
            "ocean_basin string, species_key string, year bigint, month bigint, "
            "sighting_count bigint, baseline_mean double, baseline_std double"
        )
        self.table = KeyedTable(
            lake.spark,
            self.home.path("alerts"),
            schema,
            [*self._SERIES, "year", "month"],
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        counts = monthly_counts(facts_of(source), self._SERIES)
        return counts.writeStream.outputMode("complete").foreachBatch(self.apply_batch)

    def apply_batch(self, counts: DataFrame, batch_id: int) -> None:
        """Recompute all alerts, because a late-arriving sighting changes the baselines of the next five years."""
        self.table.replace(find_spikes(counts, self._SERIES), batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
