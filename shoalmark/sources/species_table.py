"""The cleaned (silver) table, in which each species' snapshot is replaced as a whole."""

import datetime
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, inline

from shoalmark.operators.ranking import first_per_group
from shoalmark.schemas import SILVER_SCHEMA, SNAPSHOT_KEY
from shoalmark.sources.tables import empty_table, read_if_present
from shoalmark.sources.versioned import VersionedTable

_LOG_ENTRY_SCHEMA = (
    "species_key: string, ingest_date: date, commit_no: bigint, "
    "rows_read: bigint, rows_written: bigint, rows_replaced: bigint"
)


class Snapshot(NamedTuple):
    """A species and ingest date, with the corresponding raw record count."""

    species_key: str
    ingest_date: datetime.date
    rows_read: int


def _insert_log_entry(
    log: list[dict], new_entry: dict, in_date_order: bool
) -> list[dict]:
    """Insert an entry into a species' log. Return it and any entries that now follow it, with new commit numbers."""
    pending_entries = [new_entry]
    while in_date_order and log and log[-1]["ingest_date"] > new_entry["ingest_date"]:
        pending_entries.insert(1, log.pop())
    for entry in pending_entries:
        log.append(
            {
                **entry,
                "commit_no": len(log),
                "rows_replaced": log[-1]["rows_written"] if log else 0,
            }
        )
    return log[-len(pending_entries) :]


class SpeciesTable(VersionedTable):
    """Holds one current snapshot per species, with a log of every published snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SILVER_SCHEMA, partition_by=SNAPSHOT_KEY)

    def read(self, version: int | None = None) -> DataFrame:
        """Read each species' current snapshot, at the latest or an earlier table version."""
        return self._rows_of(self.commit_info(version).get("current", {}).values())

    def read_as_of(self, as_of: datetime.date) -> DataFrame:
        """Read each species' most recently published snapshot with an ingest date on or before ``as_of``."""
        logs = (
            [entry for entry in log if entry["ingest_date"] <= str(as_of)]
            for log in self.snapshots().values()
        )
        return self._rows_of(entries[-1] for entries in logs if entries)

    def _rows_of(self, entries: Iterable[dict]) -> DataFrame:
        ids_by_segment: dict[str, list[str]] = {}
        for entry in entries:
            ids_by_segment.setdefault(entry["segment"], []).append(
                f"{entry['species_key']}/{entry['ingest_date']}"
            )
        snapshot_id = concat_ws("/", *SNAPSHOT_KEY)
        dfs = [
            self._read_segment(segment).filter(snapshot_id.isin(ids))
            for segment, ids in ids_by_segment.items()
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else empty_table(self.spark, self.schema)
        )

    def segments_in_use(self, version: int | None = None) -> list[str]:
        """Return the segments that contain a current snapshot."""
        return [
            entry["segment"]
            for entry in self.commit_info(version).get("current", {}).values()
        ]

    def snapshots(self) -> dict[str, list[dict]]:
        """Return each species' log entries, ordered by ``commit_no``."""
        entries: dict[str, list[dict]] = {}
        for version in range(self.version() + 1):
            for entry in self.commit_info(version)["published"]:
                entries.setdefault(entry["species_key"], [])[entry["commit_no"] :] = [
                    entry
                ]
        return entries

    def publish(
        self,
        cleaned_df: DataFrame,
        snapshots: Sequence[Snapshot],
        in_date_order: bool = False,
    ) -> list[dict]:
        """Write the snapshots in one job, commit once per ingest date, and return the new log entries.

        Each snapshot replaces its species' rows, even if it is empty. Other species are unaffected. With
        ``in_date_order``, a late-arriving snapshot is inserted into the log by ingest date, and later snapshots are
        recommitted after it without rewriting their data.
        """
        segment = self._write_segment(cleaned_df)
        counts = self._read_segment(segment).groupBy(*SNAPSHOT_KEY).count().collect()
        rows_written = {(species, day): count for species, day, count in counts}
        logs, entries = self.snapshots(), []
        for day in sorted({snapshot.ingest_date for snapshot in snapshots}):
            published = []
            for species, _, rows_read in (
                snapshot for snapshot in snapshots if snapshot.ingest_date == day
            ):
                row_counts = {
                    "rows_read": rows_read,
                    "rows_written": rows_written.get((species, day), 0),
                }
                entry = {
                    "species_key": species,
                    "ingest_date": day.isoformat(),
                    "segment": segment,
                    **row_counts,
                }
                published += _insert_log_entry(
                    logs.setdefault(species, []), entry, in_date_order
                )
            self._commit(
                self.commit_info(),
                current={key: log[-1] for key, log in logs.items()},
                published=published,
            )
            entries += published
        return entries

    def commit_log(self) -> DataFrame:
        """Return one row per published snapshot with its per-species commit number, row counts and ``is_current``."""
        schema = f"version bigint, published array<struct<{_LOG_ENTRY_SCHEMA}>>"
        log = read_if_present(self.spark, f"{self._folder.path}/log", schema, "json")
        entries = log.select("version", inline("published"))
        log = first_per_group(entries, ["species_key", "commit_no"], [desc("version")])
        latest_commit_no = F.max("commit_no").over(Window.partitionBy("species_key"))
        return log.drop("version").withColumn(
            "is_current", col("commit_no") == latest_commit_no
        )
