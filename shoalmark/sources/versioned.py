"""Parquet tables with atomic writes and a fixed schema.

Rows are first staged in a segment, a new directory under ``data/`` that is not yet visible to readers. A commit is a
small file under ``log/`` that lists the segments in the new table version. An interrupted write therefore leaves the
table unchanged, and every past version stays readable. Each table expects one writer at a time.
"""

import bisect
import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoalmark.sources.filesystem import Folder
from shoalmark.sources.tables import restore_species_key


class SchemaMismatch(ValueError):
    """Raised when a writer's or reader's schema does not match the table's schema."""


class VersionedTable(ABC):
    """Manages a table's commit log and segments. Subclasses define how segments are combined on read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.path = str(path).rstrip("/")
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)

    @abstractmethod
    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version (the latest by default)."""

    @abstractmethod
    def segments_in_use(self, version: int | None = None) -> list[str]:
        """Return the segments referenced by the given version (the latest by default)."""

    def expired_folders(self, keep_versions: int = 10) -> list[str]:
        """Return the data directories no retained version references. They may be deleted while no writer is active."""
        retained_versions = range(self.version() + 1)[-keep_versions:]
        in_use = {
            segment
            for version in retained_versions
            for segment in self.segments_in_use(version)
        }
        return [
            f"{self._folder.path}/{name}"
            for name in self._folder.subfolders("data/*")
            if name not in in_use
        ]

    def version(self) -> int:
        """Return the latest version number, starting at 0, or -1 if there are no commits."""

        def is_uncommitted(version: int) -> bool:
            return not self._folder.exists(self._log_name(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(upper_bound), True, key=is_uncommitted) - 1

    def commit_info(self, version: int | None = None) -> dict:
        """Return a commit's metadata (the latest by default), or ``{"version": -1}`` before the first commit."""
        version = self.version() if version is None else version
        if version < 0:
            return {"version": -1}
        commit = json.loads(self._folder.read_text(self._log_name(version)))
        self._require_schema(commit["schema"])
        return commit

    def _commit(self, parent: dict, **changes) -> None:
        """Commit the version after ``parent``. Fails if a concurrent writer has already committed it."""
        commit = {
            **parent,
            **changes,
            "version": parent["version"] + 1,
            "schema": self.schema.simpleString(),
        }
        self._folder.publish_text(self._log_name(commit["version"]), json.dumps(commit))

    def _write_segment(self, df: DataFrame) -> str:
        self._require_schema(df.schema.simpleString())
        segment = f"data/{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self._folder.path}/{segment}", partitionBy=self._partition_by
        )
        return segment

    def _read_segment(self, segment: str) -> DataFrame:
        df = (
            self.spark.read.schema(self.schema)
            .parquet(f"{self._folder.path}/{segment}")
            .select(*self.schema.names)
        )
        return restore_species_key(df) if "species_key" in self._partition_by else df

    def _require_schema(self, actual_schema: str) -> None:
        if actual_schema != self.schema.simpleString():
            raise SchemaMismatch(
                f"{self._folder.path}: {actual_schema} is not {self.schema.simpleString()}"
            )

    @staticmethod
    def _log_name(version: int) -> str:
        return f"log/{version:010d}.json"
