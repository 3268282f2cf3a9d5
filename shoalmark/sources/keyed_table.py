"""A table whose upsert cost scales with the size of the change rather than the size of the table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit

from shoalmark.operators.joins import (
    SizedLookup,
    can_share_bloom_filter,
    join_with_bloom_filter,
    measured,
    size_metrics,
)
from shoalmark.sources.tables import empty_table
from shoalmark.sources.versioned import VersionedTable

MAX_SEGMENTS = 8


class KeyedTable(VersionedTable):
    """A merge-on-read table: each upsert appends a segment, and each key is read from the latest segment containing it.

    Null key values are allowed, except in the ``partition_by`` columns, which must be part of the key. Segments are
    compacted when their count exceeds ``max_segments`` to keep reads cheap. Each commit records key size statistics
    for all segments except the base segment, which reads use to choose a join strategy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        max_segments: int = MAX_SEGMENTS,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)
        self._max_segments = max_segments

    def read(
        self, version: int | None = None, marks: SizedLookup | None = None
    ) -> DataFrame:
        """Return the latest rows for each key as of ``version`` (the current version by default).

        ``marks`` is a lookup of extra columns to left-join on the key; unmatched rows get nulls. It must not contain
        keys written by this version.
        """
        return self._merge(self.commit_info(version), marks)

    def segments_in_use(self, version: int | None = None) -> list[str]:
        """Return the version's segments plus the one it wrote, which ``written_since`` reads even after compaction."""
        info = self.commit_info(version)
        return [*info["segments"], info["written"]] if "written" in info else []

    def key_figures(self, keys_df: DataFrame) -> list[Column]:
        """Return aggregate expressions for the size and distinct partition values of the keys in ``keys_df``."""
        partition_aggs = [collect_set(name).alias(name) for name in self._partition_by]
        return [*size_metrics(keys_df.select(*self.key)), *partition_aggs]

    def lookup(
        self,
        keys_df: DataFrame,
        version: int | None = None,
        figures: Mapping | None = None,
    ) -> DataFrame:
        """Return the rows matching the keys in ``keys_df``, pruning partitions and filtering before any shuffle.

        To avoid an extra scan of ``keys_df``, pass the ``key_figures`` metrics observed during its write as ``figures``.
        """
        return self._newest(self._segments(version), keys_df, figures)

    def written_since(self, version: int) -> DataFrame:
        """Return the current rows for the keys upserted after ``version``."""
        later_versions = range(version + 1, self.version() + 1)
        return self._newest([self.commit_info(v)["written"] for v in later_versions])

    def upsert(self, rows: DataFrame, **metadata) -> None:
        """Replace all rows for the given keys in a single commit.

        ``metadata`` entries persist in ``commit_info`` until a later commit overwrites them.
        """
        parent = self.commit_info()
        segments, key_sizes = parent.get("segments", []), dict(
            parent.get("key_sizes", {})
        )
        if segments:
            new_segment, key_size = self._write_measured(rows)
            key_sizes[new_segment] = key_size
        else:
            new_segment = self._write_segment(rows)
        segments = segments + ([new_segment] if self._folder.size(new_segment) else [])
        layout = {
            "segments": segments,
            "key_sizes": {
                name: key_sizes[name] for name in segments if name in key_sizes
            },
        }
        if len(segments) > self._max_segments:
            layout = self._compact(layout)
        self._commit(parent, **layout, written=new_segment, **metadata)

    def replace(self, rows: DataFrame, **metadata) -> None:
        """Overwrite the entire table in a single commit."""
        parent = self.commit_info()
        new_segment = self._write_segment(rows)
        self._commit(
            parent,
            segments=[new_segment],
            key_sizes={},
            written=new_segment,
            **metadata
        )

    def _segments(self, version: int | None) -> list[str]:
        return self.commit_info(version).get("segments", [])

    def _write_measured(self, rows: DataFrame) -> tuple[str, dict]:
        """Write a segment and return its name and key size statistics."""
        self._require_schema(rows.schema.simpleString())
        observation = Observation()
        segment = self._write_segment(
            rows.observe(observation, *size_metrics(rows.select(*self.key)))
        )
        return segment, observation.get

    def _compact(self, layout: Mapping) -> dict:
        """Compact the delta segments into one, rewriting the base segment only once they total at least half its size."""
        base, *deltas = layout["segments"]
        if sum(map(self._folder.size, deltas)) < self._folder.size(base) / 2:
            compacted, key_size = self._write_measured(self._newest(deltas))
            return {"segments": [base, compacted], "key_sizes": {compacted: key_size}}
        return {"segments": [self._write_segment(self._merge(layout))], "key_sizes": {}}

    def _keys_of(self, segments: list[str], sizes: Mapping) -> SizedLookup:
        """Return the segments' keys as a sized lookup, scanning for their size only if commit statistics are missing."""
        keys_df = reduce(
            DataFrame.unionByName, map(self._read_segment, segments)
        ).select(*self.key)
        if any(name not in sizes for name in segments):
            return measured(keys_df)
        return SizedLookup(
            keys_df,
            *(
                sum(sizes[name][metric] for name in segments)
                for metric in ("n_rows", "n_bytes")
            )
        )

    def _merge(self, layout: Mapping, marks: SizedLookup | None = None) -> DataFrame:
        """Return the latest rows like ``_newest``, but only anti-join the large base segment against the delta keys."""
        segments = layout.get("segments", [])
        if len(segments) < 2:
            rows = self._newest(segments)
        else:
            base_df = self._read_segment(segments[0])
            deltas = segments[1:]
            delta_keys = self._keys_of(deltas, layout.get("key_sizes", {}))
            delta_df = self._newest(deltas)
            if (
                marks
                and not delta_keys.is_small
                and deltas == [layout["written"]]
                and can_share_bloom_filter(delta_keys, marks)
            ):
                return self._drop_and_mark(base_df, delta_keys, marks).unionByName(
                    delta_df, allowMissingColumns=True
                )
            rows = join_with_bloom_filter(
                base_df, delta_keys, self.key, "left_anti"
            ).unionByName(delta_df)
        return join_with_bloom_filter(rows, marks, self.key, "left") if marks else rows

    def _drop_and_mark(
        self, rows: DataFrame, delta_keys: SizedLookup, marks: SizedLookup
    ) -> DataFrame:
        """Drop the rows matching ``delta_keys`` and add the ``marks`` columns. The two lookups must have disjoint keys.

        Both are applied in a single join, because each join against a large lookup costs an extra scan.
        """
        keys_df = delta_keys.rows.withColumn("_replaced", lit(True)).unionByName(
            marks.rows, allowMissingColumns=True
        )
        combined = SizedLookup(
            keys_df,
            delta_keys.n_rows + marks.n_rows,
            delta_keys.n_bytes + marks.n_bytes,
        )
        return (
            join_with_bloom_filter(rows, combined, self.key, "left")
            .filter(isnull("_replaced"))
            .drop("_replaced")
        )

    def _newest(
        self,
        segments: list[str],
        keys_df: DataFrame | None = None,
        figures: Mapping | None = None,
    ) -> DataFrame:
        if not segments:
            return empty_table(self.spark, self.schema)
        segment_dfs = [
            self._read_segment(name).withColumn("_segment", lit(idx))
            for idx, name in enumerate(segments)
        ]
        rows = reduce(DataFrame.unionByName, segment_dfs)
        if keys_df is not None:
            figures = figures or keys_df.agg(*self.key_figures(keys_df)).first()
            for name in self._partition_by:
                rows = rows.filter(col(name).isin(figures[name]))
            rows = join_with_bloom_filter(
                rows,
                measured(keys_df.select(*self.key), figures),
                self.key,
                "left_semi",
            )
        if len(segments) > 1:
            latest_segment = F.max("_segment").over(Window.partitionBy(*self.key))
            rows = rows.withColumn("_newest", latest_segment).filter(
                col("_segment") == col("_newest")
            )
        return rows.select(*self.schema.names)
