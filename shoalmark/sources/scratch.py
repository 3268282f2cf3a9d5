"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoalmark.sources.filesystem import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application or the ``scratch_scope``.

    Only a session that runs in one process may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.gettempdir()
    temp_dir = TemporaryFolder(spark, checkpoint_dir, f"shoalmark-{purpose}")
    if (scope := _scope.get()) is not None:
        scope.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits. Streams use one scope per micro-batch."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, in its own session or the given one.

    This truncates the lineage like ``checkpoint()``. Using Parquet also enables column pruning in later scans
    and gives the planner accurate size statistics for choosing join strategies.
    """
    spark = spark or df.sparkSession
    path = scratch_dir(spark, "rows")
    df.write.mode("append").parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
