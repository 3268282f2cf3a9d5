"""Read the text tables, each stored as ``<data_dir>/<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality`` (for a subset of the documents)
- ``pages``: ``page_id``, ``url``, ``html``
- ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from shoalmark.operators.joins import broadcast_if_small


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set, whose labels are reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def get_trusted_documents(
    docs: DataFrame, data_dir: str, max_rows: int | None = None
) -> DataFrame:
    """Return documents labelled as good, excluding the holdout set. If ``max_rows`` is set, sample by ID hash."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    ids = labels.filter((col("quality") == 1) & ~is_held_out()).select("doc_id")
    if max_rows is not None:
        ids = ids.orderBy(xxhash64("doc_id")).limit(max_rows)
    return docs.join(broadcast_if_small(ids), "doc_id", "left_semi")
