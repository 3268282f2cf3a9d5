"""Read and write the series summary as CSV, for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession

from shoalmark.schemas import SERIES_KEY
from shoalmark.sources.tables import read_if_present

SUMMARY_SCHEMA = (
    "ocean_basin string, scientific_name string, n_months bigint, anomaly_count bigint, "
    "mean_residual double, std_residual double"
)

# RFC 4180 quoting without whitespace trimming, so that names round-trip exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_summary(summary: DataFrame, path: str) -> None:
    """Overwrite the summary, even with an empty one, so that stale results are never reported."""
    summary.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path, quoteAll=True)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved summary, or return an empty DataFrame if none exists."""
    summary = read_if_present(
        spark,
        path,
        SUMMARY_SCHEMA,
        "csv",
        multiLine=True,
        mode="FAILFAST",
        **_CSV_OPTIONS
    )
    return summary.fillna("", SERIES_KEY)
