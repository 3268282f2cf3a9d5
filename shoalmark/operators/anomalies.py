"""Anomaly detection: flag months whose residual, after removing trend and seasonality, is far from the series mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    format_string,
    isnull,
    lit,
    max_by,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from shoalmark.functions.dates import month_index, month_start
from shoalmark.operators.decomposition import StlSettings, decompose
from shoalmark.operators.joins import broadcast_if_small, repartition_across_cores
from shoalmark.operators.ranking import with_row_numbers
from shoalmark.operators.series import fill_gaps, select_series, filter_by_min_history
from shoalmark.schemas import MART_KEY, SERIES_KEY
from shoalmark.sources.scratch import materialize

THRESHOLD_STD = 2.0

# Prevents exact ties, and the floating-point noise of a perfect fit, from being flagged.
_TOLERANCE = 1e-6

# Minimum fraction of observed months for robust fitting. Below it, the fit would discard the sightings as outliers.
_ROBUST_COVERAGE = 0.75


def _get_eligible_series(
    mart: DataFrame, keys: Sequence[str], settings: StlSettings
) -> DataFrame:
    return filter_by_min_history(
        repartition_across_cores(select_series(mart, keys), *keys),
        keys,
        settings.min_months,
    )


def _exceeds_threshold(deviation: Column, threshold_std: Column | float) -> Column:
    return deviation > threshold_std * col("std_residual") + _TOLERANCE


def _deviation() -> Column:
    return col("residual") - col("mean_residual")


def flag_residuals(
    components: DataFrame, keys: Sequence[str], threshold_std: float = THRESHOLD_STD
) -> DataFrame:
    """Add ``mean_residual`` and population ``std_residual`` per series, and an ``is_anomaly`` flag per month."""
    window = Window.partitionBy(*keys)
    moments = {
        "mean_residual": avg("residual").over(window),
        "std_residual": stddev_pop("residual").over(window),
    }
    return components.withColumns(moments).withColumn(
        "is_anomaly", _exceeds_threshold(F.abs(_deviation()), threshold_std)
    )


def score_months(
    mart: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    threshold_std: float = THRESHOLD_STD,
    settings: StlSettings = StlSettings(),
) -> DataFrame:
    """Decompose each series with at least two seasonal cycles of observed months, and flag its anomalies.

    Missing months are skipped, so the observed months are treated as consecutive.
    """
    return flag_residuals(
        decompose(_get_eligible_series(mart, keys, settings), keys, settings),
        keys,
        threshold_std,
    )


def score_gap_filled_months(
    mart: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    threshold_std: float = THRESHOLD_STD,
    settings: StlSettings = StlSettings(),
) -> DataFrame:
    """Like ``score_months``, but zero-fill missing months, so they preserve seasonal alignment and can be flagged."""
    gap_filled = fill_gaps(_get_eligible_series(mart, keys, settings), keys)
    use_robust_fit = col("n_observed") >= _ROBUST_COVERAGE * count("*").over(
        Window.partitionBy(*keys)
    )
    return flag_residuals(
        decompose(gap_filled, keys, settings, use_robust_fit), keys, threshold_std
    )


def summarize_series(scored: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the month count, anomaly count, and residual mean and standard deviation of each scored series."""
    return scored.groupBy(*keys).agg(
        count("*").alias("n_months"),
        count_if("is_anomaly").alias("anomaly_count"),
        bround(F.max("mean_residual"), 4).alias("mean_residual"),
        bround(F.max("std_residual"), 4).alias("std_residual"),
    )


def list_anomalies(scored: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the anomalous months with their ``z_score`` and ``direction``."""
    return scored.filter("is_anomaly").select(
        *keys,
        "year",
        "month",
        "sighting_count",
        try_divide(_deviation(), "std_residual").alias("z_score"),
        when(_deviation() > 0, "high").otherwise("low").alias("direction"),
    )


def group_episodes(anomalies: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Group the output of ``list_anomalies`` into episodes of consecutive months with the same direction."""
    group_keys = [*keys, "direction"]
    # Gaps and islands: the month index minus the row number is constant within a run of consecutive months.
    episode_id = month_index() - row_number().over(
        Window.partitionBy(*group_keys).orderBy("year", "month")
    )
    return (
        anomalies.withColumn("episode", episode_id)
        .groupBy(*group_keys, "episode")
        .agg(
            F.min(month_start()).alias("first_month"),
            F.max(month_start()).alias("last_month"),
            count("*").alias("n_months"),
            F.sum("sighting_count").alias("sighting_count"),
            max_by("z_score", F.abs("z_score")).alias("peak_z_score"),
        )
        .drop("episode")
    )


def sweep_thresholds(
    scored: DataFrame, thresholds: Sequence[float], keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Count the high and low anomalies at each threshold, reusing a single decomposition."""
    return (
        scored.withColumn(
            "threshold_std",
            explode(lit([float(threshold) for threshold in thresholds])),
        )
        .groupBy(*keys, "threshold_std")
        .agg(
            count_if(_exceeds_threshold(_deviation(), col("threshold_std"))).alias(
                "n_high"
            ),
            count_if(_exceeds_threshold(-_deviation(), col("threshold_std"))).alias(
                "n_low"
            ),
        )
    )


def compute_run_metrics(
    mart: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mart's ``total_rows`` (scored or not) and the summary's ``total_anomalies`` and ``groups_scored``."""
    mart_rows = mart.select(*by, lit(None).cast("long").alias("anomaly_count"))
    return (
        mart_rows.unionByName(summary.select(*by, "anomaly_count"))
        .groupBy(*by)
        .agg(
            count_if(isnull("anomaly_count")).alias("total_rows"),
            coalesce(F.sum("anomaly_count"), lit(0)).alias("total_anomalies"),
            count("anomaly_count").alias("groups_scored"),
        )
    )


def format_report_lines(summary: DataFrame) -> DataFrame:
    """Format a report line for each scored series and add the overall anomaly count."""
    return summary.select(
        *SERIES_KEY,
        "anomaly_count",
        format_string("%s / %s: %d anomalies", *SERIES_KEY, "anomaly_count").alias(
            "report_line"
        ),
        summary.agg(F.sum("anomaly_count")).scalar().alias("total_anomalies"),
    )


def attribute_to_datasets(facts: DataFrame) -> DataFrame:
    """Break down each anomalous month by dataset: count, share, rank and whether the dataset is new to the series."""
    dataset_counts = materialize(
        facts.groupBy(*MART_KEY, "dataset_id").agg(count("*").alias("n_sightings"))
    )
    mart = dataset_counts.groupBy(*MART_KEY).agg(
        F.sum("n_sightings").alias("sighting_count")
    )
    anomalies = materialize(
        score_months(mart).filter("is_anomaly").select(*MART_KEY, "sighting_count")
    )
    first_month_index = F.min(month_index()).over(
        Window.partitionBy("dataset_id", *SERIES_KEY)
    )
    contributions = (
        dataset_counts.withColumn("is_first_month", month_index() == first_month_index)
        .join(broadcast_if_small(anomalies), MART_KEY)
        .withColumn("share", col("n_sightings") / col("sighting_count"))
    )
    order = [desc("n_sightings"), asc_nulls_last("dataset_id")]
    ranked = with_row_numbers(contributions, "dataset_rank", order, by=MART_KEY)
    return ranked.select(
        *MART_KEY,
        "dataset_id",
        "n_sightings",
        "share",
        "dataset_rank",
        "is_first_month",
    )


def find_spikes(
    counts: DataFrame,
    keys: Sequence[str],
    lookback_years: int = 5,
    min_observed: int = 3,
) -> DataFrame:
    """Find months far above the mean of the same calendar month in preceding years, counting missing years as 0.

    This needs no decomposition or later months, so it can be evaluated as sightings arrive.
    """
    lookback_window = (
        Window.partitionBy(*keys, "month")
        .orderBy("year")
        .rangeBetween(-lookback_years, -1)
    )
    n_observed = count("*").over(lookback_window)
    mean = avg("sighting_count").over(lookback_window)
    # Adjust the variance of the observed years to include the missing years as zeros.
    coverage = n_observed / lookback_years
    variance = coverage * (
        var_pop("sighting_count").over(lookback_window) + (1 - coverage) * mean * mean
    )
    baselines = counts.withColumns(
        {
            "n_observed": n_observed,
            "baseline_mean": F.sum("sighting_count").over(lookback_window)
            / lookback_years,
            "baseline_std": sqrt(variance),
        }
    )
    threshold = col("baseline_mean") + THRESHOLD_STD * col("baseline_std") + _TOLERANCE
    spikes = baselines.filter(
        (col("n_observed") >= min_observed) & (col("sighting_count") > threshold)
    )
    return spikes.select(
        *counts.columns,
        "baseline_mean",
        F.round("baseline_std", 9).alias("baseline_std"),
    )
