"""Tests for the precision and recall of position repairs, using coordinate errors injected into the sample table."""

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, isnotnull, lit, pmod, when

from shoalmark.operators.audits import suggest_position_repairs
from shoalmark.plans import inputs
from shoalmark.schemas import COORDINATE_COLUMNS


def test_suggests_repairs_for_injected_coordinate_errors(spark, sample_dir):
    lat, lon = map(col, COORDINATE_COLUMNS)
    errors = {
        "swap": (lon, lat),
        "negate_longitude": (lat, -lon),
        "wrap_longitude": (lat, lon + 360),
    }
    error_type = get(lit(list(errors)), pmod(F.hash("occurrence_id"), 200))
    labeled_points = inputs.points(spark, sample_dir).withColumn(
        "occurrence_id", error_type
    )
    corrupted_columns = {
        name: coalesce(
            *(
                when(col("occurrence_id") == kind, coords[axis])
                for kind, coords in errors.items()
            ),
            name
        )
        for axis, name in enumerate(COORDINATE_COLUMNS)
    }
    # The sample table already contains coordinate errors, so evaluate only suggestions caused by the injected ones.
    baseline = suggest_position_repairs(labeled_points).select(*COORDINATE_COLUMNS)
    suggestions = (
        suggest_position_repairs(labeled_points.withColumns(corrupted_columns))
        .join(baseline, COORDINATE_COLUMNS, "left_anti")
        .collect()
    )
    n_correct = sum(row.repair == row.occurrence_id for row in suggestions)
    precision = n_correct / len(suggestions)
    recall = n_correct / labeled_points.filter(isnotnull("occurrence_id")).count()
    assert precision >= 0.95 and recall >= 0.7
