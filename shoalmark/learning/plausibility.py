"""Anomaly scoring: how implausible each record is relative to the rest of the data."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    desc,
    element_at,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    quarter,
    struct,
    when,
    xxhash64,
)

from shoalmark.functions.geo import grid_cell
from shoalmark.learning.features import depth_band
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.ranking import with_running_totals
from shoalmark.schemas import COORDINATE_COLUMNS
from shoalmark.sources.scratch import materialize


class _Aspect(NamedTuple):
    """A binned feature (``band``), scored by its frequency among facts with the same ``context`` values."""

    band: Column
    context: list[Column]


def _build_aspects() -> dict[str, _Aspect]:
    def bucketize(name: str, width: float) -> Column:
        return when(
            isnotnull(name), floor(least(greatest(name, lit(-10)), lit(100)) / width)
        )

    def cell_id(degrees: float) -> Column:
        cell_x, cell_y = grid_cell(degrees).values()
        return cell_x * 1000 + cell_y

    species = col("species_key")
    latitude_band = floor(col("latitude") / 10)
    return {
        "place": _Aspect(cell_id(5), [species]),
        "season": _Aspect(col("month"), [species, cell_id(20)]),
        "depth": _Aspect(depth_band(), [species]),
        "temperature": _Aspect(
            bucketize("sea_surface_temp", 2), [latitude_band, quarter("event_date")]
        ),
        "salinity": _Aspect(bucketize("sea_surface_salinity", 1), [cell_id(20)]),
    }


def score_implausibility(facts: DataFrame) -> DataFrame:
    """Compute an anomaly score for each fact from its location, season, depth, temperature and salinity.

    For each aspect, the frequency of the fact's band within its context gives a surprisal in bits. Only the excess
    over the context's entropy counts, so high-entropy contexts and missing values are not penalized. ``score`` is the
    sum over all aspects, ``main_reason`` is the top contributor, and ``score_rank`` is 1 plus the number of facts with
    a higher score. Scores have two decimals, so ranks come from a small frequency table without sorting the facts.
    """
    aspects = _build_aspects()
    keyed = facts.select(
        "occurrence_id",
        "species_key",
        "dataset_id",
        "event_date",
        *COORDINATE_COLUMNS,
        *(
            struct(
                xxhash64(lit(name), *context).alias("context"), band.alias("band")
            ).alias(name)
            for name, (band, context) in aspects.items()
        ),
    )
    # Each aspect has a fixed number of bands, which bounds the window partition size.
    context_window = Window.partitionBy("context")
    frequency = col("count") / F.sum("count").over(context_window)
    entropy = -F.sum(col("share") * log2("share")).over(context_window)
    surprisals = (
        keyed.select(inline(array(*aspects)))
        .dropna()
        .groupBy("context", "band")
        .count()
        .withColumn("share", frequency)
        .select("context", "band", (-log2("share") - entropy).alias("bits"))
    )
    surprisals = broadcast_if_small(materialize(surprisals.filter(col("bits") > 0)))
    for name in aspects:
        condition = (col(name).context == col("context")) & (
            col(name).band == col("band")
        )
        keyed = keyed.join(surprisals, condition, "left").withColumn(
            f"{name}_bits", coalesce("bits", lit(0.0))
        )
        keyed = keyed.drop(name, *surprisals.columns)

    bits = [col(f"{name}_bits") for name in aspects]
    top_aspect = element_at(
        lit(list(aspects)), array_position(array(*bits), greatest(*bits)).cast("int")
    )
    scored = keyed.withColumn("score", ceil(100 * sum(bits)) / 100).withColumn(
        "main_reason", when(col("score") > 0, top_aspect)
    )
    ranks = with_running_totals(
        scored.groupBy("score").count(), [], [desc("score")], ["count"]
    )
    ranks = materialize(
        ranks.select("score", (col("count_before") + 1).alias("score_rank"))
    )
    return scored.join(broadcast_if_small(ranks), "score").select(
        *scored.columns, "score_rank"
    )
