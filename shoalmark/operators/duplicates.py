"""Detection of cross-dataset duplicates: sightings published under different ids, which deduplication by id misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from shoalmark.functions.columns import prevent_inlining
from shoalmark.functions.geo import grid_cell
from shoalmark.operators.cells import index_points
from shoalmark.operators.chains import (
    cluster_connected_points,
    filter_cross_source_candidates,
)
from shoalmark.operators.components import connected_components
from shoalmark.operators.joins import HOT_KEY_ROWS, join_skewed
from shoalmark.operators.overlaps import count_shared_items, join_owner_attributes
from shoalmark.schemas import COORDINATE_COLUMNS, RECORD_KEY
from shoalmark.sources.scratch import materialize

EVENT_KEY = [*COORDINATE_COLUMNS, "event_date", "species_key"]


def deduplicate_across_datasets(facts: DataFrame) -> DataFrame:
    """For each event, keep the facts from the dataset with the most rows, plus any with a null ``dataset_id``.

    ``n_datasets`` counts the datasets containing the event. Most events appear in only one and need no deduplication,
    so only the others are joined back to the facts, along with the hot keys that the skew join needs to identify.
    """
    priority = when(
        isnotnull("dataset_id"),
        struct((-col("n")).alias("fewer_is_later"), "dataset_id"),
    )
    preferred_datasets = (
        facts.groupBy(*EVENT_KEY, "dataset_id")
        .agg(count("*").alias("n"))
        .groupBy(*EVENT_KEY)
        .agg(
            F.min(priority).dataset_id.alias("winner"),
            count("dataset_id").alias("n_datasets"),
            F.sum("n").alias("n"),
        )
        .filter((col("n_datasets") != 1) | (col("n") >= HOT_KEY_ROWS))
    )
    joined = join_skewed(
        facts, materialize(preferred_datasets), EVENT_KEY, "n", how="left"
    )
    return joined.filter(
        coalesce(col("dataset_id") == col("winner"), lit(True))
    ).select(
        "occurrence_id",
        "species_key",
        "event_date",
        *COORDINATE_COLUMNS,
        "dataset_id",
        coalesce("n_datasets", lit(1)).alias("n_datasets"),
    )


def measure_overlap(facts: DataFrame) -> DataFrame:
    """Return the event counts, shared event count and containment for each pair of datasets that share an event."""
    dataset_events = materialize(
        facts.filter(isnotnull("dataset_id"))
        .select(*EVENT_KEY, "dataset_id")
        .distinct()
    )
    event_counts = dataset_events.groupBy("dataset_id").agg(
        count("*").alias("n_events")
    )
    return join_owner_attributes(
        count_shared_items(dataset_events, EVENT_KEY, "dataset_id"), event_counts
    ).select(
        col("owner_a").alias("dataset_a"),
        col("owner_b").alias("dataset_b"),
        "n_events_a",
        "n_events_b",
        "n_shared",
        (col("n_shared") / least("n_events_a", "n_events_b")).alias("containment"),
    )


def find_similar_datasets(
    facts: DataFrame,
    min_similarity: float = 0.5,
    bands: int = 48,
    hashes_per_band: int = 4,
) -> DataFrame:
    """Find similar dataset pairs by the Jaccard similarity of their (species, month, one-degree cell) coverage.

    Banded MinHash LSH generates the candidates, which avoids pairing all datasets that share a common cell. With the
    defaults it misses about one pair in a thousand at similarity 0.6, and none with identical coverage. Candidates are
    then scored with theta sketches, which are exact up to 4,096 distinct keys and bound the cost per pair beyond that.
    """
    coverage_key = xxhash64(
        "species_key", "year", "month", *grid_cell(1).values()
    ).alias("unit")
    coverage = materialize(
        facts.filter(isnotnull("dataset_id"))
        .select("dataset_id", coverage_key)
        .distinct()
    )

    min_hashes = [
        F.min(xxhash64("unit", "band", lit(hash_index)))
        for hash_index in range(hashes_per_band)
    ]
    buckets = (
        coverage.withColumn("band", explode(sequence(lit(1), lit(bands))))
        .groupBy("dataset_id", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
    )
    candidate_pairs = count_shared_items(
        materialize(buckets), ["band", "bucket"], "dataset_id"
    )

    sketch = theta_sketch_agg("unit", 12)
    sketches = coverage.groupBy("dataset_id").agg(
        sketch.alias("units"), theta_sketch_estimate(sketch).alias("n")
    )
    intersection_size = theta_sketch_estimate(theta_intersection("units_a", "units_b"))
    similarity = least(
        col("n_both") / (col("n_a") + col("n_b") - col("n_both")), lit(1.0)
    )
    return (
        join_owner_attributes(candidate_pairs, sketches)
        .withColumn("n_both", prevent_inlining(intersection_size))
        .select("owner_a", "owner_b", similarity)
        .toDF("dataset_a", "dataset_b", "approx_similarity")
        .filter(col("approx_similarity") >= min_similarity)
    )


def cluster_near_duplicates(facts: DataFrame, radius_km: float = 1) -> DataFrame:
    """Transitively cluster records from different datasets with the same species and day that lie within the radius.

    Returns one row per record in a cluster of two or more, with the cluster's size and smallest occurrence id.
    """
    blocking_keys = ["species_key", "event_date"]
    non_null = facts.select("occurrence_id", *EVENT_KEY, "dataset_id").dropna()
    candidates = index_points(
        filter_cross_source_candidates(
            non_null, blocking_keys, radius_km, source="dataset_id"
        ).distinct()
    )
    clustered_points = cluster_connected_points(
        candidates, blocking_keys, radius_km, source="dataset_id"
    )
    memberships = materialize(
        clustered_points.filter(isnotnull("chain"))
        .select(*RECORD_KEY, "chain")
        .distinct()
    )

    # Merge point clusters (the "chain" column) that contain facts from the same record.
    records = materialize(
        memberships.groupBy(*RECORD_KEY).agg(
            F.min("chain").alias("node"), count("*").alias("n")
        )
    )
    shared_memberships = join_skewed(
        memberships, records.filter(col("n") > 1), RECORD_KEY, "n"
    )
    edges = shared_memberships.select(
        "species_key", col("chain").alias("src"), col("node").alias("dst")
    )
    point_clusters = materialize(
        records.groupBy("node")
        .agg(F.min("occurrence_id").alias("first_id"), count("*").alias("n_records"))
        .join(connected_components(edges, ["species_key"]), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    merged_clusters = point_clusters.groupBy("component").agg(
        F.min("first_id").alias("cluster_id"), F.sum("n_records").alias("cluster_size")
    )
    cluster_lookup = join_skewed(
        point_clusters, materialize(merged_clusters), ["component"], "cluster_size"
    )
    members = join_skewed(
        records, cluster_lookup.filter(col("cluster_size") > 1), ["node"], "n_records"
    )
    return members.select("species_key", "occurrence_id", "cluster_id", "cluster_size")
