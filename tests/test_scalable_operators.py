"""Tests for generic operators against brute-force results, with low thresholds to exercise large-data code paths."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc

from shoalmark.operators import joins
from shoalmark.operators.components import connected_components
from shoalmark.operators.joins import (
    broadcast_if_small,
    join_skewed,
    join_with_bloom_filter,
    join_null_safe,
)
from shoalmark.operators.overlaps import count_shared_items
from shoalmark.operators.ranking import (
    exact_quantiles,
    with_row_numbers,
    with_running_totals,
)
from tests.support import (
    assert_same_rows,
    find_connected_components,
    group_nodes_by_label,
    physical_plan,
    rows,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def random_skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot", "hot", None, f"g{rng.randrange(30)}"])


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(0)
    data = [
        (random_skewed_key(rng), position, rng.randint(0, 3)) for position in range(600)
    ]
    prefix_sums, totals = [], Counter()
    for group, _, weight in reversed(data):
        prefix_sums.append(totals[group])
        totals[group] += weight
    result = with_running_totals(
        spark.createDataFrame(data, "g string, place int, w int"),
        ["g"],
        [desc("place")],
        ["w"],
    )
    assert_same_rows(
        result.collect(),
        [
            (*row, prefix_sum, totals[row[0]])
            for row, prefix_sum in zip(data, prefix_sums[::-1])
        ],
    )


def test_row_numbers_follow_code_point_order(spark):
    texts = ["", "a", "B", "é", "\uffee", "\U0001f422", *map(str, range(300))]
    numbered = with_row_numbers(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "no",
        ["text"],
    )
    assert rows(numbered, "no", "text") == list(enumerate(sorted(texts), 1))


def test_quantile_interpolation_matches_numpy(spark):
    rng = random.Random(1)
    data = [
        (random_skewed_key(rng), rng.choice([0.0, None, rng.gauss(0, 9)]))
        for _ in range(900)
    ] + [("one", 4.0)]
    groups = defaultdict(list)
    for group, value in data:
        groups[group] += [] if value is None else [value]
    probabilities = {"low": 0.0, "p05": 0.05, "median": 0.5, "high": 1.0}
    expected = [
        (group, *np.quantile(values, [*probabilities.values()]))
        for group, values in groups.items()
        if values
    ]
    result = exact_quantiles(
        spark.createDataFrame(data, "g string, v double"), ["g"], "v", probabilities
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("max_edges_per_task", [40, 100_000])
def test_connected_components_on_path_star_and_random_graphs(spark, max_edges_per_task):
    rng = random.Random(2)
    path = rng.sample(range(1000), 1000)
    edges = [("path", *edge) for edge in itertools.pairwise(path)]
    edges += [("star", 1300, leaf) for leaf in range(1000, 1301)]
    edges += [
        ("random", rng.randrange(2000, 2600), rng.randrange(2000, 2600))
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [*edges, ("loop", -1, -1)], "g string, src long, dst long"
    )
    labels = connected_components(df, ["g"], max_edges_per_task).collect()
    assert group_nodes_by_label(labels) == find_connected_components(
        [edge[1:] for edge in edges] + [(-1, -1)]
    )
    assert len(labels) == len(dict(labels))


@pytest.mark.parametrize("block_size", [2, 128])
def test_shared_items_are_counted_once_per_pair(spark, block_size):
    rng = random.Random(3)
    owners_by_item = {
        item: rng.sample(range(25), rng.choice([1, 1, 2, 2, 3, 25]))
        for item in range(120)
    }
    expected = Counter(
        pair
        for owners in owners_by_item.values()
        for pair in itertools.combinations(sorted(owners), 2)
    )
    item_owner_pairs = [
        (item, owner) for item, owners in owners_by_item.items() for owner in owners
    ]
    df = spark.createDataFrame(item_owner_pairs, "item int, owner int")
    result = count_shared_items(df, ["item"], "owner", block_size=block_size)
    assert rows(result) == sorted((*pair, count) for pair, count in expected.items())


@pytest.mark.parametrize("max_bytes", [0, 1000])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, how, max_bytes):
    keys = spark.createDataFrame(
        [(key,) for key in ["hot"] * 50 + ["cold", "absent", None]], "key string"
    )
    lookup = spark.createDataFrame(
        [("hot", 50), ("cold", 1), ("unused", 99)], "key string, n int"
    )
    joined = join_skewed(
        keys, lookup, ["key"], "n", how, hot_key_rows=10, max_bytes=max_bytes
    )
    assert rows(joined) == rows(keys.join(lookup, "key", how))
    assert "BroadcastHashJoin" in physical_plan(joined)


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(100_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, max_bytes, is_broadcast):
    joined = spark.range(5000).join(
        broadcast_if_small(spark.range(1000), max_bytes), "id"
    )
    assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast
    assert joined.count() == 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_blocks", [64, 2, 1], ids=["roomy", "crowded", "full"])
def test_bloom_filter_join_is_exact_regardless_of_false_positive_rate(
    spark, monkeypatch, max_blocks, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", max_blocks)
    keys = list(itertools.product([None, "", "a"], [None, *range(200)]))
    right_rows = [(*key, index) for index, key in enumerate(keys[::3] + keys[:10])]
    left = spark.createDataFrame(
        keys + keys[:20], "name string, number bigint"
    ).coalesce(2)
    right = spark.createDataFrame(
        right_rows, "name string, number int, note int"
    ).coalesce(2)
    join_keys = ["name", "number"]
    assert rows(join_with_bloom_filter(left, right, join_keys, how)) == rows(
        join_null_safe(left, right, join_keys, how)
    )
