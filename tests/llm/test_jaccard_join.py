"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shoalmark.llm import jaccard_join, tiles
from shoalmark.llm.cores import is_near_consensus
from shoalmark.llm.jaccard_join import JaccardJoin
from shoalmark.llm.minhash import Banding
from shoalmark.llm.queries import near_copy_classes
from shoalmark.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import find_connected_components, rows


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    bit_index = {
        shingle: bit
        for bit, (shingle, n) in enumerate(
            Counter(itertools.chain(*shingle_sets)).most_common()
        )
        if n > 1
    }
    masks = [
        sum(1 << bit_index[shingle] for shingle in shingles if shingle in bit_index)
        for shingles in shingle_sets
    ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if 9 * (masks[a] & masks[b]).bit_count()
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    cluster_ids = {
        member: min(members)
        for members in find_connected_components(edges)
        for member in members
    }
    degrees = Counter(itertools.chain.from_iterable(edges))
    return [(n, cluster_ids.get(n, n), degrees[n]) for n in range(len(texts))]


def make_similar_texts() -> list[str | None]:
    """Generate near-duplicates, a chain with dissimilar ends, texts sharing a passage, and pairs at the threshold."""
    rng = random.Random(0)
    base = prose("crowd", 150).split()
    words = [f"w{i}" for i in range(600)]
    near_duplicates = [
        " ".join("edit" if rng.random() < 0.012 else word for word in base)
        for _ in range(150)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 500, 7)]
    overlapping = [f"{prose('passage', 60)} {prose(seed, 25)}" for seed in range(60)]
    at_threshold = [" ".join(f"t{n}" for n in range(length)) for length in (54, 44, 35)]
    long_texts = [prose(1, 9000), prose(1, 8500)]
    texts = [
        *EDGE_CASE_TEXTS,
        "A",
        *near_duplicates,
        *chain,
        *overlapping,
        *at_threshold,
        *[near_duplicates[0]] * 200,
        *long_texts,
    ]
    return rng.sample(texts, len(texts))


@pytest.fixture
def visits(monkeypatch):
    """Spy on ``visit_tiles`` to capture the DataFrames of nodes that a join assigns to tiles."""

    def spy_visit_tiles(blocks, with_one=None):
        captured_dfs.append(tiles.visit_tiles(blocks, with_one))
        return captured_dfs[-1]

    captured_dfs = []
    monkeypatch.setattr(jaccard_join, "visit_tiles", spy_visit_tiles)
    return captured_dfs


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = JaccardJoin().banding
    assert banding == Banding(bands=24, rows=5)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > max(Banding(23, 5).recall(0.8), Banding(21, 6).recall(0.8))
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_clusters_and_edge_counts_match_brute_force_across_many_tiles(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(tiles, "STRIPE_NODES", 20)
    texts = make_similar_texts()
    assert rows(
        JaccardJoin(block_nodes=5).classes(documents(spark, texts))
    ) == brute_force_clusters(texts)


def test_keeps_one_document_per_cluster_across_many_tiles(spark):
    texts = make_similar_texts()
    deduplicated = JaccardJoin(block_nodes=5).keep_one_per_class(
        documents(spark, texts)
    )
    assert rows(deduplicated, "doc_id") == sorted(
        {(cluster_id,) for _, cluster_id, _ in brute_force_clusters(texts)}
    )


def test_shared_passage_causes_no_extra_comparisons_or_missed_edges(spark, visits):
    texts = [f"{prose('passage', 100)} {prose(seed, 40)}" for seed in range(1500)]
    texts += [f"{text} And more." for text in texts[:20]]
    assert rows(
        JaccardJoin(block_nodes=1).classes(documents(spark, texts))
    ) == brute_force_clusters(texts)
    assert visits[0].count() < 300


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 39), max_size=5), st.booleans()),
        min_size=1,
        max_size=12,
    )
)
def test_core_texts_are_pairwise_similar_for_any_consensus_sample(edits):
    word_sets = [set(range(30)) ^ changed for changed, _ in edits]
    in_sample = np.array([sampled for _, sampled in edits])
    in_core = is_near_consensus(
        pa.array([" ".join(map(str, words)) for words in word_sets]), in_sample, 1, 0.8
    )
    pairs = itertools.combinations(itertools.compress(word_sets, in_core), 2)
    assert all(5 * len(a & b) >= 4 * len(a | b) for a, b in pairs)


def test_counts_edges_in_large_near_duplicate_group_without_comparing_all_pairs(
    spark, visits, as_on_a_cluster
):
    def make_variant(seed: int, n_edits: int) -> str:
        positions = random.Random(seed).sample(range(len(base)), n_edits)
        return " ".join(
            f"edit{seed}" if position in positions else word
            for position, word in enumerate(base)
        )

    base = prose("group", 150).split()
    near_duplicates = [make_variant(seed, 1) for seed in range(900)]
    outliers = [make_variant(-n, n) for n in (2, 3, 4)]
    texts = [
        *near_duplicates,
        *outliers,
        *near_duplicates[:50],
        *outliers,
        prose("alone"),
    ]
    assert rows(
        JaccardJoin(block_nodes=8).classes(documents(spark, texts))
    ) == brute_force_clusters(texts)
    assert visits[0].count() < 4 * len(texts)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (ids[index], ids[root_index], degree)
        for index, root_index, degree in brute_force_clusters(list(texts))
    ]
    assert rows(near_copy_classes(spark, sample_dir)) == expected


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = prose(0, 200)
    docs = documents(
        spark,
        [text, text, f"{text} more", prose(1), prose(2)],
        ids=[4, 4, None, 4, None],
    )
    docs = docs.withColumns({name: lit("clash") for name in ("digest", "row", "id")})
    assert rows(JaccardJoin().classes(docs)) == [
        (4, 4, 0),
        (4, 4, 2),
        (4, 4, 2),
        (None, 4, 2),
        (None, None, 0),
    ]
    deduplicated = JaccardJoin().keep_one_per_class(docs)
    assert deduplicated.columns == docs.columns
    assert {(row.doc_id, row.text) for row in deduplicated.collect()} == {
        (4, text),
        (4, prose(1)),
        (None, prose(2)),
    }


def test_empty_table_returns_no_rows(spark):
    assert JaccardJoin().classes(documents(spark, [])).collect() == []
