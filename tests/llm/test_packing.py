"""Tests that packing preserves every token, fills every window, and matches a token-level round-robin simulation."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shoalmark.llm.packing import RoundRobin, assemble_sequences, pack_documents
from shoalmark.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    tokenizer_file,
    write_corpus,
)
from tests.support import rows


@pytest.fixture(scope="module", autouse=True)
def tokens_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def count_window_tokens_by_source(pieces, window_size: int) -> list[Counter]:
    """Return token counts by source for all but the last window, asserting they are full and no window has gaps."""
    windows = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == windows[piece.sequence_id].total() and piece.length > 0
        windows[piece.sequence_id][piece.source] += piece.length
    assert list(windows) == list(range(len(windows)))
    *full_windows, last_window = windows.values()
    assert (
        all(counts.total() == window_size for counts in full_windows)
        and last_window.total() <= window_size
    )
    return full_windows


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 12)), min_size=1, max_size=5)
)
def test_closed_form_schedule_matches_simulated_round_robin(queues):
    sizes, quanta = np.array(queues).T
    remaining = sizes.copy()
    deficits = np.zeros_like(sizes)
    served = []
    while remaining.any():
        for queue in np.flatnonzero(remaining):
            deficits[queue] += quanta[queue]
            if deficits[queue] >= 12:
                served.append((queue, sizes[queue] - remaining[queue]))
                deficits[queue] -= 12
                remaining[queue] -= 1

    schedule, (queue_order, positions) = (
        RoundRobin(sizes, quanta, 12),
        np.array(served, int).reshape(-1, 2).T,
    )
    assert schedule.turn_of(queue_order, positions).tolist() == list(range(len(served)))
    expected = [
        np.bincount(queue_order[:total], minlength=len(sizes)).tolist()
        for total in range(len(served) + 3)
    ]
    assert schedule.served_among(np.arange(len(served) + 3)).tolist() == expected


def test_schedule_scales_to_forty_trillion_tokens():
    sizes = np.array([3 * 10**13, 10**13, 2 * 10**11])
    schedule = RoundRobin.weighted(sizes, sizes / sizes.sum())
    windows = np.array([0, 10**9, 9 * 10**9])
    token_counts = schedule.served_among((windows + 1) * 4096) - schedule.served_among(
        windows * 4096
    )
    assert (token_counts.sum(axis=1) == 4096).all()
    assert np.abs(token_counts - 4096 * sizes / sizes.sum()).max() < 3


def test_window_lookup_with_many_queues_takes_bounded_steps_at_any_position(
    monkeypatch,
):
    def spy_served_after(self, rounds):
        step_counts.append(len(rounds))
        return original_served_after(self, rounds)

    step_counts = []
    original_served_after = RoundRobin._served_after
    sizes = np.arange(1000, 1250) * 10**8
    schedule = RoundRobin.weighted(sizes, sizes / sizes.sum())
    window_ids = np.arange(300) * 2 * 10**7
    windows = np.tile(window_ids, len(sizes))
    queues = np.repeat(np.arange(len(sizes)), len(window_ids))
    monkeypatch.setattr(RoundRobin, "_served_after", spy_served_after)
    starts, lengths, offsets = schedule.turns_in(windows, queues, 4096)
    assert sum(step_counts) <= 10 * len(window_ids)

    for positions, shift in (
        (starts - 1, -1),
        (starts, 0),
        (starts + lengths - 1, 0),
        (starts + lengths, 1),
    ):
        assert (schedule.turn_of(queues, positions) // 4096 == windows + shift)[
            positions >= 0
        ].all()
    assert (
        offsets + lengths == lengths.reshape(len(sizes), -1).cumsum(axis=0).ravel()
    ).all()


def test_packs_each_token_exactly_once_and_preserves_source_mix_per_window(
    spark, tokens_of, as_on_a_cluster
):
    texts = [*EDGE_CASE_TEXTS, prose("long", 4000), *map(prose, range(92))]
    docs_df = documents(
        spark,
        texts,
        sources=[["hot", "hot", "books", None][i % 4] for i in range(len(texts))],
    )
    pieces = pack_documents(
        docs_df.withColumns({"queue": lit(9), "part": lit("clash")}), window=256
    ).collect()

    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(tokens_by_doc[piece.doc_id]),
            len(unpack_token_ids(piece)),
        )
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece)
    assert tokens_by_doc == dict(enumerate(map(tokens_of, texts)))
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)

    windows = count_window_tokens_by_source(pieces, 256)
    totals = sum(windows, Counter())
    assert all(
        abs(counts[source] - totals[source] / len(windows)) <= 2
        for counts in windows
        for source in totals
    )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "23")
    repartitioned_df = other_session.createDataFrame(docs_df.toArrow()).repartition(3)
    assert set(pack_documents(repartitioned_df, window=256).collect()) == set(pieces)


def test_respects_configured_shares_until_a_source_is_exhausted(spark):
    docs_df = documents(
        spark,
        list(map(prose, range(40))),
        sources=["books", "web", "web", "forum"] * 10,
    )
    windows = count_window_tokens_by_source(
        pack_documents(
            docs_df, shares={"books": 0.5, "web": 0.3}, window=200
        ).collect(),
        200,
    )
    assert all(
        counts == Counter(books=100, web=60, forum=40) for counts in windows[1:10]
    )
    window_without_books = next(counts for counts in windows if not counts["books"])
    assert window_without_books["web"] == pytest.approx(120, abs=1)


def test_packs_duplicate_rows_null_ids_and_many_small_sources(spark, tokens_of):
    docs_df = documents(
        spark,
        [prose(0, 9)] * 60,
        ids=[7, 7, None] * 20,
        sources=[f"s{i // 2}" for i in range(60)],
    )
    pieces = pack_documents(docs_df, window=64).collect()
    count_window_tokens_by_source(pieces, 64)
    assert sum(piece.length for piece in pieces) == 60 * len(tokens_of(prose(0, 9)))


@pytest.mark.parametrize(("n_documents", "last_width"), [(11, 8), (12, 4)])
def test_pads_sequences_unless_length_is_a_power_of_two(spark, n_documents, last_width):
    sequences_df = assemble_sequences(
        pack_documents(documents(spark, [""] * n_documents), window=8),
        window=8,
        pad_id=5,
    )
    last_ids = [2] * (n_documents - 8)
    assert [unpack_token_ids(row) for row in sorted(sequences_df.collect())] == [
        [2] * 8,
        last_ids + [5] * (last_width - len(last_ids)),
    ]


def test_packed_pieces_returns_checksums(spark, tmp_path, tokens_of):
    token_ids = tokens_of("A short text.")
    checksum = zlib.crc32(np.array(token_ids, "<u4").tobytes())
    pieces_df = packed_pieces(spark, write_corpus(tmp_path, ["A short text."]))
    assert rows(pieces_df) == [
        (0, 0, len(token_ids), checksum, len(token_ids), 0, 0, "web")
    ]


def test_empty_input_returns_no_pieces_and_invalid_shares_raise(spark):
    assert pack_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="shares"):
        pack_documents(documents(spark, []), shares={"web": 0.7, "books": 0.7})
