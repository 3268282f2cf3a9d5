"""Pack documents into training sequences that each mix the sources in fixed proportions.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996), and each context window
takes the next tokens served. The number of tokens served from a queue after any round has a closed form, so each task
can compute the deficits left by earlier windows and partitions without waiting for them.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoalmark.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from shoalmark.llm.codec import ENCODING_SLICE_BYTES, Codec
from shoalmark.llm.texts import sanitize_utf8, slice_by_bytes
from shoalmark.llm.workers import CachedBroadcast
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.sources.scratch import materialize

WINDOW_TOKENS = 4096
END_OF_DOCUMENT = 2
MIN_TURN_TOKENS = 16
ID_BYTES = 4
# Scheduling batch size, in cells (windows x queues).
SCHEDULE_CELLS = 1 << 15


@dataclass(frozen=True)
class RoundRobin:
    """Deficit round-robin schedule over token queues.

    Each round, a queue adds its quantum to its deficit and emits a token if the deficit covers the cost. No quantum
    exceeds the cost. Exhausted queues are skipped, which redistributes their share among the others.
    """

    sizes: np.ndarray
    quanta: np.ndarray
    cost: int

    @classmethod
    def weighted(cls, sizes: np.ndarray, weights: np.ndarray) -> "RoundRobin":
        """Build a schedule for queues of ``sizes`` tokens, matching ``weights`` as closely as int64 allows."""
        cost = min(2**32, 2**61 // int(sizes.max() + 1))
        return cls(
            sizes,
            np.maximum(np.rint(cost * (weights / weights.max())).astype(np.int64), 1),
            cost,
        )

    @property
    def _rounds_until_dry(self) -> np.ndarray:
        return -(-self.sizes * self.cost // self.quanta)

    def _served_after(self, rounds: np.ndarray) -> np.ndarray:
        return (
            np.minimum(rounds[:, None], self._rounds_until_dry)
            * self.quanta
            // self.cost
        )

    def _rounds_if_fluid(self, totals: np.ndarray) -> np.ndarray:
        """Estimate the rounds needed to reach each total under a fluid model (fractional tokens, no deficits)."""
        rates = self.quanta / self.cost
        end_rounds = np.sort(np.append(0, self.sizes / rates))
        return np.interp(
            totals,
            np.minimum(end_rounds[:, None] * rates, self.sizes).sum(axis=1),
            end_rounds,
        ).astype(np.int64)

    def served_among(self, totals: np.ndarray) -> np.ndarray:
        """For each ``n`` in ``totals``, count how many of the first ``n`` tokens come from each queue.

        Each queue's deficit is less than one token, so only the few rounds after the fluid estimate need searching.
        """
        rounds, max_rounds = self._rounds_if_fluid(
            np.stack([totals - 1, totals + len(self.sizes) + 1])
        )
        for bit in reversed(range(int((max_rounds - rounds).max() + 1).bit_length())):
            candidate = rounds + (1 << bit)
            rounds = np.where(
                self._served_after(candidate).sum(axis=1) <= totals, candidate, rounds
            )
        served = self._served_after(rounds)
        pending = self._served_after(rounds + 1) - served
        return served + pending * (
            pending.cumsum(axis=1) <= (totals - served.sum(axis=1))[:, None]
        )

    def turns_in(
        self, window_ids: np.ndarray, queues: np.ndarray, window: int
    ) -> np.ndarray:
        """Return the token allocation of each (window, queue) pair.

        The three rows hold the queue's token count before the window, its count in the window, and its offset there.
        """
        order = np.argsort(window_ids)
        allocations = np.empty((3, len(window_ids)), np.int64)
        group_starts = np.flatnonzero(np.diff(window_ids[order], prepend=-1))
        windows_per_chunk = max(SCHEDULE_CELLS // len(self.sizes), 1)
        for chunk in np.split(
            order, group_starts[windows_per_chunk::windows_per_chunk]
        ):
            boundaries = np.union1d(window_ids[chunk], window_ids[chunk] + 1)
            served = self.served_among(boundaries * window)
            allocated = np.diff(served, axis=0)
            cells = np.searchsorted(boundaries, window_ids[chunk]), queues[chunk]
            allocations[:, chunk] = (
                served[cells],
                allocated[cells],
                allocated.cumsum(axis=1)[cells] - allocated[cells],
            )
        return allocations

    def turn_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each token's position in its queue to its zero-based position in the overall schedule."""
        rounds = -(-(positions + 1) * self.cost // self.quanta[queues])
        is_earlier_queue = np.arange(len(self.sizes)) < queues[:, None]
        return np.where(
            is_earlier_queue, self._served_after(rounds), self._served_after(rounds - 1)
        ).sum(axis=1)


def _find_large_sources(docs: DataFrame, min_share: float) -> list[str]:
    """Return the sources with at least ``min_share`` of the text bytes. There are at most ``1 / min_share`` of them."""
    sizes = docs.groupBy("source").agg(F.sum(octet_length("text") + 1).alias("size"))
    large_sources = sizes.filter(
        col("size") >= min_share * sizes.agg(F.sum("size")).scalar()
    )
    return sorted(
        row.source for row in large_sources.collect() if row.source is not None
    )


def _tokenize_and_enqueue(
    codec: CachedBroadcast[Codec],
    end_id: int,
    id_type: np.dtype,
    n_queues: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenise a partition and record each document's partition-local token offset in its queue."""
    queue_sizes = np.zeros(n_queues, np.int64)
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], ENCODING_SLICE_BYTES)
    ):
        ids, offsets = codec.value.encode(docs["text"])
        ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        queues = docs["queue"].to_numpy()
        positions = np.zeros(len(docs), np.int64)
        for queue in np.unique(queues):
            queue_offsets = queue_sizes[queue] + lengths_to_offsets(
                lengths[queues == queue]
            )
            positions[queues == queue], queue_sizes[queue] = (
                queue_offsets[:-1],
                queue_offsets[-1],
            )
        new_cols = {
            "place": positions,
            "doc_tokens": lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }
        yield pa.record_batch(
            {name: docs[name] for name in ("doc_id", "source", "queue", "part")}
            | new_cols
        )


def _split_documents(
    schedule: RoundRobin,
    window: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split documents where their queue's allocation in a window ends. Each window lays out the queues in order."""
    for docs in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["ids"])
    ):
        queues, positions, lengths = (
            docs[name].to_numpy() for name in ("queue", "place", "doc_tokens")
        )
        first_window = schedule.turn_of(queues, positions) // window
        n_windows = (
            schedule.turn_of(queues, positions + lengths - 1) // window
            - first_window
            + 1
        )
        doc_idx = lengths_to_segment_ids(n_windows)
        window_ids = concat_ranges(first_window, n_windows)

        served_before, allocated, offset = schedule.turns_in(
            window_ids, queues[doc_idx], window
        )
        piece_starts = np.maximum(served_before, positions[doc_idx])
        piece_lengths = (
            np.minimum(served_before + allocated, (positions + lengths)[doc_idx])
            - piece_starts
        )
        ids, _ = from_binary_array(docs["ids"], id_type)
        pieces = {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": piece_starts - positions[doc_idx],
            "length": piece_lengths,
            "doc_tokens": lengths[doc_idx],
            "sequence_id": window_ids,
            "offset": offset + piece_starts - served_before,
            "ids": to_binary_array(
                ids.astype("<u4"), lengths_to_offsets(piece_lengths)
            ),
        }
        yield pa.record_batch(pieces).filter(piece_lengths > 0)


def _shuffle_documents(docs: DataFrame, seed: int) -> DataFrame:
    """Shuffle by a seeded id hash. Each ``part`` is a hash range, so the order is independent of partition count."""
    spark = docs.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sort_key = shiftrightunsigned(
        xxhash64(coalesce(col("doc_id").cast("string"), "text"), lit(seed)), 32
    )
    partitioned = docs.withColumn(
        "part", shiftright(sort_key * n_partitions, 32).cast("int")
    ).repartitionById(n_partitions, "part")
    return partitioned.sortWithinPartitions(sort_key, "doc_id", "source", "text")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    shares: Mapping[str, float] | None = None,
    window: int = WINDOW_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    min_turn_tokens: int = MIN_TURN_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Pack all documents (``doc_id``, ``source``, ``text``) into sequences of ``window`` tokens.

    Only the last sequence may be shorter. ``end_id`` is appended to every document, so a null or empty text yields one
    token. Rows are not deduplicated, and other columns are ignored. The result has one row per document piece:
    ``doc_id``, ``source``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, and ``ids`` as
    little-endian unsigned 32-bit integers. It is independent of the input partitioning.

    ``shares`` sets each source's fraction of every window until that source is exhausted. Unlisted and null sources go
    to one default queue, which gets the remainder. Without ``shares``, sources are weighted by token count so that all
    are exhausted together, and those too small to fill ``min_turn_tokens`` per window go to the default queue. No queue
    is allocated much less than ``min_turn_tokens`` per window, to avoid fragmenting its documents.
    """
    if (
        window < 1
        or min_turn_tokens < 1
        or (shares and (min(shares.values()) <= 0 or sum(shares.values()) > 1 + 1e-9))
    ):
        raise ValueError(
            "The window, the turn and all shares must be positive, and the shares add up to 1 at most"
        )
    docs = docs.select(
        "doc_id", col("source").cast("string"), sanitize_utf8("text").alias("text")
    )
    min_share = min(min_turn_tokens / window, 1)
    sources = sorted(shares) if shares else _find_large_sources(docs, min_share)
    queue = coalesce(
        array_position(lit(sources).cast("array<string>"), col("source")), lit(0)
    )

    codec = Codec.load(tokenizer_path)
    id_type = np.min_scalar_type(max(codec.n_ids - 1, end_id))
    enqueue = partial(
        _tokenize_and_enqueue,
        CachedBroadcast(docs.sparkSession, codec),
        end_id,
        id_type,
        len(sources) + 1,
    )
    base_schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string"
    )
    queued_docs = materialize(
        _shuffle_documents(docs.withColumn("queue", queue), seed).mapInArrow(
            enqueue,
            f"{base_schema}, queue bigint, part int, place bigint, doc_tokens bigint, ids binary",
        )
    )

    partition_totals = queued_docs.groupBy("queue", "part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    queue_totals = dict(partition_totals.groupBy("queue").sum("tokens").collect())
    sizes = np.array(
        [queue_totals.get(queue_id, 0) for queue_id in range(len(sources) + 1)]
    )
    weights = (
        np.array([1 - sum(shares.values()), *map(shares.get, sources)])
        if shares
        else sizes / max(sizes.sum(), 1)
    )
    schedule = RoundRobin.weighted(sizes, np.maximum(weights, min_share))

    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("queue").orderBy("part")
    ) - col("tokens")
    partition_offsets = broadcast_if_small(
        partition_totals.select("queue", "part", preceding_tokens.alias("carried"))
    )
    positioned_docs = queued_docs.join(partition_offsets, ["queue", "part"]).withColumn(
        "place", col("place") + col("carried")
    )
    return positioned_docs.mapInArrow(
        partial(_split_documents, schedule, window, id_type),
        f"{base_schema}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary",
    )


def _concat_binaries(binaries: Column) -> Column:
    return aggregate(binaries, lit(b""), lambda acc, x: concat(acc, x))


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``n_tokens``, ``doc_ids``, ``offsets`` and token ``ids``.

    The ids are padded to ``window`` unless the token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    padded_ids = rpad(
        _concat_binaries(col("pieces.ids")),
        ID_BYTES * padded_length,
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
