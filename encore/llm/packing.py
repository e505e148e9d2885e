"""Packing of documents into training sequences of near-equal length.

Documents are tokenized and cut into full sequences; what remains of each is at most two shorter pieces.
Pieces are gathered into groups and dealt to the fewest windows that could hold them with the
Karmarkar-Karp method: partial partitions, each a set of windows, are merged two at a time so that
the fullest windows of one meet the emptiest of the other, always taking the two partitions with the
largest differences. If a window ends up beyond the capacity, the group is dealt again to one more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from encore.llm.tokens import text_encoder
from encore.llm.words import chunks, in_small_batches, texts

PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def near_equal_windows(lengths: list[int], n_windows: int) -> list[list[int]]:
    """Deal items to ``n_windows`` lists with near-equal totals, by multiway differencing.

    A partial partition holds the totals of its windows in descending order. Merging adds the largest
    window of one to the smallest of the other, so opposing imbalances cancel out. The merges are
    noted and followed back at the end, to find the window that each item came to.
    """
    first = np.zeros((len(lengths), n_windows), dtype=np.int64)
    first[:, 0] = lengths
    heap = [(-length, i, sums) for i, (length, sums) in enumerate(zip(lengths, first))]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a, sums_a = heapq.heappop(heap)
        _, b, sums_b = heapq.heappop(heap)
        sums = sums_a + sums_b[::-1]
        by_sum = np.argsort(-sums, kind="stable")
        sums = sums[by_sum]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(lengths) + len(merges), sums))
        merges.append((a, b, by_sum))
    # For each partial partition, where its windows end up.
    places = {len(lengths) + len(merges) - 1: np.arange(n_windows)}
    for i in reversed(range(len(merges))):
        a, b, by_sum = merges[i]
        merged = np.empty_like(by_sum)
        merged[by_sum] = places.pop(len(lengths) + i)
        places[a], places[b] = merged, merged[::-1]
    windows: list[list[int]] = [[] for _ in range(n_windows)]
    for i in range(len(lengths)):
        windows[places[i][0]].append(i)
    return windows


def windows_within(lengths: list[int], capacity: int) -> list[list[int]]:
    """The windows for items of at most ``capacity``, their number raised until none overflows."""
    n_windows = max(1, -(-sum(lengths) // capacity))
    while True:
        windows = near_equal_windows(lengths, n_windows)
        most = max(sum(lengths[i] for i in w) for w in windows)
        if most <= capacity:
            return [w for w in windows if w]
        n_windows += 1


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024,
                   group_size: int = 256) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document, the piece's start in it, the document's tokens with the
    ``end_id`` that closes it, the sequence, the piece's offset there, and its ids as little-endian
    unsigned 32-bit integers. Every id of every document lies in exactly one piece. A null or empty
    text is a document of only ``end_id``; repeated rows and rows without doc_id are packed like any
    other; an empty table gives no rows. ``group_size`` pieces are dealt to windows at a time, so a
    task holds one group, however large its partition is. No row is shuffled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = encoder.pack([end_id])
        half = max(1, capacity // 2)
        # Sequence ids are distinct between tasks: the partition in the upper bits, a counter below.
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        rest: list[tuple] = []

        def deal() -> None:
            nonlocal sequence
            for window in windows_within([len(p[3]) // 4 for p in rest], capacity):
                offset = 0
                for i in window:
                    rows.append((*rest[i][:3], sequence, offset, rest[i][3]))
                    offset += len(rest[i][3]) // 4
                sequence += 1
            rest.clear()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 5 + [pa.binary()]
            names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

        for batch in chunks(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                full = n - n % capacity
                for start in range(0, full, capacity):
                    rows.append((doc_id, start, n, sequence, 0, ids[4 * start:4 * (start + capacity)]))
                    sequence += 1
                for start in range(full, n, half):  # halves balance far better than longer pieces
                    rest.append((doc_id, start, n, ids[4 * start:4 * (start + half)]))
                if len(rest) >= group_size:
                    deal()
            if rows:
                yield batch_of(rows)
                rows.clear()
        if rest:
            deal()
            yield batch_of(rows)

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
